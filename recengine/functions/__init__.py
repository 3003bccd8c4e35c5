"""Column expressions shared by the jobs; all built-in, so they stay in codegen."""

from recengine.functions.columns import (
    bigrams,
    cap_score,
    epoch_day,
    genre_list,
    genre_terms,
    normalize_tag,
    rating_weight,
    strip_space,
    word_ngrams,
    word_tokens,
)

__all__ = [
    "bigrams", "cap_score", "epoch_day", "genre_list", "genre_terms", "normalize_tag",
    "rating_weight", "strip_space", "word_ngrams", "word_tokens",
]
