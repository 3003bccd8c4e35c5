"""Column expressions for genres, tags, text tokens, scores and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from tag ends: ASCII controls \t \n \v \f \r, the
# separators \x1c-\x1f, next-line \x85 and every Unicode space separator
# (\p{Z}, which holds the no-break space).
SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"

# A word token: a maximal run of two or more letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

GENRE_SEPARATOR = r"\|"
NO_GENRES = "(no genres listed)"
SCORE_CAP = 5.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_terms(genres: str | Column) -> Column:
    """Genres split on '|', exactly as written; null gives an empty array."""
    g = _col(genres)
    return F.when(g.isNull(), F.array().cast("array<string>")).otherwise(F.split(g, GENRE_SEPARATOR))


def genre_list(genres: str | Column) -> Column:
    """Genres split on '|'; null and '' give an empty array."""
    g = _col(genres)
    return F.when(g.isNull() | (g == ""), F.array().cast("array<string>")).otherwise(
        F.split(g, GENRE_SEPARATOR))


def strip_space(c: str | Column) -> Column:
    """Remove all leading and trailing white space, inner spaces kept."""
    return F.regexp_replace(_col(c), f"^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")


def normalize_tag(tag: str | Column) -> Column:
    """Lower-case a tag and strip surrounding white space."""
    return strip_space(F.lower(_col(tag)))


def word_tokens(text: str | Column) -> Column:
    """Lower-cased word tokens of two or more characters, in text order."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.regexp_extract_all(F.lower(t), F.lit(TOKEN_PATTERN), 0)


def bigrams(tokens: str | Column) -> Column:
    """Adjacent token pairs joined by one space.

    Zips the array without its last token with the array without its first, so
    ``tokens`` is referenced outside any lambda: a lambda that indexes it would
    re-evaluate the whole token expression once per element.
    """
    t = _col(tokens)
    n = F.size(t)
    return F.when(
        n >= 2,
        F.zip_with(F.slice(t, F.lit(1), n - 1), F.slice(t, F.lit(2), n - 1),
                   lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))


def word_ngrams(text: str | Column) -> Column:
    """Unigrams followed by bigrams of the text's word tokens."""
    toks = word_tokens(text)
    return F.concat(toks, bigrams(toks))


def cap_score(score: str | Column) -> Column:
    """Scores above five stars are capped at 5.0."""
    return F.least(_col(score).cast("double"), F.lit(SCORE_CAP))


def rating_weight(rating: str | Column) -> Column:
    """Repeat count of a rated movie: its rating rounded half to even, at least 1."""
    return F.greatest(F.lit(1), F.bround(_col(rating), 0).cast("int"))


def epoch_day(ts: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ts) / 86400).cast("int"))
