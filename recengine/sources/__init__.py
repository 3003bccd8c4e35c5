"""Readers and writers with explicit schemas (no schema inference passes)."""

from recengine.sources.schemas import (
    CATALOG_SCHEMA,
    PROFILE_REQUEST_SCHEMA,
    PROFILE_TARGET_SCHEMA,
    RATINGS_SCHEMA,
    SERVED_RECS_SCHEMA,
    TAGS_SCHEMA,
    TITLE_SEARCH_SCHEMA,
)
from recengine.sources.tables import Tables
