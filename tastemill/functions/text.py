"""Expressions for tag lists and user-facing text: synopses, report lines and detail cards."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    substring,
)

from tastemill.functions.numbers import plain_decimal

# Separators for catalog tag lists and text report fields.
TAG_SEPARATOR = ", "
REPORT_SEPARATOR = " | "

# Display text for missing values, the attribution found in source synopses, and the detail card
# template.
PLACEHOLDER = "Información no disponible"
SYNOPSIS_CREDIT = "[Written by MAL Rewrite]"
CARD_FORMAT = (
    "[ID: %s | Rating Spark: %s]\n"
    "Puntuación: %s\n"
    "Duración: %s\n"
    "Estudios: %s\n"
    "Géneros: %s\n"
    "Póster: %s\n"
    "Tráiler: %s\n"
)
CARD_RATING_WIDTH = 4

_SPACE = r"\p{IsWhite_Space}"
_SURROUNDING_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"


def split_tags(tags: Column) -> Column:
    """Split a tag list into an array without trimming, keeping empty and duplicate tags."""
    return split(tags, TAG_SEPARATOR)


def join_tags(tags: Column) -> Column:
    """Join an array of tags into one string, which is empty if there are no tags."""
    return concat_ws(TAG_SEPARATOR, tags)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def coalesce_with_placeholder(*cols: Column) -> Column:
    """Return the first non-null value, falling back to the placeholder."""
    return coalesce(*cols, lit(PLACEHOLDER))


def clean_synopsis(synopsis: Column) -> Column:
    """Remove the attribution from a synopsis, then trim leading and trailing Unicode whitespace."""
    return regexp_replace(
        replace(synopsis, lit(SYNOPSIS_CREDIT)), _SURROUNDING_SPACE, ""
    )


def rating_text(rating: Column) -> Column:
    """Format a rating for export, e.g. ``9.3``, ``10.0`` or ``10.03``."""
    return plain_decimal(rating, min_places=1)


def format_report_line(fields: Column) -> Column:
    """Join an array of fields into a report line, writing nulls as empty strings."""
    return array_join(fields, REPORT_SEPARATOR, "")


def format_detail_card() -> Column:
    """Format the columns of an enriched recommendation as a detail card."""
    return format_string(
        CARD_FORMAT,
        "anime_id",
        substring(coalesce("rating", lit("")), 1, CARD_RATING_WIDTH),
        coalesce_with_placeholder(plain_decimal(col("score"))),
        "duration",
        "studios",
        "genres",
        "image_url",
        "trailer_url",
    )
