"""Cleaning and tokenization of repository descriptions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The line-based feed allows only ASCII letters and spaces; a missing description is one space.
# Java's Alpha class is equivalent to a-z and A-Z, and matches about twice as fast as those ranges.
NON_ALPHA_PATTERN = r"[^\p{Alpha} ]"
DESCRIPTION_PLACEHOLDER = " "


def clean_description(description: Column | str) -> Column:
    """Remove everything except ASCII letters and spaces: ``real-time`` becomes ``realtime``."""
    return F.regexp_replace(description, NON_ALPHA_PATTERN, "")


def fill_missing_description(description: Column | str) -> Column:
    """Replace a null description with the placeholder."""
    return F.coalesce(description, F.lit(DESCRIPTION_PLACEHOLDER))


def has_letter(text: Column | str) -> Column:
    """Return whether ``text`` contains an ASCII letter, i.e. has a word left after cleaning."""
    return F.regexp_like(text, F.lit("[a-zA-Z]"))


def split_words(text: Column | str) -> Column:
    """Split ``text`` on spaces into non-empty tokens, preserving order and duplicates."""
    return F.array_remove(F.split(text, " "), "")


def tokenize_description(description: Column | str) -> Column:
    """Split a raw description into cleaned, lowercase words. Null yields an empty array."""
    return split_words(
        F.lower(clean_description(fill_missing_description(description)))
    )


def map_lookup(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), key)
