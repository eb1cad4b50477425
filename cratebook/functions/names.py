"""Column expressions for parsing owner lists and normalizing names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    collate,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    split,
    substring_index,
    transform,
    trim,
)


def split_owners(salesowners: Column | str) -> Column:
    """Split an owner list on commas and trim each entry; empty entries keep their position."""
    return transform(split(salesowners, ","), lambda owner: trim(owner))


def distinct_owners(salesowners: Column | str) -> Column:
    """Return the distinct non-empty names in an owner list, lead owner first."""
    return array_distinct(array_remove(split_owners(salesowners), ""))


def lead_owner(salesowners: Column | str) -> Column:
    """Return the first name in an owner list, or null if it contains only commas and spaces."""
    trimmed = ltrim(salesowners, lit(", "))
    return nullif(rtrim(substring_index(trimmed, ",", 1)), lit(""))


def name_key(name: Column | str) -> Column:
    """Build a lowercase alphanumeric match key for a name, ignoring spacing and punctuation.

    Return null if the key is empty.
    """
    return nullif(regexp_replace(lower(name), r"[^\p{L}\p{Nd}]+", ""), lit(""))


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(name), lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def normalize_person_name(name: Column | str) -> Column:
    """Normalize a name's whitespace and apply a case- and accent-insensitive collation."""
    return collate(trim(regexp_replace(name, r"[\s\p{Z}]+", " ")), "UNICODE_CI_AI")
