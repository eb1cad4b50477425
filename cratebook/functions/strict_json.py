"""Strict JSON parsing that rejects partial results and preserves the original text of numbers.

By default, `from_json` stops after the first complete value, accepts single quotes, and returns
partial results for malformed records. A partial contact list or invoice document must not be
treated as complete, so the text is embedded as the first of two map entries. Any trailing content
then makes the map invalid, closes it early or adds entries to it.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    regexp_replace,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
}
# Randomized so that the input cannot spoof this key and close the map early.
_SENTINEL_KEY = uuid.uuid4().hex[:12]
# From the end of the previous match: complete strings and punctuation, then a numeric value.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def parse_json(text: Column, schema: str) -> Column:
    """Parse `text`, returning null unless it is a single standard JSON value matching `schema`.

    The schema's leaf fields must be strings. Numbers keep their original text, so 1.10 is not 1.1.
    """
    embedded = concat(
        lit('{"_entries":{"value":'), text, lit(f',"{_SENTINEL_KEY}":null}}}}')
    )
    parsed = from_json(
        regexp_replace(embedded, _NEXT_NUMBER_PATTERN, '$1"$2"'),
        f"_entries map<string, {schema}>, _damaged string",
        _OPTIONS,
    )

    def is_valid(record: Column) -> Column:
        return (map_keys(record["_entries"]) == lit(["value", _SENTINEL_KEY])) & record[
            "_damaged"
        ].isNull()

    # Validate inside a single-element array to avoid evaluating the parse expression repeatedly.
    return get(F.filter(F.array(parsed), is_valid), 0)["_entries"]["value"]


def is_json_object(text: Column) -> Column:
    """Return whether `text` is a single standard JSON object, regardless of its keys."""
    return parse_json(text, "struct< >").isNotNull()


def nullify_if_contains_null(array: Column) -> Column:
    """Return the parsed array, or null if any of its elements is null."""
    return get(F.filter(F.array(array), lambda arr: forall(arr, isnotnull)), 0)
