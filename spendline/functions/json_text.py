"""Strict, lossless parsing of JSON objects with ``from_json``.

By default, ``from_json`` parses numbers as doubles, returns the same string for ``1.5`` and ``"1.5"`` and
ignores trailing content after the first value. Two preprocessing steps work around this:

- Strings are tagged as ``"_text"`` and numbers as ``"digits_"``, preserving both type and original text.
- The document is wrapped in an array, followed by a sentinel that is reached only if there is no trailing content.

Spark's parser rejects values nested more than about 1,000 levels deep and keys longer than 50,000 characters.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_INTEGER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)"

# An unterminated string consumes the rest of the input and a number used as a key stays unquoted,
# so tagging cannot turn either into valid JSON.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER_PATTERN = (
    rf"({JSON_INTEGER_PATTERN}(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _tag_literals(text: Column) -> Column:
    return F.regexp_replace(text, f"(?s){_STRING_PATTERN}|{_NUMBER_PATTERN}", '"$2_$1"')


def key_names(text: Column) -> Column:
    """Return the top-level keys in order. Expects text whose parsed document satisfies ``is_object``."""
    return F.transform(F.json_object_keys(_tag_literals(text)), string_value)


def parse_document(text: Column, member_names: Sequence[str] = ()) -> Column:
    """Parse ``text`` into an opaque struct. Store it in its own column; read with ``is_object`` and ``get_member``."""
    wrapped_json = F.concat(
        F.lit('{"items":['), _tag_literals(text), F.lit(',{"end":true}]}')
    )
    fields_ddl = "".join(f"`_{name}`: string, " for name in member_names)
    schema = f"items array<struct<{fields_ddl}end: boolean>>, corrupt string"
    return F.when(
        F.is_valid_utf8(text), F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    )


def is_object(document: Column) -> Column:
    """Return whether the input was valid UTF-8 containing exactly one JSON object."""
    items = document["items"]
    is_valid = (
        document["corrupt"].isNull()
        & F.get(items, 0).isNotNull()
        & F.get(items, 1)["end"]
    )
    return F.coalesce(is_valid, F.lit(False))


def get_member(document: Column, name: str) -> Column:
    """Return the last top-level value for key ``name``. Decode it with ``string_value`` or ``number_text``."""
    return F.get(document["items"], 0)[f"_{name}"]


def string_value(value: Column) -> Column:
    """Return the unescaped value of a string member, or null for other types."""
    return F.when(value.startswith("_"), F.substr(value, F.lit(2)))


def number_text(value: Column) -> Column:
    """Return the original text of a numeric member, or null for other types."""
    return F.when(value.rlike(r"\A[-0-9]"), F.substring_index(value, "_", 1))
