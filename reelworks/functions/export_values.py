"""Parse and serialise values in the tab-separated export format: escapes, nulls and per-type formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    unhex,
    when,
)

from reelworks.functions.text import ARRAY_LITERAL_PATTERN, array_to_text, text_to_array

NULL_FIELD = r"\N"

# Maps escape sequences to control characters.
_CONTROL_ESCAPES = {
    r"\b": "\b",
    r"\f": "\f",
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    r"\v": "\v",
}

# Accepted format for each type. Spark's casts are more lenient and also allow whitespace, plus signs, etc.
_INTEGER = r"-?[0-9]+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FORMATS = {
    "bigint": _INTEGER,
    "int": _INTEGER,
    "smallint": _INTEGER,
    "decimal": _INTEGER + r"(?:\.[0-9]{1,2})?",
    "date": _DATE,
    "timestamp_ntz": _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
    "boolean": "[tf]",
    "binary": r"\\x(?:[0-9a-fA-F]{2})*+",
    "array<string>": ARRAY_LITERAL_PATTERN,
}
_FORMAT_ONLY_TYPES = ("boolean", "binary", "array<string>")

# Fast-path patterns for raw fields that are guaranteed to parse. They exclude rare cases such as 29 February.
_FAST_PATH_DATE = (
    r"[1-9][0-9]{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
)
_FAST_PATH_ELEMENT = r'(?:"[^"\\\t]*+"|[^\s,{}"\\]++)'
_FAST_PATH_FORMATS = {
    "bigint": r"-?[0-9]{1,18}",
    "int": r"-?[0-9]{1,9}",
    "smallint": r"-?[0-9]{1,4}",
    "decimal(4,2)": r"-?[0-9]{1,2}\.[0-9]{2}",
    "decimal(5,2)": r"-?[0-9]{1,3}\.[0-9]{2}",
    "date": _FAST_PATH_DATE,
    "timestamp_ntz": _FAST_PATH_DATE
    + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?",
    "boolean": "[tf]",
    "binary": r"\\\\x(?:[0-9a-fA-F]{2})*+",
    "array<string>": rf"\{{(?:{_FAST_PATH_ELEMENT}(?:,{_FAST_PATH_ELEMENT})*+)?\}}",
}


def get_fast_path_pattern(data_type: str, max_length: int | None) -> str:
    """Return a regex matching only raw fields of valid type and length. Some valid fields may not match."""
    if data_type == "string":
        return rf"[^\t\\]{{0,{'' if max_length is None else max_length}}}+"
    return _FAST_PATH_FORMATS.get(data_type, "(?!)") if max_length is None else "(?!)"


def unescape(field: Column) -> Column:
    """Unescape a raw field, returning null for the null marker.

    Splitting on double backslashes first leaves segments in which every backslash starts an
    escape sequence, so simple replacements are equivalent to a left-to-right scan.
    """

    def unescape_segment(segment: Column) -> Column:
        for escape, character in _CONTROL_ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return regexp_replace(segment, r"(?s)\\(.)", "$1")

    unescaped = array_join(transform(split(field, r"\\\\"), unescape_segment), "\\")
    return when(~field.contains("\\"), field).when(field != NULL_FIELD, unescaped)


def is_parsable_as(text: Column, data_type: str) -> Column:
    """Check whether a non-null string matches the format of ``data_type`` and is within its range."""
    if data_type == "string":
        return lit(True)
    base_type = data_type.partition("(")[0]
    if base_type not in _FORMATS:
        raise ValueError(f"the export has no format for type {data_type}")
    matches_format = text.rlike(rf"\A{_FORMATS[base_type]}\z")
    return (
        matches_format
        if base_type in _FORMAT_ONLY_TYPES
        else matches_format & text.try_cast(data_type).isNotNull()
    )


def parse_value(text: Column, data_type: str) -> Column:
    """Parse a string that satisfies ``is_parsable_as`` into ``data_type``. Invalid input does not raise."""
    if data_type == "binary":
        return unhex(substr(text, lit(3)))
    if data_type == "array<string>":
        return text_to_array(text)
    return text.try_cast(data_type)


def serialize_value(value: Column, data_type: str) -> Column:
    """Serialise a value to a raw field that round-trips through ``unescape`` and ``parse_value``."""
    if data_type == "boolean":
        text = when(value, "t").when(~value, "f")
    elif data_type == "binary":
        text = concat(lit(r"\\x"), lower(F.hex(value)))
    elif data_type in ("string", "array<string>"):
        text = _escape(value if data_type == "string" else array_to_text(value))
    else:
        text = value.cast(data_type).cast("string")
    return coalesce(text, lit(NULL_FIELD))


def _escape(text: Column) -> Column:
    for escape, character in ({r"\\": "\\"} | _CONTROL_ESCAPES).items():
        text = replace(text, lit(character), lit(escape))
    return text
