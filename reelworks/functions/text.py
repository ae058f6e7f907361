"""Expressions for name formatting, string aggregation and array literals."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

LIST_SEPARATOR = ", "

# Array literal syntax: {plain,"quoted \" text",NULL}. Possessive quantifiers prevent long arrays
# from overflowing the regex engine's stack.
_ELEMENT = r'"(?:[^"\\]++|\\.)*+"|[^\s,{}"\\]++'
ARRAY_LITERAL_PATTERN = rf"(?s)\{{(?:(?:{_ELEMENT})(?:,(?:{_ELEMENT}))*+)?\}}"
_NULL_LITERAL_PATTERN = r"(?i)\Anull\z"
_NEEDS_QUOTES = r'(?i)\A(?:null)?\z|[\s,{}"\\]'


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Join the first and last name with a space, returning null if either is null."""
    return concat(first, lit(" "), last)


def capitalise(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest, unlike ``initcap``, which capitalises every word."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def group_concat(text: Column | str, distinct: bool = False) -> Column:
    """Concatenate a group's non-null strings in sorted order, returning null if there are none."""
    values = collect_set(text) if distinct else collect_list(text)
    return join_texts(sort_array(values))


def join_texts(values: Column) -> Column:
    """Join an array of non-null strings with ``LIST_SEPARATOR``, returning null if it is empty."""
    return when(size(values) > 0, array_join(values, LIST_SEPARATOR))


def collect_repeated(value: str, count: Column | str, condition: Column) -> Column:
    """Collect pre-aggregated rows into a sorted array, repeating each value ``count`` times, with nulls last."""
    entry = struct(
        isnull(value), col(value).alias("value"), coalesce(count, lit(1)).alias("times")
    )
    entries = sort_array(collect_list(when(condition, entry)))
    return flatten(
        transform(entries, lambda e: array_repeat(e["value"], e["times"].cast("int")))
    )


def array_to_text(values: Column | str) -> Column:
    """Format an array as an array literal, quoting elements only where ``text_to_array`` requires it."""

    def format_element(element: Column) -> Column:
        escaped = replace(replace(element, lit("\\"), lit(r"\\")), lit('"'), lit(r"\""))
        quoted = concat(lit('"'), escaped, lit('"'))
        return when(element.rlike(_NEEDS_QUOTES), quoted).otherwise(element)

    return concat(
        lit("{"), array_join(transform(values, format_element), ",", "NULL"), lit("}")
    )


def text_to_array(text: Column | str) -> Column:
    """Parse a string matching ``ARRAY_LITERAL_PATTERN`` into an array."""

    def parse_element(element: Column) -> Column:
        unquoted = regexp_replace(element, r'(?s)\\(.)|"', "$1")
        return when(~element.rlike(_NULL_LITERAL_PATTERN), unquoted)

    return transform(regexp_extract_all(text, lit(f"(?s){_ELEMENT}"), 0), parse_element)
