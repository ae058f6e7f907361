"""DuckDB SQL for formatting and parsing array literals."""


def array_to_text_sql(array_expr: str) -> str:
    """Return SQL that formats an array as an array literal."""
    return rf"""CASE WHEN {array_expr} IS NOT NULL THEN '{{' || coalesce(array_to_string([
        CASE WHEN element IS NULL THEN 'NULL'
             WHEN element = '' OR regexp_matches(element, '^[Nn][Uu][Ll][Ll]$|[ \t\n\r\v\f,{{}}"\\]')
             THEN '"' || replace(replace(element, '\', '\\'), '"', '\"') || '"'
             ELSE element END
        FOR element IN {array_expr}], ','), '') || '}}' END"""


def text_to_array_sql(text_expr: str) -> str:
    """Return SQL that parses an array literal into an array."""
    return rf"""[
        CASE WHEN element[1] = '"' THEN regexp_replace(element[2:-2], '(?s)\\(.)', '\1', 'g')
             WHEN upper(element) != 'NULL' THEN element END
        FOR element IN regexp_extract_all({text_expr}, '(?s)"(?:\\.|[^"\\])*"|[^,{{}}]+')]"""
