"""DuckDB SQL equivalents of the ``exporting`` queries."""

from reelworks.functions.text_sql import array_to_text_sql
from reelworks.sources.layouts import LAYOUTS, Field
from reelworks.sources.published import database_name
from reelworks.sources.tables import PRIMARY_KEYS

# Character codes that need escaping, mapped to the character written after the backslash.
_ESCAPED = {92: "\\", 8: "b", 9: "t", 10: "n", 11: "v", 12: "f", 13: "r"}


def _serialize_field_sql(field: Field) -> str:
    column = f'source."{field.name}"'
    text_expr = (
        array_to_text_sql(column)
        if field.type == "array<string>"
        else f"{column}::VARCHAR"
    )
    for char_code, escape_char in _ESCAPED.items():
        text_expr = rf"replace({text_expr}, chr({char_code}), '\{escape_char}')"
    return rf"coalesce({text_expr}{'[1]' if field.type == 'boolean' else ''}, '\N')"


EXPORTED_LINES = " UNION ALL ".join(f"""SELECT '{database_name(table)}' AS table_name,
        concat_ws(chr(9), {", ".join(map(_serialize_field_sql, LAYOUTS[database_name(table)].fields))}) AS line
    FROM {table} AS source""" for table in PRIMARY_KEYS)
