"""DuckDB common table expressions that parse and validate the export field by field."""

from reelworks.functions.text_sql import text_to_array_sql
from reelworks.sources.layouts import LAYOUTS


def _sql_literal(value: object) -> str:
    return "NULL" if value is None else repr(value)


_SPEC = ",\n".join(
    "({})".format(
        ", ".join(
            map(
                _sql_literal,
                (
                    layout.name,
                    position,
                    field.name,
                    field.type,
                    field.nullable,
                    field.max_length,
                    field.parent,
                )
                + (position <= layout.key_width,),
            )
        )
    )
    for layout in LAYOUTS.values()
    for position, field in enumerate(layout.fields, 1)
)

_LIST_ELEMENT = r'("(\\.|[^"\\])*"|[^ \t\n\r\v\f,{}"\\]+)'

PARSED_EXPORT = rf"""
spec(table_name, position, column_name, type, nullable, max_length, parent, is_key) AS (VALUES {_SPEC}),
data_line AS (
    SELECT line_id, file_name, table_name, string_split(text, chr(9)) AS raw
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM dump_line)
    QUALIFY count(*) FILTER (text = '\.') OVER (PARTITION BY file_name ORDER BY line_id) = 0
),
unescaped AS (
    SELECT line_id, spec.*, CASE WHEN raw[position] != '\N' THEN coalesce(array_to_string([
        CASE token WHEN '\b' THEN chr(8) WHEN '\f' THEN chr(12) WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13)
                   WHEN '\t' THEN chr(9) WHEN '\v' THEN chr(11) WHEN '\' THEN token
                   ELSE regexp_replace(token, '^\\', '') END
        FOR token IN regexp_extract_all(raw[position], '(?s)\\.?|[^\\]+')], ''), '') END AS value
    FROM data_line JOIN spec USING (table_name)
    WHERE len(raw) = (SELECT count(*) FROM spec AS s WHERE s.table_name = data_line.table_name)
),
cell AS MATERIALIZED (
    SELECT *,
        value IS NULL OR CASE type
            WHEN 'string' THEN true
            WHEN 'bigint' THEN regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL
            WHEN 'int' THEN regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS INT) IS NOT NULL
            WHEN 'smallint' THEN regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS SMALLINT) IS NOT NULL
            WHEN 'decimal(4,2)' THEN regexp_full_match(value, '-?0*[0-9]{{1,2}}(\.[0-9]{{1,2}})?')
            WHEN 'decimal(5,2)' THEN regexp_full_match(value, '-?0*[0-9]{{1,3}}(\.[0-9]{{1,2}})?')
            WHEN 'boolean' THEN value IN ('t', 'f')
            WHEN 'date' THEN length(value) = 10 AND try_cast(value AS DATE)::VARCHAR IS NOT DISTINCT FROM value
            WHEN 'timestamp_ntz' THEN regexp_full_match(value, '.{{19}}(\.[0-9]{{1,6}})?')
                AND try_cast(value[:19] AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM value[:19]
            WHEN 'binary' THEN regexp_full_match(value, '\\x([0-9a-fA-F]{{2}})*')
            ELSE regexp_full_match(value, '(?s)\{{({_LIST_ELEMENT}(,{_LIST_ELEMENT})*)?\}}')
        END AS readable,
        CASE WHEN value IS NULL AND NOT nullable THEN 'not_null'
             WHEN length(value) > max_length THEN 'length'
             WHEN column_name = 'rating' AND value NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17') THEN 'rating'
             WHEN column_name = 'release_year' AND try_cast(value AS INT) NOT BETWEEN 1901 AND 2155 THEN 'year'
        END AS rule
    FROM unescaped
),
checked_line AS (
    SELECT line_id, file_name, data_line.table_name, len(raw)::INT AS fields,
        list(value ORDER BY position) AS vals,
        coalesce(bool_and(readable), false) AS well_formed,
        well_formed AND count(rule) = 0 AS valid,
        arg_min(column_name, position) FILTER (NOT readable) AS bad_column,
        list(try_cast(value AS BIGINT) ORDER BY position) FILTER (is_key) AS key
    FROM data_line LEFT JOIN cell USING (line_id)
    WHERE data_line.table_name IN (SELECT table_name FROM spec)
    GROUP BY 1, 2, 3, 4
),
export_line AS MATERIALIZED (
    SELECT *, valid AND line_id = min(line_id) OVER (PARTITION BY table_name, valid, key) AS loaded
    FROM checked_line
),
database_line AS (SELECT * FROM export_line WHERE table_name != 'new_film')"""


def typed_lines_sql(table: str, condition: str) -> str:
    """Build SQL selecting line ID, file and typed fields for a table's ``well_formed``, ``valid`` or ``loaded`` lines."""

    def cast_sql(expr: str, data_type: str) -> str:
        if data_type == "binary":
            return f"try(unhex({expr}[3:]))"
        if data_type == "array<string>":
            return text_to_array_sql(expr)
        return f"try_cast({expr} AS {data_type.removesuffix('_ntz')})"

    fields = enumerate(LAYOUTS[table].fields, 1)
    columns = ", ".join(
        f'{cast_sql(f"vals[{position}]", field.type)} AS "{field.name}"'
        for position, field in fields
    )
    return f"(SELECT line_id, file_name, {columns} FROM export_line WHERE table_name = '{table}' AND {condition})"
