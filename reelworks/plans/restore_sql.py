"""DuckDB reference queries for ``restore``."""

from reelworks.plans.audits_sql import missing_parents_sql
from reelworks.plans.lifecycle_sql import CUSTOMER_LIFECYCLE
from reelworks.sources.export_sql import PARSED_EXPORT, typed_lines_sql

LOADED_FILMS = f"WITH {PARSED_EXPORT} SELECT * EXCLUDE (file_name) FROM {typed_lines_sql('film', 'well_formed')}"

LOADED_STAFF = f"WITH {PARSED_EXPORT} SELECT * EXCLUDE (file_name) FROM {typed_lines_sql('staff', 'well_formed')}"

MALFORMED_LINES = f"""
WITH {PARSED_EXPORT}
SELECT line_id, file_name, table_name, fields,
    if(bad_column IS NULL, 'field_count', 'bad_value') AS reason, bad_column AS column_name
FROM database_line WHERE NOT well_formed
"""

RESTORE_REPORT = f"""
WITH {PARSED_EXPORT}, orphan AS ({missing_parents_sql("loaded")})
SELECT table_name, count(line_id) AS data_lines,
    count(*) FILTER (NOT well_formed) AS malformed,
    count(*) FILTER (well_formed AND NOT valid) AS invalid,
    count(*) FILTER (valid AND NOT loaded) AS duplicate,
    count(*) FILTER (loaded) AS loaded,
    count(*) FILTER (line_id IN (SELECT line_id FROM orphan)) AS orphans,
    max(key[1]) FILTER (loaded AND len(key) = 1) AS last_id
FROM (SELECT DISTINCT table_name FROM spec WHERE table_name != 'new_film') LEFT JOIN database_line USING (table_name)
GROUP BY table_name
"""

RESTORED_LIFECYCLE = f"""
WITH {PARSED_EXPORT},
store_customer AS {typed_lines_sql("customer", "loaded")},
rental AS {typed_lines_sql("rental", "loaded")},
payment AS {typed_lines_sql("payment", "loaded")},
inventory AS {typed_lines_sql("inventory", "loaded")},
film AS {typed_lines_sql("film", "loaded")},
actor AS {typed_lines_sql("actor", "loaded")},
film_actor AS {typed_lines_sql("film_actor", "loaded")},
film_category AS (
    SELECT film_id, category_id, name
    FROM {typed_lines_sql("film_category", "loaded")} JOIN {typed_lines_sql("category", "loaded")} USING (category_id)
)
SELECT * FROM ({CUSTOMER_LIFECYCLE})
"""
