"""DuckDB reference queries for ``audits``."""

from reelworks.plans.audits import LARGE_TABLES
from reelworks.sources.export_sql import PARSED_EXPORT, typed_lines_sql
from reelworks.sources.tables import FOREIGN_KEYS


def missing_parents_sql(condition: str) -> str:
    """Build SQL that finds foreign key violations among the lines matching ``condition``."""
    return f"""
    SELECT line_id, cell.table_name, column_name, parent AS parent_table, try_cast(value AS BIGINT) AS missing_id
    FROM cell JOIN database_line AS child USING (line_id)
    WHERE child.{condition} AND parent IS NOT NULL AND value IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM database_line AS p
        WHERE p.{condition} AND p.table_name = parent AND p.key[1] = try_cast(value AS BIGINT))"""


BROKEN_PRIMARY_KEYS = f"""
WITH {PARSED_EXPORT}
SELECT table_name, key[1] AS key_1, key[2] AS key_2, count(*) AS lines, min(line_id) AS first_line_id
FROM database_line WHERE well_formed
GROUP BY table_name, key HAVING lines > 1 OR list_count(key) < len(key)
"""

BROKEN_UNIQUE_RULES = f"""
WITH {PARSED_EXPORT}
SELECT line_id, 'store' AS table_name, min(line_id) OVER same AS first_line_id, count(*) OVER same AS lines
FROM {typed_lines_sql("store", "well_formed")} WHERE manager_staff_id IS NOT NULL
WINDOW same AS (PARTITION BY manager_staff_id) QUALIFY lines > 1
UNION ALL
SELECT line_id, 'rental', min(line_id) OVER loan, count(*) OVER loan AS lines
FROM {typed_lines_sql("rental", "well_formed")}
WHERE rental_date IS NOT NULL AND inventory_id IS NOT NULL AND customer_id IS NOT NULL
WINDOW loan AS (PARTITION BY rental_date, inventory_id, customer_id) QUALIFY lines > 1
"""

BROKEN_REFERENCES = f"WITH {PARSED_EXPORT} {missing_parents_sql('well_formed')}"

BROKEN_COLUMN_RULES = f"""
WITH {PARSED_EXPORT}
SELECT line_id, cell.table_name, column_name, rule
FROM cell JOIN database_line USING (line_id) WHERE well_formed AND rule IS NOT NULL
"""

ORPHAN_COUNTS = "\nUNION ALL\n".join(
    f"""
    SELECT '{child}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table, count(*) AS child_rows,
        count(*) FILTER (p.{column} IS NULL) AS orphan_rows,
        count(DISTINCT c.{column}) FILTER (p.{column} IS NULL) AS missing_ids
    FROM {child} AS c LEFT JOIN {parent} AS p ON c.{column} = p.{column}"""
    for child, column, parent in FOREIGN_KEYS
    if child in LARGE_TABLES
)
