"""DuckDB reference queries for the ``references`` module."""

from reelworks.sources.export_sql import PARSED_EXPORT

_RESTORED = f"""{PARSED_EXPORT},
restored AS (SELECT line_id, table_name, key, vals FROM database_line WHERE loaded),
link AS (
    SELECT line_id, cell.table_name AS child, column_name, position, parent, value::BIGINT AS id
    FROM cell SEMI JOIN restored USING (line_id) WHERE parent IS NOT NULL AND readable
)"""

PURGE_OUTCOMES = f"""
WITH RECURSIVE {_RESTORED},
requested AS (
    SELECT * FROM restored WHERE CASE table_name
        WHEN 'rental' THEN try_cast(vals[5] AS TIMESTAMP) < TIMESTAMP '2005-01-01'
        WHEN 'customer' THEN vals[7] = 'f'
        WHEN 'staff' THEN vals[7] = 'f'
        ELSE table_name IN ('inventory', 'film', 'actor', 'category', 'language', 'address', 'city', 'country')
    END
),
staying(line_id) AS (
    SELECT line_id FROM restored ANTI JOIN requested USING (line_id)
    UNION
    SELECT restored.line_id FROM staying JOIN link USING (line_id)
    JOIN restored ON restored.table_name = parent AND key[1] = id
),
blocking AS (
    SELECT parent, id, count(*) AS blockers, string_agg(DISTINCT child, ',' ORDER BY child) AS blocked_by
    FROM link SEMI JOIN staying USING (line_id) GROUP BY ALL
)
SELECT table_name, key[1] AS row_id, if(blockers IS NULL, 'deleted', 'refused') AS outcome,
    coalesce(blockers, 0) AS blockers, blocked_by
FROM requested LEFT JOIN blocking ON table_name = parent AND key[1] = id
"""

MOVED_KEYS = f"""
WITH {_RESTORED},
own_id AS (SELECT table_name AS parent, key[1] AS id FROM restored WHERE len(key) = 1 AND table_name != 'store'),
pinned AS (FROM link WHERE child || '.' || column_name IN ('address.city_id', 'city.country_id', 'rental.staff_id')),
moved AS (
    SELECT parent, id, try_cast(id::HUGEINT + 1000000000000 AS BIGINT) AS new_id
    FROM own_id AS own ANTI JOIN pinned USING (parent, id)
    WHERE new_id IS NOT NULL
        AND NOT EXISTS (FROM own_id WHERE parent = own.parent AND id = own.id::HUGEINT + 1000000000000)
),
followed AS (
    SELECT line_id, string_agg(coalesce(new_id, id), ',' ORDER BY position) AS parent_ids, count(new_id) AS changes
    FROM link LEFT JOIN moved USING (parent, id) GROUP BY line_id
),
stamp AS (SELECT line_id, try_cast(value AS TIMESTAMP) AS last_update FROM cell WHERE column_name = 'last_update')
SELECT table_name, array_to_string(key, ',') AS old_key,
    if(len(key) = 1, coalesce(new_id, key[1])::VARCHAR, parent_ids) AS new_key,
    coalesce(parent_ids, '') AS parent_ids,
    len(key) = 1 AND table_name != 'store' AND new_id IS NULL AS refused,
    CASE WHEN table_name != 'payment' AND (new_id IS NOT NULL OR changes > 0) THEN TIMESTAMP '2006-03-01'
         ELSE last_update END AS last_update
FROM restored LEFT JOIN followed USING (line_id) LEFT JOIN stamp USING (line_id)
LEFT JOIN moved ON table_name = parent AND key[1] = id
"""
