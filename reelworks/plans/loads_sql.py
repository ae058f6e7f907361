"""DuckDB SQL equivalents of the ``loads`` queries."""

RENTAL_FEED_REJECTS = """
UNPIVOT (
    SELECT DISTINCT change_id, load_hour,
        CASE WHEN f.rental_date IS NULL THEN 'not_null' END AS rental_date,
        CASE WHEN f.inventory_id IS NULL THEN 'not_null'
             WHEN f.inventory_id NOT IN (SELECT inventory_id FROM inventory) THEN 'foreign_key' END AS inventory_id,
        CASE WHEN f.customer_id IS NULL THEN 'not_null'
             WHEN f.customer_id NOT IN (SELECT customer_id FROM store_customer) THEN 'foreign_key' END AS customer_id,
        CASE WHEN f.staff_id IS NULL THEN 'not_null' END AS staff_id
    FROM rental_feed AS f
) ON rental_date, inventory_id, customer_id, staff_id INTO NAME column_name VALUE rule
"""

ACCEPTED_CHANGES = f"SELECT DISTINCT * FROM rental_feed ANTI JOIN ({RENTAL_FEED_REJECTS}) USING (change_id)"

MERGED_RENTALS = f"""
WITH numbered AS (
    SELECT * REPLACE (coalesce(
        rental_id,
        (SELECT coalesce(max(rental_id), 0) FROM (FROM rental UNION ALL BY NAME FROM rental_feed))
            + row_number() OVER (PARTITION BY rental_id ORDER BY change_id)
    ) AS rental_id)
    FROM ({ACCEPTED_CHANGES})
), winner AS (
    FROM numbered QUALIFY change_id = max(change_id) OVER (PARTITION BY rental_id)
), merged AS (
    SELECT *, 'kept' AS action FROM rental ANTI JOIN winner USING (rental_id)
    UNION ALL
    SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, load_hour,
        if(rental_id IN (SELECT rental_id FROM rental), 'updated', 'inserted')
    FROM winner
)
SELECT * FROM merged AS this
WHERE action != 'inserted' OR NOT EXISTS (
    SELECT 1 FROM merged AS other
    WHERE other.rental_date = this.rental_date AND other.inventory_id = this.inventory_id
        AND other.customer_id = this.customer_id AND (other.action != 'inserted' OR other.rental_id < this.rental_id)
)
"""

LOAD_ORDER_AUDIT = """
WITH arrival AS (
    FROM rental_feed ANTI JOIN rental USING (rental_id)
    WHERE rental_id IS NOT NULL AND rental_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY load_hour, change_id) = 1
), delivery AS (
    SELECT load_hour, count(*) AS delivered, count(DISTINCT change_id) AS changes,
        (SELECT count(*) FROM arrival WHERE load_hour = f.load_hour) AS new_rentals,
        greatest(
            (SELECT max(rental_date) FROM rental), (SELECT max(rental_date) FROM arrival WHERE load_hour < f.load_hour)
        ) AS cursor_before
    FROM rental_feed AS f GROUP BY load_hour
)
SELECT *, (SELECT count(*) FROM arrival WHERE load_hour = d.load_hour AND rental_date <= d.cursor_before) AS missed
FROM delivery AS d
"""
