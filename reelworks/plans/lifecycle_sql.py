"""DuckDB SQL equivalents of the ``lifecycle`` queries."""

from reelworks.functions.text_sql import array_to_text_sql
from reelworks.plans import habits_sql, tiers_sql

CUSTOMER_PROFILES = f"""
WITH actors AS (
    SELECT customer_id, list(actor_name ORDER BY place) AS actor_names FROM ({habits_sql.FAVOURITE_ACTORS}) GROUP BY ALL
), categories AS (
    SELECT customer_id, list(category ORDER BY place) AS category_names
    FROM ({habits_sql.FAVOURITE_CATEGORIES}) GROUP BY ALL
)
SELECT customer_id, early.revenue::DOUBLE AS first_30_days_revenue, customer_value_tier,
    {array_to_text_sql("first_titles")} AS first_rental, {array_to_text_sql("last_titles")} AS last_rental,
    last_rental_datetime, floor(avg_time_seconds / 86400 + 0.5)::INT AS avg_days_between_rentals,
    lifetime.revenue::DOUBLE AS lifetime_revenue,
    {array_to_text_sql("actor_names")} AS favourite_actors, {array_to_text_sql("category_names")} AS favourite_categories
FROM store_customer
LEFT JOIN ({tiers_sql.CUSTOMER_VALUE_TIER}) AS early USING (customer_id)
LEFT JOIN ({tiers_sql.LIFETIME_REVENUE}) AS lifetime USING (customer_id)
LEFT JOIN ({habits_sql.FIRST_LAST_RENTAL_FILMS}) USING (customer_id)
LEFT JOIN ({habits_sql.TIME_BETWEEN_RENTALS}) USING (customer_id)
LEFT JOIN actors USING (customer_id)
LEFT JOIN categories USING (customer_id)
"""

CUSTOMER_LIFECYCLE = f"""
SELECT * RENAME (last_rental_datetime AS last_rental_date)
FROM (SELECT * REPLACE (last_rental_datetime::DATE AS last_rental_datetime) FROM ({CUSTOMER_PROFILES}))
"""

CHANGED_CUSTOMERS = """
SELECT r.customer_id, high_watermark,
    count(DISTINCT rental_id) FILTER (rental_date > coalesce(high_watermark, '-infinity')) AS new_rentals,
    count(*) FILTER (payment_date > coalesce(high_watermark, '-infinity')) AS new_payments,
    new_rentals > 0 AS found_by_cursor
FROM (SELECT *, max(rental_date) FILTER (rental_date < '2006-02-15') OVER () AS high_watermark FROM rental) AS r
LEFT JOIN payment USING (rental_id)
GROUP BY r.customer_id, high_watermark HAVING new_rentals + new_payments > 0
"""
