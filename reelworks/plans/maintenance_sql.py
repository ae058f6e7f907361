"""DuckDB reference queries for ``maintenance``."""

from reelworks.sources.export_sql import PARSED_EXPORT, typed_lines_sql

NUMBERED_RENTALS = f"""
WITH {PARSED_EXPORT}
SELECT line_id, rental_id AS source_rental_id, rental_date,
    (SELECT coalesce(max(rental_id), 0) FROM rental) + row_number() OVER (ORDER BY rental_date NULLS LAST, line_id)
        AS rental_id
FROM {typed_lines_sql("rental", "well_formed")}
"""

CUSTOMERS_AFTER_DEACTIVATION = """
SELECT * EXCLUDE (lapsed)
    REPLACE (if(lapsed, TIMESTAMP '2006-03-01', last_update) AS last_update, if(lapsed, 0, active) AS active)
FROM (
    SELECT *, customer_id NOT IN (SELECT customer_id FROM rental WHERE rental_date >= '2005-09-01') AS lapsed
    FROM store_customer
)
"""

RENUMBERED_CUSTOMERS = """
SELECT table_name, row_id, customer_id AS old_customer_id, coalesce(new_id, customer_id) AS customer_id
FROM (
    SELECT 'store_customer' AS table_name, customer_id AS row_id, customer_id FROM store_customer
    UNION ALL SELECT 'rental', rental_id, customer_id FROM rental
    UNION ALL SELECT 'payment', payment_id, customer_id FROM payment
)
LEFT JOIN (
    SELECT customer_id, row_number() OVER (ORDER BY create_date, customer_id) AS new_id FROM store_customer
) USING (customer_id)
"""

CUSTOMER_DELETIONS = """
SELECT *, if(rentals = 0 AND payments = 0, 'deleted', 'refused') AS outcome
FROM (
    SELECT customer_id,
        (SELECT count(*) FROM rental WHERE customer_id = c.customer_id) AS rentals,
        (SELECT count(*) FROM payment WHERE customer_id = c.customer_id) AS payments
    FROM store_customer AS c WHERE NOT activebool
)
"""
