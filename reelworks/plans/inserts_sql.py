"""DuckDB SQL equivalents of the ``inserts`` queries."""

from reelworks.sources.export_sql import PARSED_EXPORT, typed_lines_sql

PAYMENT_OUTCOMES = f"""
WITH {PARSED_EXPORT},
checked AS (
    SELECT line_id, payment_id, customer_id, staff_id, rental_id, amount, payment_date, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN customer_id IS NULL OR staff_id IS NULL OR rental_id IS NULL OR amount IS NULL OR payment_date IS NULL
            THEN 'not_null'
        WHEN customer_id NOT IN (SELECT customer_id FROM {typed_lines_sql("customer", "loaded")}) THEN 'unknown_customer'
        WHEN staff_id NOT IN (SELECT staff_id FROM {typed_lines_sql("staff", "loaded")}) THEN 'unknown_staff'
        WHEN rental_id NOT IN (SELECT rental_id FROM {typed_lines_sql("rental", "loaded")}) THEN 'unknown_rental'
    END AS fault
    FROM export_line LEFT JOIN {typed_lines_sql("payment", "well_formed")} USING (line_id)
    WHERE table_name = 'payment'
)
SELECT line_id,
    coalesce(fault, if(
        payment_id IS NOT NULL AND line_id > min(line_id) OVER (PARTITION BY fault, payment_id), 'duplicate', 'inserted'
    )) AS outcome,
    if(
        fault IS NULL AND payment_id IS NULL,
        coalesce(max(payment_id) OVER (), 0) + row_number() OVER (PARTITION BY fault, payment_id ORDER BY line_id),
        payment_id
    ) AS payment_id,
    customer_id, staff_id, rental_id, amount, payment_date
FROM checked
"""

STAFF_ACCOUNTS = f"""
WITH {PARSED_EXPORT},
checked AS (
    SELECT *, CASE
        WHEN store_id IS NULL OR first_name IS NULL OR last_name IS NULL OR address_id IS NULL THEN 'not_null'
        WHEN length(first_name) > 45 OR length(last_name) > 45 OR length(email) > 50 THEN 'length'
        WHEN address_id NOT IN (SELECT address_id FROM {typed_lines_sql("address", "loaded")}) THEN 'unknown_address'
        ELSE 'inserted'
    END AS outcome
    FROM {typed_lines_sql("staff", "well_formed")}
)
SELECT line_id, outcome,
    CASE WHEN outcome = 'inserted' THEN row_number() OVER (PARTITION BY outcome ORDER BY line_id)
        + (SELECT coalesce(max(customer_id), 0) FROM {typed_lines_sql("customer", "loaded")}) END AS customer_id,
    store_id, first_name, last_name, email, address_id,
    CASE WHEN outcome = 'inserted' THEN true END AS activebool,
    CASE WHEN outcome = 'inserted' THEN DATE '2006-03-01' END AS create_date,
    CASE WHEN outcome = 'inserted' THEN TIMESTAMP '2006-03-01' END AS last_update,
    NULL::INT AS active
FROM checked
"""
