"""DuckDB reference queries for ``rewards``."""

_REWARDED_MONTHS = """(
    SELECT customer_id, last_day(payment_date) AS month_end, count(*) AS payments,
        sum(amount)::DECIMAL(18,2) AS total_amount
    FROM payment SEMI JOIN store_customer USING (customer_id)
    GROUP BY ALL HAVING payments > 3 AND total_amount > 20
)"""

JULY_2005_REWARDS = f"""
SELECT * FROM store_customer
WHERE customer_id IN (SELECT customer_id FROM {_REWARDED_MONTHS} WHERE month_end = '2005-07-31')
"""

REWARDS_HISTORY = f"""
SELECT * EXCLUDE (run), (row_number() OVER (PARTITION BY customer_id, run ORDER BY month_end))::INT AS streak
FROM (
    SELECT *, 12 * year(month_end) + month(month_end) - rank() OVER (PARTITION BY customer_id ORDER BY month_end) AS run
    FROM {_REWARDED_MONTHS}
)
"""
