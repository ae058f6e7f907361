"""DuckDB SQL equivalents of the ``tiers`` queries."""


def tier_sql(pct_rank: str) -> str:
    """Build a SQL expression that maps a percent rank to a tier letter."""
    return f"""CASE WHEN {pct_rank} >= 0.9 THEN 'A' WHEN {pct_rank} >= 0.8 THEN 'B' WHEN {pct_rank} >= 0.6 THEN 'C'
        WHEN {pct_rank} >= 0.4 THEN 'D' WHEN {pct_rank} >= 0.2 THEN 'E' ELSE 'F' END"""


FIRST_30_DAYS_REVENUE = """
SELECT r.customer_id, (sum(amount) FILTER (day < 30))::DECIMAL(18,2) AS revenue
FROM (SELECT *, rental_date::DATE - min(rental_date::DATE) OVER (PARTITION BY customer_id) AS day FROM rental) AS r
LEFT JOIN payment USING (rental_id)
GROUP BY ALL
"""

LIFETIME_REVENUE = """
SELECT rental.customer_id, sum(amount)::DECIMAL(18,2) AS revenue
FROM rental LEFT JOIN payment USING (rental_id) GROUP BY ALL
"""

CUSTOMER_VALUE_TIER = f"""
SELECT *, {tier_sql("pct_rank")} AS customer_value_tier
FROM (
    SELECT *, if(revenue IS NULL, NULL, percent_rank() OVER (PARTITION BY revenue IS NULL ORDER BY revenue)) AS pct_rank
    FROM ({FIRST_30_DAYS_REVENUE}) SEMI JOIN store_customer USING (customer_id)
)
"""

TIER_COHORT_RETENTION = f"""
WITH member AS (
    SELECT customer_id, customer_value_tier AS tier, start, count(*) OVER (PARTITION BY start, tier) AS cohort_size
    FROM ({CUSTOMER_VALUE_TIER})
    JOIN (SELECT customer_id, date_trunc('month', min(rental_date)) AS start FROM rental GROUP BY ALL)
        USING (customer_id)
)
SELECT strftime(start, '%Y-%m') AS cohort, tier, date_diff('month', start, rental_date)::INT AS month_number,
    cohort_size, count(DISTINCT member.customer_id) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(amount), 0)::DECIMAL(18,2) AS revenue
FROM member JOIN rental USING (customer_id) LEFT JOIN payment USING (rental_id)
GROUP BY cohort, tier, month_number, cohort_size
"""
