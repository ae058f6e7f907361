"""DuckDB reference queries for ``billing``."""

from reelworks.plans.facts_sql import RENTALS_WITH_CHARGES


def balances_at_sql(cutoff: str) -> str:
    """Build SQL for every known customer's balance as of ``cutoff`` (inclusive)."""
    return f"""
    SELECT customer_id, coalesce(rates, 0)::DECIMAL(18,2) AS rental_fees, coalesce(late, 0)::DECIMAL(18,2) AS late_fees,
        coalesce(paid, 0)::DECIMAL(18,2) AS payments, (rental_fees + late_fees - payments)::DECIMAL(18,2) AS balance
    FROM store_customer
    LEFT JOIN (
        SELECT customer_id, sum(rental_rate) AS rates, sum(late_fee) AS late
        FROM {RENTALS_WITH_CHARGES} WHERE rental_date <= '{cutoff}' GROUP BY ALL
    ) USING (customer_id)
    LEFT JOIN (
        SELECT customer_id, sum(amount) AS paid FROM payment WHERE payment_date <= '{cutoff}' GROUP BY ALL
    ) USING (customer_id)"""


CUSTOMER_BALANCES = balances_at_sql("2005-09-01")

CUSTOMER_LEDGER = f"""
SELECT *, (sum(amount) OVER (PARTITION BY customer_id ORDER BY entry_time, kind, entry_id))::DECIMAL(18,2) AS balance
FROM (
    SELECT 'charge' AS kind, rental_id AS entry_id, customer_id, rental_date AS entry_time,
        charge::DECIMAL(18,2) AS amount
    FROM {RENTALS_WITH_CHARGES}
    UNION ALL
    SELECT 'payment', payment_id, customer_id, payment_date, -amount FROM payment
)
"""

MONTH_END_BALANCES = f"""
SELECT customer_id, last_day(entry_time) AS month_end,
    sum(if(kind = 'charge', amount, 0))::DECIMAL(18,2) AS charges,
    sum(if(kind = 'payment', -amount, 0))::DECIMAL(18,2) AS payments,
    last(balance ORDER BY entry_time, kind, entry_id) AS balance
FROM ({CUSTOMER_LEDGER}) GROUP BY ALL
"""

RECEIVABLES_AGEING = f"""
WITH entry AS (
    SELECT *, date_diff('microsecond', entry_time, TIMESTAMP '2006-03-01') // 86400000000 AS age,
        sum(if(kind = 'charge', amount, 0)) OVER (PARTITION BY customer_id ORDER BY entry_time, kind, entry_id)
            + sum(if(kind = 'payment', amount, 0)) OVER (PARTITION BY customer_id) AS uncovered,
        if(kind = 'charge', greatest(least(amount, uncovered), 0), 0) AS owed
    FROM ({CUSTOMER_LEDGER}) WHERE entry_time <= '2006-03-01'
)
SELECT customer_id, sum(amount)::DECIMAL(18,2) AS balance,
    sum(if(age <= 30, owed, 0))::DECIMAL(18,2) AS days_0_30,
    sum(if(age BETWEEN 31 AND 60, owed, 0))::DECIMAL(18,2) AS days_31_60,
    sum(if(age BETWEEN 61 AND 90, owed, 0))::DECIMAL(18,2) AS days_61_90,
    (sum(amount) - days_0_30 - days_31_60 - days_61_90)::DECIMAL(18,2) AS older
FROM entry GROUP BY customer_id HAVING sum(amount) > 0
"""

RENTAL_PAYMENT_RECONCILIATION = f"""
SELECT rental_id, r.customer_id, charge::DECIMAL(18,2) AS due, coalesce(sum(amount), 0)::DECIMAL(18,2) AS paid,
    CASE WHEN count(amount) = 0 THEN 'unpaid' WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS status,
    count(*) FILTER (copy > 1) AS double_charges
FROM {RENTALS_WITH_CHARGES} AS r
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY rental_id, customer_id, amount, payment_date) AS copy FROM payment
) USING (rental_id)
GROUP BY rental_id, r.customer_id, charge HAVING paid != due
"""

OVERDUE_RENTALS = """
SELECT rental_id, customer_id, email, phone, title, rental_date + to_days(rental_duration) AS due_date,
    (date_diff('microsecond', due_date, TIMESTAMP '2006-03-01') // 86400000000)::INT AS days_overdue,
    if(days_overdue > 2 * rental_duration::INT, replacement_cost, 0)::DECIMAL(5,2) AS replacement_due
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
LEFT JOIN store_customer USING (customer_id) LEFT JOIN address USING (address_id)
WHERE return_date IS NULL AND due_date < '2006-03-01'
"""
