"""DuckDB SQL equivalents of the ``spend`` queries."""

CUSTOMER_MONTHLY_VALUE = """
SELECT *, percent_rank() OVER (PARTITION BY store, yearmonth ORDER BY total_value DESC) AS pct_rank
FROM (
    SELECT a.city AS store, strftime(r.rental_date, '%Y-%m') AS yearmonth, p.customer_id,
        sum(p.amount)::DECIMAL(18,2) AS total_value
    FROM payment AS p
    JOIN rental AS r ON r.rental_id = p.rental_id AND year(r.rental_date) = 2005
    LEFT JOIN (store_customer AS c JOIN store AS s USING (store_id) JOIN address AS a ON a.address_id = s.address_id)
        ON c.customer_id = p.customer_id
    GROUP BY ALL
)
"""

TRIMMED_CUSTOMER_VALUE = f"""
SELECT store, yearmonth, sum(total_value)::DOUBLE / count(*) AS avg_customer_value
FROM ({CUSTOMER_MONTHLY_VALUE}) WHERE pct_rank > 0.1 AND pct_rank < 0.9
GROUP BY ALL ORDER BY store NULLS LAST, yearmonth
"""
