"""DuckDB reference queries for ``routines``."""

from reelworks.plans.billing_sql import balances_at_sql
from reelworks.plans.stock_sql import FILM_IN_STOCK, LATEST_OPEN_RENTALS

COPIES_OUT_REPORT = f"""
SELECT inventory_id, film_id, store_id, customer_id, last_day(rental_date) AS month_end,
    coalesce(on_shelf, 0) AS copies_in_stock, balance AS holder_balance
FROM inventory JOIN ({LATEST_OPEN_RENTALS}) USING (inventory_id)
LEFT JOIN (SELECT film_id, store_id, count(*) AS on_shelf FROM ({FILM_IN_STOCK}) GROUP BY ALL) USING (film_id, store_id)
LEFT JOIN ({balances_at_sql("2006-03-01")}) USING (customer_id)
"""
