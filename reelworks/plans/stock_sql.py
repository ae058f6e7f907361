"""DuckDB SQL equivalents of the ``stock`` queries."""

INVENTORY_IN_STOCK = """
SELECT inventory_id, inventory_id NOT IN (SELECT inventory_id FROM rental WHERE return_date IS NULL) AS in_stock
FROM inventory
"""

_COPIES = f"SELECT film_id, store_id, inventory_id FROM inventory JOIN ({INVENTORY_IN_STOCK}) USING (inventory_id)"

FILM_IN_STOCK = f"{_COPIES} WHERE in_stock"

FILM_NOT_IN_STOCK = f"{_COPIES} WHERE NOT in_stock"

LATEST_OPEN_RENTALS = """
SELECT * FROM rental WHERE return_date IS NULL
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) = 1
"""

INVENTORY_HELD_BY_CUSTOMER = f"""
SELECT inventory_id, customer_id FROM inventory LEFT JOIN ({LATEST_OPEN_RENTALS}) USING (inventory_id)
"""

OVERLAPPING_RENTALS = """
SELECT later.rental_id, inventory_id, count(*) AS blockers,
    first(earlier.rental_id ORDER BY earlier.rental_date, earlier.rental_id) AS first_blocker_id
FROM rental AS later JOIN rental AS earlier USING (inventory_id)
WHERE (earlier.rental_date, earlier.rental_id) < (later.rental_date, later.rental_id)
    AND coalesce(earlier.return_date, 'infinity') > later.rental_date
GROUP BY ALL
"""

_LOANS_OF_2005 = """
loan AS (
    SELECT film_id, store_id, inventory_id,
        greatest(rental_date, '2005-01-01') AS taken, least(return_date, '2006-01-01') AS back
    FROM rental JOIN inventory USING (inventory_id) WHERE taken < back
)"""

COPY_UTILISATION = f"""
WITH {_LOANS_OF_2005}, span AS (
    SELECT *, epoch_us(lead(start) OVER (PARTITION BY inventory_id ORDER BY start)) - epoch_us(start) AS micros
    FROM (SELECT inventory_id, taken AS start FROM loan UNION SELECT inventory_id, back FROM loan)
), on_loan AS (
    FROM span
    WHERE EXISTS (FROM loan WHERE loan.inventory_id = span.inventory_id AND taken <= start AND start < back)
)
SELECT film_id, store_id, count(DISTINCT inventory_id) AS copies, count(*) FILTER (micros IS NULL) AS idle_copies,
    coalesce(sum(micros), 0) / 1e6 / (copies * 365 * 86400) AS utilisation
FROM inventory LEFT JOIN on_loan USING (inventory_id) GROUP BY film_id, store_id
"""

FILM_STOCKOUTS = f"""
WITH {_LOANS_OF_2005}, span AS (
    SELECT *, lead(start) OVER (PARTITION BY film_id, store_id ORDER BY start) AS stop
    FROM (SELECT film_id, store_id, taken AS start FROM loan UNION SELECT film_id, store_id, back FROM loan)
), sold_out AS (
    SELECT film_id, store_id, copies, start, stop,
        lag(stop) OVER (PARTITION BY film_id, store_id ORDER BY start) IS DISTINCT FROM start AS begins
    FROM span JOIN loan USING (film_id, store_id)
    JOIN (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL) USING (film_id, store_id)
    WHERE taken <= start AND start < back
    GROUP BY film_id, store_id, copies, start, stop HAVING count(DISTINCT inventory_id) = copies
)
SELECT film_id, store_id, copies, count(*) FILTER (begins) AS stockouts,
    sum(epoch_us(stop) - epoch_us(start)) / 1e6 AS seconds_out
FROM sold_out GROUP BY ALL
"""
