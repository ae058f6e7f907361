"""DuckDB SQL equivalents of the ``habits`` queries."""

from reelworks.plans.facts_sql import RENTALS_WITH_FILM

RENTAL_DETAIL = f"""
SELECT rental_id, payment_id, r.customer_id, r.rental_date::DATE AS rental_date, r.rental_date AS rental_datetime,
    amount AS revenue, title AS film_name
FROM {RENTALS_WITH_FILM} AS r LEFT JOIN payment USING (rental_id)
"""

CUSTOMER_KEY_DATES = """
SELECT customer_id, min(rental_date) AS first_rental_datetime, max(rental_date) AS last_rental_datetime,
    first_rental_datetime::DATE AS first_rental_date, last_rental_datetime::DATE AS last_rental_date
FROM rental GROUP BY customer_id
"""

FIRST_LAST_RENTAL_FILMS = f"""
SELECT customer_id, first_rental_datetime, last_rental_datetime,
    list(film_name ORDER BY film_name NULLS LAST) FILTER (rental_datetime = first_rental_datetime) AS first_titles,
    list(film_name ORDER BY film_name NULLS LAST) FILTER (rental_datetime = last_rental_datetime) AS last_titles
FROM ({RENTAL_DETAIL}) JOIN ({CUSTOMER_KEY_DATES}) USING (customer_id) GROUP BY ALL
"""

TIME_BETWEEN_RENTALS = """
SELECT customer_id, count(*) AS visits,
    sum(gap) / 1e6 / count(gap) AS avg_time_seconds, max(gap) / 1e6 AS max_time_seconds
FROM (
    SELECT customer_id, visit - lag(visit) OVER (PARTITION BY customer_id ORDER BY visit) AS gap
    FROM (SELECT DISTINCT customer_id, epoch_us(rental_date) AS visit FROM rental)
)
GROUP BY customer_id HAVING visits > 1
"""

FAVOURITE_ACTORS = f"""
SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, a.actor_id NULLS LAST))::INT AS place,
    a.actor_id, any_value(first_name || ' ' || last_name) AS actor_name, count(*) AS appearances
FROM {RENTALS_WITH_FILM} LEFT JOIN film_actor AS credit USING (film_id)
LEFT JOIN actor AS a ON a.actor_id = credit.actor_id
GROUP BY customer_id, a.actor_id QUALIFY place <= 3
"""

FAVOURITE_CATEGORIES = f"""
SELECT customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category_id NULLS LAST))::INT AS place,
    category_id, category, count(*) AS appearances
FROM {RENTALS_WITH_FILM}
LEFT JOIN (SELECT *, min(name) OVER (PARTITION BY category_id) AS category FROM film_category) USING (film_id)
GROUP BY customer_id, category_id, category QUALIFY place <= 3
"""
