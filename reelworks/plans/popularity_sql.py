"""DuckDB reference queries for ``popularity``."""

from reelworks.plans.facts_sql import RENTALS_WITH_FILM, RENTED_FILMS

TOP_FILMS_BY_CATEGORY = f"""
SELECT name AS category, title AS film, count(*) AS number_of_rentals
FROM {RENTALS_WITH_FILM} LEFT JOIN film_category USING (film_id)
WHERE rental_date >= '2005-01-01' AND rental_date < '2005-07-01'
GROUP BY name, title
QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, title NULLS LAST) <= 10
ORDER BY category NULLS LAST, number_of_rentals DESC, film NULLS LAST
"""

FILM_POPULARITY = f"""
SELECT film_id, title, count(*) AS film_rentals, count(DISTINCT customer_id) AS renters,
    rank() OVER (ORDER BY count(*) DESC) AS popularity_rank
FROM {RENTED_FILMS} JOIN film USING (film_id)
GROUP BY film_id, title
"""

EXACT_DISTINCT_RENTERS = f"""
SELECT category_id, coalesce(month, 'all') AS yearmonth, count(*) AS rentals, count(DISTINCT customer_id) AS renters
FROM (SELECT *, strftime(rental_date, '%Y-%m') AS month FROM {RENTED_FILMS}) JOIN film_category USING (film_id)
GROUP BY category_id, ROLLUP (month)
"""
