"""DuckDB SQL equivalents of the ``corentals`` queries. All pairs are generated, without pruning."""

from reelworks.plans.facts_sql import RENTED_FILMS
from reelworks.plans.recommendations_sql import WATCHED_FILMS

_LINKS = f"""
checkout AS (SELECT DISTINCT customer_id, rental_date, film_id FROM {RENTED_FILMS}),
link AS (
    SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS together
    FROM checkout AS a JOIN checkout AS b USING (customer_id, rental_date)
    WHERE film_a != film_b GROUP BY ALL
)"""

FILM_LINKS = f"WITH {_LINKS} SELECT * FROM link"

FILMS_RENTED_TOGETHER = f"""
WITH {_LINKS}, held AS (SELECT film_id, count(*) AS checkouts FROM checkout GROUP BY ALL)
SELECT film_a, film_b, together,
    together * (SELECT count(DISTINCT (customer_id, rental_date)) FROM checkout) / (a.checkouts * b.checkouts) AS lift
FROM link JOIN held AS a ON a.film_id = film_a JOIN held AS b ON b.film_id = film_b
WHERE film_a < film_b AND together >= 2
"""

CORENTAL_RECOMMENDATIONS = f"""
WITH {_LINKS}, watched AS ({WATCHED_FILMS}),
neighbour AS (FROM link QUALIFY row_number() OVER (PARTITION BY film_a ORDER BY together DESC, film_b) <= 10),
candidate AS (
    SELECT customer_id, film_b AS film_id, sum(together)::BIGINT AS score
    FROM watched JOIN neighbour ON film_a = watched.film_id GROUP BY ALL
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, film_id) AS recommendation,
    film_id, score
FROM candidate ANTI JOIN watched USING (customer_id, film_id) QUALIFY recommendation <= 10
"""

FILM_BUNDLES = f"""
WITH RECURSIVE {_LINKS}, strong AS (FROM link WHERE together >= 3),
reach(film_id, origin) AS (
    SELECT film_a, film_a FROM strong
    UNION
    SELECT film_b, origin FROM reach JOIN strong ON film_a = film_id WHERE origin < film_b
)
SELECT film_id, min(origin) AS bundle_id, count(*) OVER (PARTITION BY min(origin)) AS bundle_size
FROM reach GROUP BY film_id
"""

SIMILAR_CUSTOMERS = f"""
WITH member AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS films FROM ({WATCHED_FILMS}) QUALIFY films >= 5
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared_films,
    shared_films / (a.films + b.films - shared_films) AS similarity
FROM member AS a JOIN member AS b USING (film_id) WHERE customer_a < customer_b
GROUP BY customer_a, customer_b, a.films, b.films HAVING similarity >= 0.5
"""
