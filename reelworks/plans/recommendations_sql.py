"""DuckDB reference queries for ``recommendations``. All candidates are scored, with no pruning."""

from reelworks.plans.facts_sql import RENTALS_WITH_FILM, RENTED_FILMS
from reelworks.plans.stock_sql import FILM_IN_STOCK

WATCHED_FILMS = (
    f"SELECT customer_id, film_id, count(*) AS rentals FROM {RENTED_FILMS} GROUP BY ALL"
)

_POPULARITY = (
    f"(SELECT film_id, count(*) AS popularity FROM {RENTED_FILMS} GROUP BY ALL)"
)

CATEGORY_AFFINITY = f"""
SELECT customer_id, category_id, count(*) AS rentals,
    rank() OVER (PARTITION BY customer_id ORDER BY rentals DESC) AS rnk
FROM {RENTALS_WITH_FILM} LEFT JOIN film_category USING (film_id)
GROUP BY customer_id, category_id
"""

_CANDIDATES = f"""(
    SELECT customer_id, email, store_id, film_id, title, category_id, name, popularity, rnk, popularity // rnk AS score
    FROM store_customer
    JOIN ({CATEGORY_AFFINITY}) USING (customer_id)
    JOIN film_category USING (category_id)
    JOIN film USING (film_id)
    JOIN {_POPULARITY} USING (film_id)
    ANTI JOIN ({WATCHED_FILMS}) USING (customer_id, film_id)
)"""

_POSITION = """row_number() OVER (
    PARTITION BY customer_id ORDER BY score DESC, popularity DESC, film_id, category_id) AS recommendation"""

WEIGHTED_FILMS = f"""
SELECT customer_id, {_POSITION}, film_id, category_id, popularity, rnk, score
FROM {_CANDIDATES} QUALIFY recommendation <= 10
"""

FILM_RECOMMENDATIONS = f"""
SELECT customer_id, email AS customer, {_POSITION}, title AS film, name AS category
FROM {_CANDIDATES} QUALIFY recommendation <= 10
"""

IN_STOCK_RECOMMENDATIONS = f"""
SELECT customer_id, {_POSITION}, film_id, category_id, score, copies_in_stock
FROM {_CANDIDATES}
JOIN (SELECT film_id, store_id, count(*) AS copies_in_stock FROM ({FILM_IN_STOCK}) GROUP BY ALL)
    USING (film_id, store_id)
QUALIFY recommendation <= 10
"""


def recommendations_as_of_sql(cutoff: str) -> str:
    """Build a subquery that computes recommendations from rentals before ``cutoff``."""
    return f"(WITH rental AS (FROM main.rental WHERE rental_date < '{cutoff}') {WEIGHTED_FILMS})"


RECOMMENDATION_BACKTEST = f"""
SELECT recommendation, count(*) AS recommended, count(is_hit) AS hits, hits / recommended AS hit_rate
FROM {recommendations_as_of_sql("2005-12-01")}
LEFT JOIN (
    SELECT DISTINCT customer_id, film_id, true AS is_hit FROM {RENTED_FILMS} WHERE rental_date >= '2005-12-01'
) USING (customer_id, film_id)
GROUP BY recommendation
"""

ACTOR_BASED_RECOMMENDATIONS = f"""
WITH favourite AS (
    SELECT customer_id, actor_id, count(*) AS appearances
    FROM {RENTED_FILMS} JOIN film_actor USING (film_id)
    GROUP BY customer_id, actor_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY appearances DESC, actor_id) <= 3
), candidate AS (
    SELECT customer_id, film_id, popularity, sum(appearances)::BIGINT AS score
    FROM favourite JOIN film_actor USING (actor_id) JOIN {_POPULARITY} USING (film_id)
    ANTI JOIN ({WATCHED_FILMS}) USING (customer_id, film_id)
    GROUP BY ALL
)
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, popularity DESC, film_id) AS recommendation,
    film_id, score
FROM candidate QUALIFY recommendation <= 10
"""

UNWATCHED_FILM_COUNTS = f"""
SELECT customer_id, category_id, count(rentals) AS watched, count(*) - watched AS unwatched
FROM (SELECT customer_id, film_id FROM store_customer, film)
LEFT JOIN ({WATCHED_FILMS}) USING (customer_id, film_id)
LEFT JOIN film_category USING (film_id)
GROUP BY customer_id, category_id
"""
