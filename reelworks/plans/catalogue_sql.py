"""DuckDB reference queries for ``catalogue``."""

from reelworks.plans.facts_sql import RENTED_FILMS
from reelworks.plans.stock_sql import FILM_IN_STOCK
from reelworks.sources.export_sql import PARSED_EXPORT, typed_lines_sql

_OCCURRENCES = r"""(
    SELECT film_id, title, lower(unnest(words)) AS term, generate_subscripts(words, 1) AS position
    FROM (SELECT *, regexp_extract_all(concat(title, ' ', description), '[\p{L}\p{M}\p{Nd}]+') AS words FROM film)
)"""

SEARCH_VECTOR = f"""
SELECT film_id, term, string_agg(position::VARCHAR, ',' ORDER BY position) AS positions
FROM {_OCCURRENCES}
WHERE term NOT IN ('a', 'an', 'and', 'at', 'by', 'for', 'from', 'in', 'is', 'of', 'on', 'or', 's', 'the', 'to', 'with')
GROUP BY ALL
"""

FILM_SEARCH = f"""
SELECT film_id, title, count(*) AS matches,
    (SELECT count(*) FROM {RENTED_FILMS} AS r WHERE r.film_id = word.film_id) AS film_rentals,
    (SELECT count(*) FROM ({FILM_IN_STOCK}) AS s WHERE s.film_id = word.film_id) AS copies_in_stock
FROM {_OCCURRENCES} AS word WHERE term IN ('storm', 'keeper')
GROUP BY film_id, title HAVING count(DISTINCT term) = 2
"""

ADDED_FILMS = f"""
WITH {PARSED_EXPORT}
SELECT (SELECT coalesce(max(film_id), 0) FROM film) + row_number() OVER (ORDER BY line_id) AS film_id,
    title, description, NULL::INT AS release_year, language_id, 3::SMALLINT AS rental_duration,
    4.99::DECIMAL(4,2) AS rental_rate, NULL::SMALLINT AS length, 19.99::DECIMAL(5,2) AS replacement_cost,
    rating, TIMESTAMP '2006-03-01' AS last_update
FROM {typed_lines_sql("new_film", "valid")}
"""
