"""DuckDB SQL equivalents of the ``views`` queries."""

from reelworks.functions.text_sql import array_to_text_sql
from reelworks.sources.export_sql import PARSED_EXPORT, typed_lines_sql

ACTOR_INFO = """
SELECT actor_id, first_name, last_name, string_agg(DISTINCT entry, ', ' ORDER BY entry) AS film_info
FROM actor LEFT JOIN (
    SELECT actor_id, name || ': ' || string_agg(title, ', ' ORDER BY title) AS entry
    FROM film_actor JOIN film USING (film_id) JOIN film_category USING (film_id)
    GROUP BY actor_id, category_id, name
) USING (actor_id)
GROUP BY ALL
"""

CUSTOMER_LIST = """
SELECT customer_id AS id, first_name || ' ' || last_name AS name, address.address, postal_code AS zip_code,
    phone, city, country, if(activebool, 'active', '') AS notes, store_id AS sid
FROM store_customer JOIN address USING (address_id)
"""

STAFF_LIST = f"""
WITH {PARSED_EXPORT}
SELECT staff_id AS id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code,
    phone, city, country, store_id AS sid
FROM {typed_lines_sql("staff", "loaded")}
JOIN {typed_lines_sql("address", "loaded")} USING (address_id)
JOIN {typed_lines_sql("city", "loaded")} USING (city_id)
JOIN {typed_lines_sql("country", "loaded")} USING (country_id)
"""

_CATALOGUE = """
SELECT film_id AS fid, title, description, name AS category, rental_rate AS price, length, rating,
    string_agg(actor_name, ', ' ORDER BY actor_name) AS actors
FROM film JOIN film_category USING (film_id) JOIN film_actor USING (film_id)
JOIN (SELECT actor_id, {name} AS actor_name FROM actor) USING (actor_id)
GROUP BY ALL
"""

FILM_LIST = _CATALOGUE.format(name="first_name || ' ' || last_name")

CAPITALISED_FILM_LIST = _CATALOGUE.format(
    name="upper(first_name[1]) || lower(first_name[2:]) || upper(last_name[1]) || lower(last_name[2:])"
)

SALES_BY_FILM_CATEGORY = """
SELECT name AS category, sum(amount)::DECIMAL(18,2) AS total_sales
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
JOIN film USING (film_id) JOIN film_category USING (film_id)
GROUP BY name ORDER BY total_sales DESC, category
"""

SALES_BY_STORE = """
SELECT store_id, city || ',' || country AS store, manager_first_name || ' ' || manager_last_name AS manager,
    sum(amount)::DECIMAL(18,2) AS total_sales
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
JOIN store USING (store_id) JOIN address USING (address_id)
GROUP BY store_id, city, country, manager ORDER BY country, city, store_id
"""

HOUSEHOLD_EMAILS = """
SELECT address_id, count(*) AS customers, string_agg(email, ', ' ORDER BY email) AS emails,
    string_agg(DISTINCT email, ', ' ORDER BY email) AS distinct_emails
FROM store_customer GROUP BY address_id
"""

FILM_FEATURES = f"SELECT film_id, {array_to_text_sql('special_features')} AS features_text FROM film"
