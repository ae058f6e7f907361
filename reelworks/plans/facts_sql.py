"""DuckDB SQL subqueries equivalent to the rental enrichments in ``facts``."""

RENTED_FILMS = (
    "(SELECT rental.*, film_id FROM rental JOIN inventory USING (inventory_id))"
)

RENTALS_WITH_FILM = """(
    SELECT rental.*, film.film_id, title
    FROM rental LEFT JOIN inventory USING (inventory_id) LEFT JOIN film ON film.film_id = inventory.film_id
)"""

RENTALS_WITH_CHARGES = """(
    SELECT rental.*, rental_rate,
        greatest(date_diff('microsecond', rental_date, return_date) // 86400000000 - rental_duration, 0) AS late_fee,
        rental_rate + late_fee AS charge
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
)"""
