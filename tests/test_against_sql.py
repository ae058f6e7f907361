"""Compare every exact batch result with its reference SQL query on three very different databases."""

import pytest

from reelworks.plans import (
    loads,
    popularity,
    references,
    spend,
    views,
)

ORDERED_JOBS = {
    popularity.top_films_by_category,
    spend.trimmed_customer_value,
    views.sales_by_film_category,
    views.sales_by_store,
}
