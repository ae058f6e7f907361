"""Co-rental analysis: films rented together, and customers with similar rental histories.

A *checkout* is the set of films rented by one customer at the same timestamp. Only rentals of known
copies are counted. All accounts are included, even the walk-in account.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from reelworks.operators.baskets import Baskets
from reelworks.operators.graph import connected_components, page_rank
from reelworks.operators.similarity import find_similar_sets
from reelworks.operators.skew import SkewedGroups
from reelworks.plans.facts import find_skewed_customers, get_rented_films
from reelworks.plans.recommendations import POSITION, best_per_customer, watched_films
from reelworks.sources.scratch import materialise
from reelworks.sources.tables import Source, Tables, open_tables


def build_checkout_baskets(tables: Tables) -> Baskets:
    """Build one basket of film ids per checkout."""
    return Baskets(get_rented_films(tables), ["customer_id", "rental_date"], "film_id")


def films_rented_together(
    spark: SparkSession, source: Source, min_together: int = 2
) -> DataFrame:
    """Return film pairs that co-occur in at least ``min_together`` checkouts. A ``lift`` of 1 means independence."""
    baskets = build_checkout_baskets(open_tables(spark, source))
    item_counts_df = materialise(baskets.item_counts())
    lift = (
        col("together")
        * float(baskets.count())
        / (col("with_a").cast("double") * col("with_b"))
    )
    return (
        baskets.pairs(min_together)
        .join(item_counts_df.toDF("a", "with_a"), "a")
        .join(item_counts_df.toDF("b", "with_b"), "b")
        .select("a", "b", "together", lift)
        .toDF("film_a", "film_b", "together", "lift")
    )


def compute_neighbour_votes(
    watched_df: DataFrame, neighbours: DataFrame, votes_per_film: int
) -> DataFrame:
    """Return one vote, with its ``weight``, for each neighbour of each film a customer has watched.

    ``votes_per_film`` is the maximum number of neighbours per film and is used only to size tasks.
    """
    items_df = watched_df.selectExpr("customer_id", "film_id AS item")
    votes_df = SkewedGroups(items_df, ["item"], votes_per_film).join(
        items_df, materialise(neighbours)
    )
    return votes_df.drop("item").withColumnRenamed("neighbour", "film_id")


def top_k_unseen_films(
    votes_df: DataFrame,
    watched_df: DataFrame,
    k: int,
    votes_per_film: int,
    tie_breaks: Sequence[str] = (),
) -> DataFrame:
    """Return each customer's top ``k`` unseen films, ranked by total vote weight (``score``).

    Ties are broken by the votes' ``tie_breaks`` columns descending, then by film id ascending. Watched films
    are flagged and unioned with the votes, so one shuffle covers scoring, excluding them and taking the top ``k``.
    The task count is based on ``votes_per_film`` votes per watched film.
    """
    exclusions_df = watched_df.selectExpr("customer_id", "film_id", "true AS seen")

    def rank_candidates(candidates_df: DataFrame) -> DataFrame:
        scores_df = candidates_df.groupBy("customer_id", "film_id").agg(
            F.sum("weight").alias("score"),
            *(F.max(column).alias(column) for column in ("seen", *tie_breaks))
        )
        return best_per_customer(
            scores_df.where("seen IS NULL"),
            [*map(desc, ("score", *tie_breaks)), "film_id"],
            k,
        )

    skewed_customers = find_skewed_customers(watched_df, votes_per_film + 1)
    top_k_df = skewed_customers.per_group(
        votes_df.unionByName(exclusions_df, allowMissingColumns=True), rank_candidates
    )
    return top_k_df.select(*POSITION, "film_id", "score")


def corental_recommendations(
    spark: SparkSession, source: Source, k: int = 10, neighbours: int = 10
) -> DataFrame:
    """Recommend the unseen films most often rented together with the films a customer has watched.

    Each watched film votes for its nearest ``neighbours``, weighted by the number of shared checkouts.
    """
    tables = open_tables(spark, source)
    watched_df = materialise(watched_films(spark, tables))
    votes_df = compute_neighbour_votes(
        watched_df, build_checkout_baskets(tables).neighbours(neighbours), neighbours
    )
    return top_k_unseen_films(votes_df, watched_df, k, neighbours)


def film_centrality(
    spark: SparkSession, source: Source, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank for each film with an edge in the co-rental graph, as an alternative to raw popularity."""
    return page_rank(
        build_checkout_baskets(open_tables(spark, source)), damping, tolerance
    ).toDF("film_id", "strength", "score")


def film_bundles(
    spark: SparkSession, source: Source, min_together: int = 3
) -> DataFrame:
    """Group films into connected components, where edges are pairs sharing at least ``min_together`` checkouts."""
    edges_df = build_checkout_baskets(open_tables(spark, source)).pairs(min_together)
    return connected_components(edges_df).toDF("film_id", "bundle_id", "bundle_size")


def similar_customers(
    spark: SparkSession,
    source: Source,
    threshold: float = 0.5,
    min_films: int = 5,
    miss_chance: float = 0.02,
) -> DataFrame:
    """Return customer pairs whose sets of rented films have a Jaccard similarity of at least ``threshold``.

    A pair that shares only popular films is missed with probability at most ``miss_chance``. Setting it to 0
    finds every pair, but the cost is then quadratic in the number of renters per film.
    """
    rentals_df = get_rented_films(open_tables(spark, source))
    pairs_df = find_similar_sets(
        rentals_df, "customer_id", "film_id", threshold, min_films, miss_chance
    )
    return pairs_df.toDF("customer_a", "customer_b", "shared_films", "similarity")
