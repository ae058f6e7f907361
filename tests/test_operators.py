"""Test the generic operators against brute-force results on small, multi-partition datasets."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc,
    expr,
    lit,
    percent_rank,
    rank,
    row_number,
    spark_partition_id,
)

from reelworks.operators import sizing
from reelworks.operators.baskets import Baskets
from reelworks.operators.graph import connected_components, page_rank
from reelworks.operators.ordered import with_running_aggregates, with_sequential_ids
from reelworks.operators.ranking import top_k, with_ranks
from reelworks.operators.similarity import find_similar_sets
from reelworks.operators.skew import SkewedGroups
from tests.support import get_physical_plan, rows, settings

pytestmark = pytest.mark.usefixtures("distributed")


@pytest.fixture
def frame(spark):
    return lambda columns, values: spark.createDataFrame(
        pa.table(list(map(list, zip(*values))), columns.split())
    )


@pytest.fixture
def skewed(frame):
    """Most rows share one key, and both keys and values can be null."""
    rng = random.Random(1)
    values = [
        (rng.choice([1, 1, 1, 1, 2, None]), i, rng.choice([None, -3, 0, 2, 9, i]))
        for i in range(500)
    ]
    return frame("key position value", rng.sample(values, len(values)))


@pytest.mark.parametrize("one_task_bytes", [0, 1 << 30], ids=["sliced", "whole"])
@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("before", [False, True])
def test_running_aggregates_match_window_functions(
    skewed, monkeypatch, one_task_bytes, by, before
):
    monkeypatch.setattr(sizing, "ONE_TASK_BYTES", one_task_bytes)
    order_by = [desc("position")]
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -before)
    )
    expected = skewed.select(
        "*", *(agg_func("value").over(window) for agg_func in (F.sum, F.min, F.max))
    )
    aggregates = {agg_name: (agg_name, "value") for agg_name in ("sum", "min", "max")}
    assert rows(
        with_running_aggregates(skewed, by, order_by, before=before, **aggregates)
    ) == rows(expected)


def test_running_aggregates_spread_hot_key_across_partitions(skewed):
    result = with_running_aggregates(
        skewed, ["key"], ["position"], total=("sum", "value")
    )
    partition_sizes = Counter(
        pid
        for key, _, pid in rows(result.select("key", "total", spark_partition_id()))
        if key == 1
    )
    assert len(partition_sizes) >= 3


def test_only_oversized_groups_are_treated_as_hot_keys(frame):
    keys = (
        [(1, "a")] * 40
        + [(None, "a")] * 40
        + [(1, "b")] * 10
        + [(key, "c") for key in range(30)]
    )
    df = frame("key part", keys)
    flagged_df = SkewedGroups(df, ["key", "part"]).split(
        df,
        lambda unskewed_df: unskewed_df.withColumn("hot", lit(False)),
        lambda hot_df: hot_df.withColumn("hot", lit(True)),
    )
    assert Counter(rows(flagged_df)) == Counter(
        (key, part, part == "a") for key, part in keys
    )


def test_per_group_matches_direct_transform_and_shuffles_unskewed_groups_once(skewed):
    def get_top_values(input_df):
        return top_k(
            input_df.groupBy("key", "value").count(),
            ["key"],
            [desc("count"), "value"],
            2,
        )

    df = skewed.withColumn("key", expr("if(key = 1, 0, position % 40 + 1)"))
    assert rows(SkewedGroups(df, ["key"]).per_group(df, get_top_values)) == rows(
        get_top_values(df)
    )
    unskewed_df = df.where("key > 0")
    assert (
        get_physical_plan(
            SkewedGroups(unskewed_df, ["key"]).per_group(unskewed_df, get_top_values)
        ).count("Exchange")
        == 1
    )


def test_sequential_ids_have_no_gaps_regardless_of_partitioning(skewed):
    order_by = [asc_nulls_last("value"), "position"]
    expected = rows(
        skewed.withColumn("id", row_number().over(Window.orderBy(*order_by)) + 10**12)
    )
    for num_partitions in (1, 7):
        assert (
            rows(
                with_sequential_ids(
                    skewed.repartition(num_partitions), order_by, "id", 10**12
                )
            )
            == expected
        )


@pytest.mark.parametrize("descending", [False, True])
def test_histogram_ranks_match_window_ranks_and_leave_nulls_unranked(
    skewed, descending
):
    window = Window.partitionBy("key").orderBy(desc("value") if descending else "value")
    ranked_df = skewed.dropna(subset="value").select(
        "*", rank().over(window), percent_rank().over(window)
    )
    unranked_df = skewed.where("value IS NULL").select("*", lit(None), lit(None))
    assert rows(with_ranks(skewed, "value", ["key"], descending)) == rows(
        ranked_df.union(unranked_df)
    )


def test_top_k_is_unchanged_above_window_group_limit_threshold(spark, skewed):
    expected = rows(top_k(skewed, ["key"], ["position"], 5))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        assert rows(top_k(skewed, ["key"], ["position"], 5)) == expected
    assert len(expected) == 15
    with pytest.raises(ValueError, match="at least 1"):
        top_k(skewed, ["key"], ["position"], 0)


def generate_random_baskets() -> list[list[int]]:
    rng = random.Random(3)
    sizes = [rng.randint(1, 4) for _ in range(60)] + [12, 12, 25, 40]
    return [rng.choices(range(40), k=size) for size in sizes] + [[77] * 9, [80, 81]]


@pytest.fixture(params=[1, 4, 64], ids=["all wide", "mixed", "all narrow"])
def baskets(request, frame):
    basket_items = [
        (basket_id, item)
        for basket_id, items in enumerate(generate_random_baskets())
        for item in items
    ]
    return Baskets(
        frame("number item", basket_items), ["number"], "item", width=request.param
    )


@pytest.fixture
def weights():
    return Counter(
        pair
        for items in generate_random_baskets()
        for pair in permutations(set(items), 2)
    )


def test_pair_counts_do_not_depend_on_width(baskets, weights):
    assert baskets.count() == len(generate_random_baskets())
    assert dict(rows(baskets.item_counts())) == Counter(
        item for items in generate_random_baskets() for item in set(items)
    )
    for min_count in (1, 2, 3):
        assert rows(baskets.pairs(min_count)) == sorted(
            (a, b, n) for (a, b), n in weights.items() if a < b and n >= min_count
        )


def test_neighbours_do_not_depend_on_width(baskets, weights):
    ranked_edges = defaultdict(list)
    for (a, b), n in sorted(weights.items(), key=lambda edge: (-edge[1], edge[0])):
        ranked_edges[a].append((a, b, n))
    assert rows(baskets.neighbours(5)) == sorted(
        edge for edges in ranked_edges.values() for edge in edges[:5]
    )


def test_page_rank_is_within_tolerance_of_exact_solution(baskets, weights):
    items = sorted({a for a, _ in weights})
    adjacency = np.array([[weights[a, b] for b in items] for a in items])
    weighted_degrees = adjacency.sum(axis=0)
    exact = np.linalg.solve(
        np.eye(len(items)) - 0.85 * adjacency / weighted_degrees,
        np.full(len(items), 0.15),
    )
    scores = rows(page_rank(baskets))
    assert [row[:2] for row in scores] == list(zip(items, weighted_degrees))
    assert [row[2] for row in scores] == pytest.approx(exact, rel=0.01)


def test_oversized_basket_is_not_exploded_into_pairs(spark, frame):
    large_basket_df = spark.range(200_000).selectExpr("0L AS number", "id AS item")
    baskets = Baskets(
        large_basket_df.union(frame("number item", [(1, 5), (1, 199_999)])),
        ["number"],
        "item",
    )
    assert rows(baskets.pairs(2)) == [(5, 199_999, 2)]
    assert rows(baskets.neighbours(2).where("item = 5")) == [(5, 0, 1), (5, 199_999, 2)]


def test_connected_components_of_long_chain_star_and_pair(frame):
    edges = (
        [(i, i + 1) for i in range(300)]
        + [(500, i) for i in range(400, 450)]
        + [(-2, -1)]
    )
    expected = [(-2, -2, 2), (-1, -2, 2)] + [(i, 0, 301) for i in range(301)]
    expected += [(i, 400, 51) for i in [*range(400, 450), 500]]
    assert rows(connected_components(frame("a b", edges))) == expected


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(0.5, 5), (0.3, 1), (0.8, 1), (1.0, 2)]
)
def test_similar_sets_match_brute_force_jaccard(frame, threshold, min_size):
    rng = random.Random(5)
    sets = [set(rng.sample(range(16), rng.randint(1, 12))) for _ in range(120)] + [
        set(range(200))
    ]
    sets += sets[:5]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= min_size and len(x & y) / len(x | y) >= threshold
    ]
    items_df = frame(
        "owner item",
        [(set_id, item) for set_id, items in enumerate(sets) for item in items] * 2,
    )
    assert expected
    assert (
        rows(find_similar_sets(items_df, "owner", "item", threshold, min_size))
        == expected
    )
