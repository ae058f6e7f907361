"""Test approximations against exact results and evaluate models on held-out data."""

from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, when

from reelworks import Tables
from reelworks.models import customers, tastes
from reelworks.plans import corentals, popularity, spend
from reelworks.plans.corentals_sql import FILM_LINKS
from reelworks.plans.facts_sql import RENTED_FILMS
from reelworks.plans.popularity_sql import EXACT_DISTINCT_RENTERS
from reelworks.plans.spend_sql import CUSTOMER_MONTHLY_VALUE
from reelworks.plans.tiers_sql import CUSTOMER_VALUE_TIER
from tests.support import assert_matches_sql, rows, run_sql, table


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values: list, quantile: float) -> None:
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(values)
    assert sum(value <= estimate for value in values) >= (quantile - 0.01) * len(values)


def test_approx_distinct_renters_is_within_five_percent(spark, folder):
    exact = rows(run_sql(EXACT_DISTINCT_RENTERS, folder))
    estimated = rows(popularity.approx_distinct_renters(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_approx_trimmed_mean_is_exact_for_estimated_bounds(spark, folder):
    totals = defaultdict(list)
    for store, month, value in rows(
        run_sql(CUSTOMER_MONTHLY_VALUE, folder), "store", "yearmonth", "total_value"
    ):
        totals[store, month].append(value)
    estimates = rows(spend.approx_trimmed_customer_value(spark, folder))
    assert [row[:3] for row in estimates] == [
        (*group, len(values)) for group, values in totals.items()
    ]
    for store, month, _, low, high, retained_count, mean in estimates:
        assert_near_quantile(low, totals[store, month], 0.1)
        assert_near_quantile(high, totals[store, month], 0.9)
        retained_values = [
            float(value) for value in totals[store, month] if low <= value <= high
        ]
        assert (retained_count, mean) == (
            len(retained_values),
            pytest.approx(np.mean(retained_values)),
        )


def test_centrality_is_within_one_percent(spark, sample):
    weights = (
        run_sql(FILM_LINKS, sample)
        .to_pandas()
        .pivot(index="film_a", columns="film_b")
        .fillna(0)
    )
    adjacency = weights.to_numpy()
    exact = np.linalg.solve(
        np.eye(len(adjacency)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(adjacency), 0.15),
    )
    scores = rows(corentals.film_centrality(spark, sample))
    assert [row[:2] for row in scores] == list(weights.sum(axis=1).items())
    assert [row[2] for row in scores] == pytest.approx(exact, rel=0.01)


def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, folder, sample
):
    seen = defaultdict(set)
    holdout_pairs = set()
    rental_counts = Counter()
    for customer, film, rental_date in rows(
        run_sql(f"FROM {RENTED_FILMS}", folder), "customer_id", "film_id", "rental_date"
    ):
        if rental_date < datetime(2005, 12, 1):
            seen[customer].add(film)
            rental_counts[film] += 1
        else:
            holdout_pairs.add((customer, film))

    recommendations = defaultdict(list)
    for customer, *entry in rows(tastes.learned_recommendations(spark, folder)):
        recommendations[customer].append(entry)
    assert recommendations.keys() <= seen.keys()
    most_rented = sorted(rental_counts, key=lambda film: (-rental_counts[film], film))
    hits = baseline_hits = 0
    for customer, films in seen.items():
        unseen = [film for film in most_rented if film not in films]
        positions, recommended, scores = (
            [entry[i] for entry in recommendations[customer]] for i in range(3)
        )
        assert positions == list(range(1, len(unseen[:10]) + 1))
        assert len(set(recommended) & set(unseen)) == len(recommended)
        assert scores == sorted(scores, reverse=True)
        hits += sum((customer, film) in holdout_pairs for film in recommended)
        baseline_hits += sum((customer, film) in holdout_pairs for film in unseen[:10])
    assert folder != sample or hits > 1.5 * baseline_hits


def test_lifetime_value_model_beats_mean_baseline_using_only_first_30_days(
    spark, sample
):
    labels_sql = """
        SELECT r.customer_id, coalesce(sum(amount) FILTER (rental_date::DATE - day_0 BETWEEN 30 AND 179), 0)
            ::DECIMAL(18,2) AS later_revenue
        FROM (SELECT *, min(rental_date::DATE) OVER (PARTITION BY customer_id) AS day_0 FROM rental) AS r
        LEFT JOIN payment USING (rental_id) WHERE day_0 >= '{}' AND day_0 < '{}' GROUP BY ALL"""
    result = customers.lifetime_value_model(spark, sample)
    assert_matches_sql(
        result.drop("predicted_revenue"),
        labels_sql.format("2005-05-01", "2005-09-01"),
        sample,
    )
    _, actual, predicted = np.array(rows(result), dtype=float).T
    train_mean = np.array(
        rows(run_sql(labels_sql.format("2005-01-01", "2005-05-01"), sample)),
        dtype=float,
    )[:, 1].mean()
    assert np.linalg.norm(predicted - actual) < 0.95 * np.linalg.norm(
        train_mean - actual
    )

    tables = Tables(spark, sample)
    day_0 = F.min(col("rental_date").cast("date")).over(
        Window.partitionBy("customer_id")
    )
    cutoffs_df = tables.rental.select(
        "rental_id", when(day_0 >= "2005-05-01", date_add(day_0, 30)).alias("day_30")
    )
    pre_cutoff_tables = {
        name: tables[name]
        .join(cutoffs_df, "rental_id")
        .where(f"day_30 IS NULL OR {name}_date < day_30")
        for name in ("rental", "payment")
    }
    pre_cutoff_result = customers.lifetime_value_model(
        spark, tables.replace(**pre_cutoff_tables)
    )
    assert [row[2] for row in rows(pre_cutoff_result)] == pytest.approx(predicted)


def test_churn_model_meets_auc_threshold_without_data_leakage(spark, sample):
    labels_sql = """
        SELECT customer_id, max(rental_date) < '2005-12-01' AS churned FROM rental
        WHERE rental_date >= '2005-09-02' AND rental_date < '2006-03-01'
        GROUP BY ALL HAVING min(rental_date) < '2005-12-01'"""
    result = customers.churn_model(spark, sample)
    assert_matches_sql(result.drop("churn_probability"), labels_sql, sample)
    _, churned, probabilities = np.array(rows(result), dtype=float).T
    roc_auc = (
        np.sign(probabilities[churned == 1, None] - probabilities[churned == 0]).mean()
        + 1
    ) / 2
    assert roc_auc > 0.78
    assert 0 <= probabilities.min() and probabilities.max() <= 1

    pre_cutoff_result = customers.churn_model(
        spark, Tables(spark, sample).rented_before("2005-12-01")
    )
    assert [row[2] for row in rows(pre_cutoff_result)] == pytest.approx(probabilities)


def test_segments_have_low_within_cluster_variance(spark, sample):
    features_sql = """
        SELECT rental.customer_id, (max(max(rental_date::DATE)) OVER () - max(rental_date::DATE))::INT AS recency_days,
            count(DISTINCT rental_id) AS rentals, coalesce(sum(amount), 0)::DECIMAL(18,2) AS revenue
        FROM rental LEFT JOIN payment USING (rental_id) GROUP BY rental.customer_id"""
    result = customers.customer_segments(spark, sample)
    assert_matches_sql(result.drop("segment"), features_sql, sample)
    values = np.array(rows(result), dtype=float)
    features = pd.DataFrame(np.log1p(values[:, 1:4].clip(0)))
    features = (features - features.mean()) / features.std()
    inertia = (
        ((features - features.groupby(values[:, 4]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(values[:, 4]) == set(range(6))
    assert inertia < 0.22 * (features**2).to_numpy().sum()


def test_models_handle_insufficient_training_data(spark, make):
    uniform_source = make(
        rental=table("customer_id rental_date", (1, "2005-11-01"), (2, "2005-11-01"))
    )
    assert rows(customers.churn_model(spark, uniform_source)) == [
        (1, True, 0.5),
        (2, True, 0.5),
    ]
    assert rows(customers.customer_segments(spark, uniform_source), "segment") == [
        (0,),
        (0,),
    ]
    for first_rentals in ([(2, "2005-06-01")], [(1, "2005-02-01"), (2, "2005-06-01")]):
        source = make(rental=table("customer_id rental_date", *first_rentals))
        assert rows(customers.lifetime_value_model(spark, source)) == [(2, 0, 0.0)]
