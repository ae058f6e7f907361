"""Customer models, fitted with Spark ML on one row of features per customer."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from reelworks.functions.money import sum_money
from reelworks.functions.temporal import (
    TimestampLike,
    day_of,
    in_period,
    timestamp_literal,
)
from reelworks.plans.facts import get_rentals_with_payments
from reelworks.plans.tiers import EARLY_DAYS
from reelworks.sources.scratch import materialise
from reelworks.sources.tables import Source, Tables, open_tables

VALUE_HORIZON_DAYS = 180
CHURN_DAYS = 90


def _assemble_features(*features: Column | str) -> Column:
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def build_customer_value_features(tables: Tables) -> DataFrame:
    """Return each renter's ``day_0``, ``features`` from days 0 to 29, and ``later_revenue`` from days 30 to 179."""
    rentals = tables.rental.select(
        "rental_id", "customer_id", day_of("rental_date").alias("rented")
    )
    payments = tables.payment.select(
        "rental_id", "amount", day_of("payment_date").alias("paid")
    )
    daily_activity = (
        rentals.unionByName(
            payments.join(rentals, "rental_id"), allowMissingColumns=True
        )
        .groupBy("customer_id", "rented", "paid")
        .agg(count_if(isnull("paid")).alias("rentals"), F.sum("amount").alias("amount"))
        .withColumn("day_0", F.min("rented").over(Window.partitionBy("customer_id")))
    )
    day = datediff("rented", "day_0")
    is_early_visit = (day < EARLY_DAYS) & (col("rentals") > 0)
    is_early_payment = (day < EARLY_DAYS) & (datediff("paid", "day_0") < EARLY_DAYS)
    return daily_activity.groupBy("customer_id", "day_0").agg(
        _assemble_features(
            count_if(is_early_visit),
            F.sum(when(is_early_visit, col("rentals"))),
            F.max(when(is_early_visit, day)),
            sum_money(when(is_early_payment, col("amount"))),
        ),
        sum_money(
            when(day.between(EARLY_DAYS, VALUE_HORIZON_DAYS - 1), col("amount"))
        ).alias("later_revenue"),
    )


def lifetime_value_model(
    spark: SparkSession,
    source: Source,
    learn_from: TimestampLike = "2005-01-01",
    predict_from: TimestampLike = "2005-05-01",
    predict_until: TimestampLike = "2005-09-01",
) -> DataFrame:
    """Predict new customers' revenue for days 30 to 179 from their first 30 days, alongside the actual revenue.

    A ridge regression is trained on customers whose first rental is in the training period, and applied
    to those who start in the prediction period. If the training set is empty, the prediction is 0.
    """
    features_df = build_customer_value_features(open_tables(spark, source))
    customers = materialise(
        features_df.where(in_period("day_0", learn_from, predict_until))
    )
    training = customers.where(in_period("day_0", learn_from, predict_from))
    new_customers = customers.where(in_period("day_0", predict_from, predict_until))
    if training.isEmpty():
        predictions = new_customers.withColumn("prediction", lit(0.0))
    else:
        # Spark divides regParam by the label standard deviation, so the penalty is 0.1 in standardised units.
        label_stddev = training.agg(stddev_pop("later_revenue")).first()[0]
        regression = LinearRegression(
            labelCol="later_revenue", solver="normal", regParam=0.1 * label_stddev
        )
        predictions = regression.fit(training).transform(new_customers)
    return predictions.selectExpr(
        "customer_id", "later_revenue", "greatest(prediction, 0) AS predicted_revenue"
    )


def build_churn_features(rentals: DataFrame, as_of: datetime) -> DataFrame:
    """Build point-in-time ``features`` and a ``churned`` label for customers active in the 90 days before ``as_of``."""
    window = timedelta(days=CHURN_DAYS)
    visit_date = when(
        col("rental_date") < timestamp_literal(as_of), day_of("rental_date")
    )
    daily_activity = (
        rentals.where(col("rental_date") < timestamp_literal(as_of + window))
        .groupBy("customer_id", visit_date.alias("visit"))
        .agg(
            bool_or(in_period("rental_date", as_of - window, as_of)).alias("is_recent")
        )
    )
    recency = datediff(timestamp_literal(as_of), F.max("visit"))
    tenure = datediff(F.max("visit"), F.min("visit"))
    # Expected number of visits since the last one, at the customer's historical visit rate.
    missed_visits = recency * count("visit") / (tenure + 14)
    counts = (count_if("is_recent"), count("visit"), tenure, missed_visits)
    return (
        daily_activity.groupBy("customer_id")
        .agg(
            _assemble_features(recency / CHURN_DAYS, *map(log1p, counts)),
            bool_and(isnotnull("visit")).alias("churned"),
            bool_or("is_recent").alias("is_recent"),
        )
        .where("is_recent")
        .drop("is_recent")
    )


def churn_model(
    spark: SparkSession, source: Source, scoring_time: TimestampLike = "2005-12-01"
) -> DataFrame:
    """Predict each recently active customer's probability of no rentals in the next 90 days, alongside the outcome.

    A logistic regression is trained on features from 90 days earlier, so all labels are known by
    the scoring time. Unless the labels include both classes, every probability is 0.5.
    """
    tables = open_tables(spark, source)
    as_of = datetime.fromisoformat(str(scoring_time))
    training_features = build_churn_features(
        tables.rental, as_of - timedelta(days=CHURN_DAYS)
    )
    training = materialise(
        training_features.select(
            "features", col("churned").cast("double").alias("label")
        )
    )
    customers = build_churn_features(tables.rental, as_of)
    probability = lit(0.5)
    if training.select("label").distinct().count() == 2:
        customers = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(training)
            .transform(customers)
        )
        probability = vector_to_array(col("probability"))[1]
    return customers.select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster renters with k-means on log-transformed, standardised recency, rental count and revenue (RFM)."""
    renters = materialise(
        get_rentals_with_payments(open_tables(spark, source))
        .groupBy("customer_id")
        .agg(
            F.max(day_of("rental_date")).alias("last_day"),
            count("*").alias("rentals"),
            sum_money("revenue").alias("revenue"),
        )
    )
    latest_day = renters.agg(F.max("last_day")).first()[0]
    recency = datediff(lit(latest_day), "last_day").alias("recency_days")
    customers = renters.select("customer_id", recency, "rentals", "revenue")
    features = ("recency_days", "rentals", greatest("revenue", lit(0)))
    # Spark's k-means fails unless there are at least two distinct points.
    if not customers.agg(F.min(struct(*features)) != F.max(struct(*features))).first()[
        0
    ]:
        return customers.withColumn("segment", lit(0))
    vectors = customers.select("*", _assemble_features(*map(log1p, features)))
    scaled = (
        StandardScaler(withMean=True, inputCol="features", outputCol="point")
        .fit(vectors)
        .transform(vectors)
    )
    model = KMeans(
        k=segments, featuresCol="point", predictionCol="segment", tol=0.01, seed=seed
    ).fit(scaled)
    return model.transform(scaled).select(*customers.columns, "segment")
