"""Lightweight targeting models, trained with MLlib and scored with column expressions built from the coefficients."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    exp,
    expm1,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log,
    log1p,
    struct,
    substring,
    when,
)

from lendfeed.analytics.spend import account_days
from lendfeed.functions.numbers import to_money, null_to_zero
from lendfeed.functions.text import strip
from lendfeed.operators.dates import last_date
from lendfeed.operators.joins import join_lookup
from lendfeed.schemas import STAGES
from lendfeed.sources.scratch import materialize

# Minimal L2 regularization, to keep the fit well defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-3

# Weight of the prior, in loans, when smoothing a source's booking rate toward the overall rate.
_SOURCE_PRIOR_LOANS = 30

# The grid of log counts and log amounts has at most a few million cells, regardless of the number of accounts.
_GRID_PARTITIONS = 4

Point = tuple[float, ...]


def _feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(
        array(*[feature.cast("double") for feature in features])
    ).alias("features")


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    terms = [
        feature.cast("double") * float(weight)
        for feature, weight in zip(features, model.coefficients)
    ]
    return sum(terms, lit(model.intercept))


def _clip(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def _fit_linear_regression(
    train: DataFrame, features: Sequence[Column], label: Column
) -> LinearRegressionModel | None:
    """Fit a least-squares model in a single pass. Return None if there are no rows or the label is constant."""
    df = train.select(_feature_vector(features), label.cast("double").alias("label"))
    min_label, max_label = df.agg(F.min("label"), F.max("label")).first()
    return (
        None
        if min_label == max_label
        else LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(df)
    )


def booking_propensity(stage: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Predict the probability of booking within the horizon for each loan that was unbooked at its first report.

    Features come from the first report only. Loans at least two horizons old form the training set, and those between
    one and two horizons old form the test set. Newer loans have no label yet and are only scored.
    """
    loans = materialize(_first_reports(stage, horizon_days))
    train = loans.filter(col("split") == "train")
    train_count, booked_count = train.agg(count("*"), count_if("booked")).first()
    base_rate = (booked_count + 1) / (train_count + 2)
    output_cols = ["loan_id", "first_date", "split", "booked"]
    if booked_count in (0, train_count):
        return loans.select(*output_cols, lit(base_rate).alias("probability"))

    # Leave-one-out target encoding: exclude each training loan from its own source's rate to avoid label leakage.
    sources = train.groupBy("source").agg(
        count("*").alias("peers"), count_if("booked").alias("booked_peers")
    )
    is_train = col("split") == "train"
    peers = null_to_zero(col("peers") - is_train.cast("int")) + _SOURCE_PRIOR_LOANS
    booked_peers = null_to_zero(
        col("booked_peers") - (is_train & col("booked")).cast("int")
    )
    source_rate = (booked_peers + _SOURCE_PRIOR_LOANS * base_rate) / peers
    features = [
        log(source_rate / (1 - source_rate)),
        col("position"),
        log1p("position"),
        col("has_status"),
    ]

    # Collapse identical training examples into weighted rows, so the cost per iteration does not grow with loan count.
    grouped = train.groupBy("source", "position", "has_status", "split", "booked").agg(
        count("*").alias("weight")
    )
    weighted = join_lookup(grouped, sources, ["source"]).select(
        _feature_vector(features), col("booked").cast("double").alias("label"), "weight"
    )
    model = LogisticRegression(
        weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(materialize(weighted))
    log_odds = _clip(_linear_predictor(model, features), -12, 12)
    return join_lookup(loans, sources, ["source"]).select(
        *output_cols, (1 / (1 + exp(-log_odds))).alias("probability")
    )


def _first_reports(stage: DataFrame, horizon_days: int) -> DataFrame:
    """Return the most advanced record on each initially unbooked loan's first report date, with its split and label."""
    position = greatest(
        lit(0), *[when(col(name).isNotNull(), i) for i, name in enumerate(STAGES, 1)]
    )
    sort_key = struct(
        "file_date",
        (-position).alias("lag"),
        col("booked_status").isNull().alias("is_open"),
        F.lower(strip("source")).alias("source"),
    )
    loans = stage.groupBy("loan_id").agg(
        F.min(sort_key).alias("first"), F.min("bookings").alias("bookings")
    )
    days_to_book = datediff("bookings", "first.file_date")
    age = col("age")
    split = (
        when(age >= 2 * horizon_days, "train")
        .when(age >= horizon_days, "test")
        .otherwise("score")
    )
    return (
        loans.filter(days_to_book.isNull() | (days_to_book > 0))
        .withColumn("age", datediff(last_date(stage), "first.file_date"))
        .select(
            "loan_id",
            col("first.file_date").alias("first_date"),
            split.alias("split"),
            when(
                age >= horizon_days,
                days_to_book.isNotNull() & (days_to_book <= horizon_days),
            ).alias("booked"),
            "first.source",
            (-col("first.lag")).alias("position"),
            (~col("first.is_open")).alias("has_status"),
        )
    )


def estimate_deciles(transactions: DataFrame) -> DataFrame:
    """Predict each account's decile from its spending, alongside its most frequent lender-assigned decile.

    Account numbers ending in 0 or 1 are held out as the test set. Accounts with no lender decile are only scored.
    """
    abs_amount = F.abs(col("amount").cast("double"))
    counts = array(*[count_if(col("decile") == decile) for decile in range(1, 11)])
    modal_decile = when(
        array_max(counts) > 0, array_position(counts, array_max(counts)).cast("int")
    )
    is_test = substring("account_num", -1, 1).isin("0", "1")
    accounts = materialize(
        transactions.filter(col("account_num").isNotNull())
        .groupBy("account_num")
        .agg(
            modal_decile.alias("known_decile"),
            log1p(count("*")).alias("log_count"),
            log1p(avg(abs_amount)).alias("log_ticket"),
            null_to_zero(avg(when(abs_amount > 0, log1p(abs_amount)))).alias(
                "typical_log_amount"
            ),
            log1p(null_to_zero(datediff(F.max("file_date"), F.min("file_date")))).alias(
                "log_days"
            ),
        )
        .withColumn(
            "split",
            when(col("known_decile").isNull(), "score")
            .when(is_test, "test")
            .otherwise("train"),
        )
    )
    features = [
        col(name)
        for name in ("log_count", "log_ticket", "typical_log_amount", "log_days")
    ]
    model = _fit_linear_regression(
        accounts.filter(col("split") == "train"), features, col("known_decile")
    )
    estimate = _clip(_linear_predictor(model, features), 1, 10) if model else lit(5.5)
    return accounts.select(
        "account_num", "known_decile", "split", estimate.alias("estimate")
    )


def spend_segments(
    transactions: DataFrame, num_segments: int = 5, grid_step: float = 0.02
) -> DataFrame:
    """Cluster accounts by transaction count and average amount. Segments are numbered by ascending transaction count.

    To keep iterations cheap, k-means runs on the non-empty cells of a fine grid, weighted by account count.
    """
    feature_cols = ("log_count", "log_ticket")
    accounts = materialize(
        transactions.filter(col("account_num").isNotNull())
        .groupBy("account_num")
        .agg(
            log1p(count("*")).alias("log_count"),
            log1p(F.sum(F.abs("amount")).cast("double") / count("*")).alias(
                "log_ticket"
            ),
        )
    )
    centroids = _fit_centroids(accounts, feature_cols, num_segments, grid_step)
    if not centroids:
        return accounts.withColumn("segment", lit(1))
    centroids = _reseed_empty_clusters(accounts, feature_cols, centroids, num_segments)
    return accounts.withColumn(
        "segment", _nearest_centroid(feature_cols, centroids)["segment"]
    )


def _fit_centroids(
    points: DataFrame, cols: Sequence[str], k: int, step: float
) -> list[Point]:
    cells = points.groupBy(
        *[(F.round(col(name) / step) * step).alias(name) for name in cols]
    ).count()
    # A fixed row order makes initialization deterministic, so the segments are reproducible across runs.
    cells = cells.repartition(_GRID_PARTITIONS, *cols).sortWithinPartitions(*cols)
    centroids = cells.select(*cols).take(k + 1)
    if len(centroids) > k:
        weighted = cells.select(_feature_vector([col(name) for name in cols]), "count")
        centroids = (
            KMeans(k=k, weightCol="count", seed=1, maxIter=100, tol=step / 4)
            .fit(weighted)
            .clusterCenters()
        )
    return sorted(tuple(map(float, centroid)) for centroid in centroids)


def _reseed_empty_clusters(
    points: DataFrame, cols: Sequence[str], centroids: list[Point], k: int
) -> list[Point]:
    """Reseed empty clusters, which can occur with few distinct points, using the point farthest from its centroid."""
    while True:
        assigned = points.withColumn("nearest", _nearest_centroid(cols, centroids))
        by_distance = struct("nearest.distance", *cols)
        used_segments, farthest = assigned.agg(
            collect_set("nearest.segment"), F.max(by_distance)
        ).first()
        if len(used_segments) == k or farthest.distance == 0:
            return centroids
        centroids = sorted(
            [
                *(centroids[segment - 1] for segment in used_segments),
                tuple(farthest[1:]),
            ]
        )


def _nearest_centroid(cols: Sequence[str], centroids: Sequence[Point]) -> Column:
    def distance(centroid: Point) -> Column:
        return hypot(*[col(name) - value for name, value in zip(cols, centroid)])

    candidates = [
        struct(distance(c).alias("distance"), lit(i).alias("segment"))
        for i, c in enumerate(centroids, 1)
    ]
    return array_min(array(*candidates))


def forecast_weekly_spend(history: DataFrame, held_out_weeks: int = 1) -> DataFrame:
    """Forecast each account's spend for the week after a cutoff, alongside its prior-week and actual spend.

    The cutoff is ``held_out_weeks`` before the latest snapshot; 0 forecasts the coming week. The model is trained to
    predict the week ending at the cutoff from earlier weeks, so no data after the cutoff leaks into training.
    """
    week, spend = col("week"), col("spend")

    def stats_as_of(week_offset: int) -> Column:
        """Aggregate an account's spend up to and including the week ``week_offset`` weeks before the cutoff."""
        is_latest = week == week_offset
        in_history = week >= week_offset
        days = greatest(count_if(in_history), lit(1))
        return struct(
            null_to_zero(F.sum(when(is_latest, spend)))
            .cast("double")
            .alias("last_spend"),
            (
                null_to_zero(F.sum(when(in_history, spend))).cast("double") * 7 / days
            ).alias("usual_spend"),
            count_if(is_latest & (spend > 0)).cast("double").alias("last_active_days"),
            (count_if(in_history & (spend > 0)) * 7 / days).alias("usual_active_days"),
        )

    def log_transform(name: str) -> Column:
        return log1p(greatest(name, lit(0.0)))

    def features(struct_col: str) -> list[Column]:
        return [
            log_transform(f"{struct_col}.{name}")
            for name in accounts.schema[struct_col].dataType.names
        ]

    weeks_back = floor(datediff(last_date(history), "file_date") / 7) - held_out_weeks
    accounts = materialize(
        account_days(history)
        .select(
            "account_num",
            weeks_back.alias("week"),
            to_money("total_spends").alias("spend"),
        )
        .groupBy("account_num")
        .agg(
            F.max(week).alias("oldest_week"),
            null_to_zero(F.sum(when(week == -1, spend)))
            .cast("double")
            .alias("actual_spend"),
            stats_as_of(0).alias("now"),
            stats_as_of(1).alias("a_week_ago"),
        )
        .filter(col("oldest_week") >= 0)
    )
    model = _fit_linear_regression(
        accounts.filter(col("oldest_week") >= 1),
        features("a_week_ago"),
        log_transform("now.last_spend"),
    )
    log_forecast = (
        _linear_predictor(model, features("now"))
        if model
        else log_transform("now.usual_spend")
    )
    return accounts.select(
        "account_num",
        col("now.last_spend").alias("last_week_spend"),
        "actual_spend",
        expm1(_clip(log_forecast, 0, math.log(1e36))).alias("forecast"),
    )
