"""Check that approximations stay within their error bounds and models outperform baselines on held-out rows."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, when

from lendfeed.analytics import models
from lendfeed.operators.transactions import clean_transactions
from lendfeed.queries import estimates
from lendfeed.queries.shared_sql import (
    TRANSACTIONS_CTE,
    to_money_sql,
    render_per_stage,
    strip_sql,
)
from lendfeed.sources.dataset import read_table
from tests.support.compare import assert_same_rows, run_sql
from tests.support.frames import create_df


@pytest.fixture
def large(test_data_dir):
    return os.path.join(test_data_dir, "sf0.1")


def compute_exact_results(sf_dir, query):
    return run_sql(f"WITH {TRANSACTIONS_CTE} {query}", sf_dir).to_pylist()


def assert_close_counts(estimated: dict, expected: dict):
    assert estimated.keys() == expected.keys()
    for key, count in expected.items():
        assert abs(estimated[key] - count) <= max(2, 0.05 * count), key


def has_rank_between(sorted_values, value, min_rank, max_rank):
    """Return whether any occurrence of the value has a 1-based rank within the inclusive bounds."""
    first = np.searchsorted(sorted_values, value) + 1
    last = np.searchsorted(sorted_values, value, "right")
    return max(first, min_rank) <= min(last, max_rank)


def test_active_accounts(rows_from, sf_dir):
    def rolling_count_sql(days):
        in_window = f"t.file_date <= d.file_date AND d.file_date - t.file_date < {days}"
        return f"(SELECT count(DISTINCT nullif(account_num, '')) FROM rollups t WHERE {in_window})"

    def index_counts(rows):
        return {
            (row["file_date"], name): row[name]
            for row in rows
            for name in row
            if name != "file_date"
        }

    expected = compute_exact_results(
        sf_dir,
        f"""SELECT file_date, {rolling_count_sql(1)} AS accounts_day, {rolling_count_sql(7)} AS accounts_7d, {rolling_count_sql(10**6)} AS accounts_to_date
            FROM (SELECT DISTINCT file_date FROM txn_rows WHERE file_date IS NOT NULL) d""",
    )
    assert_close_counts(
        index_counts(rows_from(estimates.approx_active_accounts)),
        index_counts(expected),
    )


def test_funnel_reach(rows_from, sf_dir):
    def index_counts(rows):
        return {(row["source"], row["stage_no"]): row["customers"] for row in rows}

    expected = compute_exact_results(
        sf_dir,
        f"""SELECT source, stage_no, count(DISTINCT customer) AS customers
            FROM (SELECT {strip_sql("source")} AS source, {strip_sql("customer_id")} AS customer,
                         unnest([{render_per_stage("if({name} IS NULL, 0, {no})")}]) AS stage_no FROM loan_stage)
            WHERE source <> '' AND customer <> '' AND stage_no > 0 GROUP BY stage_no, ROLLUP (source)""",
    )
    assert_close_counts(
        index_counts(rows_from(estimates.approx_funnel_reach)), index_counts(expected)
    )


def test_amount_quantiles(rows_from, sf_dir):
    query = "SELECT decile, list(amount::DOUBLE) AS amounts FROM transactions WHERE read_amount IS NOT NULL GROUP BY 1"
    groups = {
        row["decile"]: np.sort(row["amounts"])
        for row in compute_exact_results(sf_dir, query)
    }
    rows = rows_from(estimates.approx_amount_quantiles)
    assert {row["decile"]: row["transactions"] for row in rows} == {
        key: len(value) for key, value in groups.items()
    }
    for row in rows:
        count = row["transactions"]
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            tolerance = 0.001 * count + 1
            assert has_rank_between(
                groups[row["decile"]],
                row[name],
                quantile * count - tolerance,
                quantile * count + tolerance,
            )


def test_heavy_accounts(rows_from, sf_dir):
    expected = compute_exact_results(
        sf_dir,
        """SELECT account_num, count(*) AS estimated_rows FROM transactions WHERE account_num IS NOT NULL
           GROUP BY 1 QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()""",
    )
    assert_same_rows(rows_from(estimates.heavy_accounts), expected)


def test_spend_deciles(rows_from, sf_dir):
    expected = compute_exact_results(
        sf_dir,
        """SELECT account_num, sum(amount)::DOUBLE AS total_spends, max(decile) AS lender_decile
           FROM transactions WHERE account_num IS NOT NULL GROUP BY 1""",
    )
    assert_same_rows(
        rows_from(estimates.approx_spend_deciles, without="spend_decile"), expected
    )
    totals = np.sort([row["total_spends"] for row in expected])
    count = len(expected)
    assignments = sorted(
        {
            (row["total_spends"], row["spend_decile"])
            for row in rows_from(estimates.approx_spend_deciles)
        }
    )
    assert len(assignments) == len(set(totals))
    assert [decile for _, decile in assignments] == sorted(
        decile for _, decile in assignments
    )
    for total, decile in assignments:
        tolerance = 0.005 * count + 1
        assert has_rank_between(
            totals,
            total,
            (decile - 1) * count / 10 - tolerance,
            decile * count / 10 + tolerance,
        )


def test_propensity_labels_and_splits(rows_from, sf_dir):
    expected = compute_exact_results(
        sf_dir,
        """SELECT loan_id, min(file_date) AS first_date,
                  (SELECT max(file_date) FROM loan_stage) - min(file_date) AS age,
                  coalesce(min(bookings) - min(file_date) <= 14, false) AS booked
           FROM loan_stage GROUP BY loan_id HAVING coalesce(min(bookings) > min(file_date), true)""",
    )
    for row in expected:
        row["split"] = "train" if row["age"] >= 28 else "test"
        if row["age"] < 14:
            row |= dict(split="score", booked=None)
    assert_same_rows(
        rows_from(estimates.booking_propensity, without="probability"), expected
    )
    assert all(
        0 < row["probability"] < 1 for row in rows_from(estimates.booking_propensity)
    )


def test_propensity_outperforms_base_rate_on_test_split(spark, large):
    loans_pdf = estimates.booking_propensity(spark, large).toPandas()
    test_pdf = loans_pdf[loans_pdf.split == "test"]
    booked = test_pdf.booked.astype(bool)

    def log_loss(probability):
        return -np.log(np.where(booked, probability, 1 - probability)).mean()

    auc = (test_pdf.probability.rank()[booked].mean() - (booked.sum() + 1) / 2) / (
        ~booked
    ).sum()
    assert auc >= 0.7
    assert log_loss(test_pdf.probability) < 0.95 * log_loss(
        loans_pdf[loans_pdf.split == "train"].booked.mean()
    )


def test_known_deciles_and_splits(rows_from, sf_dir):
    expected = compute_exact_results(
        sf_dir,
        """SELECT account_num,
                  first(decile ORDER BY votes DESC, decile) FILTER (decile BETWEEN 1 AND 10) AS known_decile,
                  if(known_decile IS NULL, 'score', if(right(account_num, 1) IN ('0', '1'), 'test', 'train')) AS split
           FROM (SELECT account_num, decile, count(*) AS votes FROM transactions GROUP BY ALL)
           WHERE account_num IS NOT NULL GROUP BY 1""",
    )
    assert_same_rows(
        rows_from(estimates.missing_decile_estimate, without="estimate"), expected
    )
    assert all(
        1 <= row["estimate"] <= 10
        for row in rows_from(estimates.missing_decile_estimate)
    )


def test_decile_estimate_outperforms_median_on_held_out_accounts(spark, large):
    accounts_pdf = estimates.missing_decile_estimate(spark, large).toPandas()
    test_pdf = accounts_pdf[accounts_pdf.split == "test"]
    median = accounts_pdf[accounts_pdf.split == "train"].known_decile.median()
    assert (test_pdf.estimate - test_pdf.known_decile).abs().mean() <= 0.85 * (
        median - test_pdf.known_decile
    ).abs().mean()


def test_held_out_deciles_do_not_leak_into_model(spark, data_sets):
    transactions_df = clean_transactions(
        read_table(spark, data_sets["sample"], "txn_rows")
    )
    altered_decile = when(col("account_num").endswith("0"), 1).otherwise(col("decile"))
    input_dfs = transactions_df, transactions_df.withColumn("decile", altered_decile)
    before_pdf, after_pdf = (
        models.estimate_deciles(df).orderBy("account_num").toPandas()
        for df in input_dfs
    )
    assert np.allclose(before_pdf.estimate, after_pdf.estimate)


def test_segments_are_compact_and_converged(results, sf_dir):
    accounts_pdf = (
        results(estimates.spend_segments)[sf_dir].sort_by("account_num").to_pandas()
    )
    expected = compute_exact_results(
        sf_dir,
        """SELECT ln(1 + count(*)) AS log_count, ln(1 + avg(abs(amount))) AS log_ticket
           FROM transactions WHERE account_num IS NOT NULL GROUP BY account_num ORDER BY account_num""",
    )
    points = accounts_pdf[["log_count", "log_ticket"]]
    assert np.allclose(
        points, pd.DataFrame(expected, columns=points.columns, dtype=float)
    )
    assert set(accounts_pdf.segment) == set(
        range(1, min(5, len(points.drop_duplicates())) + 1)
    )
    if len(points) >= 100:
        centroids = points.groupby(accounts_pdf.segment).mean().to_numpy()
        sq_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[
            np.arange(len(points)), accounts_pdf.segment - 1
        ]
        assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
        assert (
            assigned_sq_distances.sum()
            <= 0.3 * ((points - points.mean()) ** 2).to_numpy().sum()
        )


@pytest.mark.parametrize("distinct_points", [1, 3, 5])
def test_nearly_equal_points_get_distinct_segments(spark, distinct_points):
    rows = [
        (f"{point}-{copy}", 100_000 + point)
        for point in range(distinct_points)
        for copy in range(3)
    ]
    segments_df = models.spend_segments(
        create_df(spark, "account_num string, amount long", rows)
    )
    pairs = segments_df.select("log_ticket", "segment").distinct().collect()
    assert sorted(pair.segment for pair in pairs) == list(range(1, distinct_points + 1))


def test_forecast_weekly_totals(rows_from, sf_dir):
    expected = compute_exact_results(
        sf_dir,
        f"""SELECT account_num, sum(if(age BETWEEN 7 AND 13, spend, 0))::DOUBLE AS last_week_spend,
                   sum(if(age < 7, spend, 0))::DOUBLE AS actual_spend
            FROM (SELECT account_num, max(file_date) OVER () - file_date AS age, max({to_money_sql("total_spends")}) AS spend
                  FROM snapshot_history GROUP BY account_num, file_date)
            WHERE account_num IS NOT NULL GROUP BY 1 HAVING max(age) >= 7""",
    )
    assert_same_rows(
        rows_from(estimates.weekly_spend_forecast, without="forecast"), expected
    )
    assert all(
        0 <= row["forecast"] < np.inf
        for row in rows_from(estimates.weekly_spend_forecast)
    )


def test_forecast_outperforms_last_week_baseline_without_leakage(spark, large):
    history_df = read_table(spark, large, "snapshot_history")
    cutoff = date_sub(lit(history_df.agg(F.max("file_date")).first()[0]), 7)
    masked_df = history_df.withColumn(
        "total_spends", when(col("file_date") <= cutoff, col("total_spends"))
    )
    full_pdf, masked_pdf = (
        models.forecast_weekly_spend(df).orderBy("account_num").toPandas()
        for df in (history_df, masked_df)
    )

    def rmsle(prediction):
        return np.sqrt(
            (
                (
                    np.log1p(prediction.clip(lower=0))
                    - np.log1p(full_pdf.actual_spend.clip(lower=0))
                )
                ** 2
            ).mean()
        )

    assert rmsle(full_pdf.forecast) < 0.95 * rmsle(full_pdf.last_week_spend)
    assert np.allclose(full_pdf.forecast, masked_pdf.forecast)
