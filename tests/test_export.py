"""Tests for export batching, retries and receivers. No test opens a connection; the URL and passcode are fake."""

import io
import json
import math
import time
import urllib.request
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col, lit

from lendfeed.plans.profile_export import (
    ExportFailed,
    ExportOptions,
    Scope,
    export_profiles,
    run_profile_export,
)
from lendfeed.queries.exports import profile_upload_remote
from lendfeed.schemas import SNAPSHOT
from lendfeed.sinks.delivery import Failures, RetryPolicy
from lendfeed.sinks.receivers import (
    HEADERS_ENV_VAR,
    URL_ENV_VAR,
    Batch,
    FolderReceiver,
    HttpReceiver,
)
from lendfeed.sources.folder import Folder
from tests.support.datasets import day, write_dataset
from tests.support.frames import create_df

NO_WAIT_RETRY_POLICY = RetryPolicy(wait_seconds=0)


@pytest.fixture
def folder(spark, tmp_path):
    return FolderReceiver(Folder.at(spark, str(tmp_path / "delivered")))


def profiles(spark, count):
    """Build a profiles DataFrame with skewed partitions, some of them empty."""
    ids_df = spark.range(3 * count, numPartitions=7).filter(col("id") < count)
    metrics = {
        "eligible_spend": lit(1.5),
        "eligible_txns": lit(2),
        "prop_decile": lit(3),
    }
    return ids_df.select(col("id").alias("identity")).withColumns(metrics)


def read_export_log(warehouse, *columns):
    return [
        tuple(row)
        for row in warehouse.export_log.read()
        .orderBy("run_id", "batch_no")
        .select(*columns)
        .collect()
    ]


@pytest.mark.parametrize(
    ("count", "sizes"),
    [
        (0, []),
        (1, [1]),
        (1000, [1000]),
        (1001, [1000, 1]),
        (3500, [1000, 1000, 1000, 500]),
    ],
)
def test_only_last_batch_can_be_partial(spark, warehouse, folder, count, sizes):
    report = export_profiles(profiles(spark, count), folder, warehouse.export_log)
    assert (report.profiles, report.batches, report.batches_sent) == (
        count,
        len(sizes),
        len(sizes),
    )
    assert read_export_log(warehouse, "batch_no", "profiles") == list(
        enumerate(sizes, 1)
    )
    assert sorted(row.identity for row in folder.received(spark).collect()) == list(
        range(count)
    )


def test_payload_is_strict_json_with_defaults_and_prefix(
    spark, warehouse, folder, tmp_path
):
    rows = [
        ("a", None, math.nan, None, -1, None),
        ("b", 2**40, -2.5, 3, None, None),
        ("c", 1, math.inf, 0, 0, None),
    ]
    warehouse.active_snapshot.replace(create_df(spark, SNAPSHOT, rows))
    run_profile_export(warehouse, folder, ExportOptions(prefix="card."))
    (payload,) = [
        json.loads(file.read_text())
        for file in tmp_path.glob("delivered/*/batch-00000001.json")
    ]

    def make_profile(identity, *values):
        names = ("card.EligibleSpend", "card.EligibleTxns", "card.PropDecile")
        return {
            "identity": identity,
            "type": "profile",
            "profileData": dict(zip(names, values)),
        }

    assert list(payload) == ["d"]
    expected = [
        make_profile(None, 0.0, 0, -1),
        make_profile(1, 0.0, 0, 0),
        make_profile(2**40, -2.5, 3, 0),
    ]
    assert sorted(payload["d"], key=lambda entry: entry["identity"] or 0) == expected


def test_export_stops_at_failed_batch_and_resumes_with_unsent_batches(
    spark, warehouse, folder
):
    def failing_receiver(batch):
        if batch.number == 3:
            raise TimeoutError("passcode made-up-secret timed out")
        return folder(batch)

    options = ExportOptions(batch_size=10, retry=NO_WAIT_RETRY_POLICY, max_senders=1)
    with pytest.raises(ExportFailed, match="batch 3 failed") as exc_info:
        export_profiles(
            profiles(spark, 45), failing_receiver, warehouse.export_log, options
        )
    first_run = [
        (1, 1, "sent", "200"),
        (2, 1, "sent", "200"),
        (3, 3, "failed", "TimeoutError"),
    ]
    assert (
        read_export_log(warehouse, "batch_no", "tries", "status", "last_answer")
        == first_run
    )

    export_profiles(
        profiles(spark, 45),
        folder,
        warehouse.export_log,
        options,
        exc_info.value.report.export_id,
    )
    assert read_export_log(warehouse, "batch_no", "status")[3:] == [
        (3, "sent"),
        (4, "sent"),
        (5, "sent"),
    ]
    assert sorted(row.identity for row in folder.received(spark).collect()) == list(
        range(45)
    )


def test_export_raises_on_unlogged_failure_from_lost_task(
    spark, warehouse, folder, monkeypatch
):
    def simulate_lost_task_failure(location):
        failures = Failures(location)
        failures.add(2, "503")
        return failures

    monkeypatch.setattr(
        "lendfeed.plans.profile_export.Failures", simulate_lost_task_failure
    )
    with pytest.raises(ExportFailed, match=r"batch 2 failed for good \(503\); 0 of 3"):
        export_profiles(profiles(spark, 2500), folder, warehouse.export_log)


def test_resumed_export_resends_changed_batches(spark, warehouse, folder):
    first_report = export_profiles(profiles(spark, 5), folder, warehouse.export_log)
    changed_df = profiles(spark, 5).withColumn("prop_decile", lit(4))
    assert (
        export_profiles(
            changed_df, folder, warehouse.export_log, export_id=first_report.export_id
        ).batches_sent
        == 1
    )


@pytest.mark.parametrize(
    ("scope", "sent"),
    [
        (Scope.ROWS, [(1, 1.0), (1, 2.0), (2, 5.0)]),
        (Scope.USERS, [(1, 3.0), (2, 5.0)]),
        (Scope.CHANGES, [(1, 3.0), (3, 0.0)]),
    ],
)
def test_daily_export_scopes(spark, warehouse, folder, scope, sent):
    yesterday = [
        ("a", 1, 1.0, 1, 1, day(0)),
        ("c", 2, 5.0, 1, 1, day(0)),
        ("d", 3, 7.0, 1, 1, day(0)),
    ]
    today = [
        ("a", 1, 1.0, 1, 1, day(1)),
        ("b", 1, 2.0, 1, 1, day(1)),
        ("c", 2, 5.0, 1, 1, day(1)),
    ]
    warehouse.snapshot_history.append(create_df(spark, SNAPSHOT, yesterday + today))
    warehouse.active_snapshot.replace(create_df(spark, SNAPSHOT, today))
    run_profile_export(warehouse, folder, ExportOptions(scope=scope))
    assert (
        sorted(folder.received(spark).select("identity", "eligible_spend").collect())
        == sent
    )


def test_only_200_is_accepted_and_retries_are_delayed(spark, warehouse, tmp_path):
    call_log = tmp_path / "calls"

    def respond_with_202(batch):
        with call_log.open("a") as file:
            print(time.monotonic(), file=file)
        return 202

    with pytest.raises(ExportFailed, match="202"):
        export_profiles(
            profiles(spark, 1),
            respond_with_202,
            warehouse.export_log,
            ExportOptions(retry=RetryPolicy(3, 0.2)),
        )
    first, second, third = map(float, call_log.read_text().split())
    assert min(second - first, third - second) >= 0.2


@pytest.mark.parametrize(
    ("status", "answer"),
    [(200, 200), (302, "302 no use for ***"), (503, "503 no use for ***")],
)
def test_http_receiver_posts_once_with_credentials_and_returns_redacted_error(
    monkeypatch, status, answer
):
    mock_https_open = MagicMock()
    mock_https_open.return_value.__enter__.return_value.status = status
    mock_https_open.return_value.__enter__.return_value.read.return_value = (
        b"no use\nfor made-up-secret"
    )
    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", mock_https_open)
    monkeypatch.setenv(URL_ENV_VAR, "https://profiles.invalid/upload")
    monkeypatch.setenv(HEADERS_ENV_VAR, '{"Passcode": "made-up-secret"}')

    assert HttpReceiver.from_environment()(Batch("run", 1, '{"d":[]}')) == answer
    mock_https_open.assert_called_once()
    (request,) = mock_https_open.call_args.args
    assert (request.get_method(), request.full_url) == (
        "POST",
        "https://profiles.invalid/upload",
    )
    assert (request.data, request.timeout) == (b'{"d":[]}', 30)
    assert request.headers == {
        "Content-type": "application/json",
        "Passcode": "made-up-secret",
    }


def test_http_receiver_requires_https():
    with pytest.raises(ValueError, match="https"):
        HttpReceiver("http://profiles.invalid/upload", {})


@pytest.mark.parametrize("refusals", [2, 3])
def test_remote_upload_retries_in_tasks_and_stops_after_three_failures(
    spark, tmp_path, monkeypatch, refusals
):
    call_log = tmp_path / "calls"

    class FakeOpener:
        """Fake URL opener that returns HTTP 423 for the first `refusals` requests."""

        def open(self, request, timeout):
            with call_log.open("a") as file:
                print(
                    request.get_header("Passcode"),
                    len(json.loads(request.data)["d"]),
                    file=file,
                )
            response = io.BytesIO(b"account is locked")
            response.status = (
                200 if len(call_log.read_text().splitlines()) > refusals else 423
            )
            return response

    receiver = HttpReceiver(
        "https://profiles.invalid/upload", {"Passcode": "made-up-secret"}
    )
    receiver._opener = FakeOpener
    monkeypatch.setattr(HttpReceiver, "from_environment", lambda: receiver)
    dataset_dir = write_dataset(
        tmp_path, active_snapshot=[dict(user_id=user) for user in range(5)]
    )
    if refusals < 3:
        assert profile_upload_remote(
            spark, dataset_dir, NO_WAIT_RETRY_POLICY
        ).collect() == [(1, 5, 3, "sent")]
    else:
        with pytest.raises(ExportFailed, match="423 account is locked"):
            profile_upload_remote(spark, dataset_dir, NO_WAIT_RETRY_POLICY)
    assert call_log.read_text() == "made-up-secret 5\n" * 3
