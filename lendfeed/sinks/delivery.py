"""Send batches to a receiver from the executors, with retries."""

import time
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lendfeed.schemas import EXPORT_LOG
from lendfeed.sinks.receivers import HTTP_OK, Batch, Receiver
from lendfeed.sources.folder import Folder

SENT = "sent"
FAILED = "failed"

FAILURE_CHECK_SECONDS = 1


@dataclass(frozen=True)
class RetryPolicy:
    max_tries: int = 3
    wait_seconds: float = 3

    def __post_init__(self):
        if self.max_tries < 1:
            raise ValueError("a batch needs at least one try")


class Failures:
    """Tracks a run's permanently failed batches as marker files in a folder shared by all tasks.

    The markers determine whether the run failed. The export log is not reliable for this, because a task may be
    lost after signaling the others to stop.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def add(self, batch_no: int, last_response: str) -> None:
        self.folder.write(str(batch_no), last_response.encode())

    def first(self) -> tuple[int, str] | None:
        """Return the number and last response of the lowest-numbered failed batch, or None if none failed."""
        batch_numbers = [int(name) for name in self.folder.names() if name.isdigit()]
        return (
            (min(batch_numbers), self.folder.read(str(min(batch_numbers))).decode())
            if batch_numbers
            else None
        )


def _send_with_retries(receiver: Receiver, batch: Batch, policy: RetryPolicy) -> dict:
    """Send one batch, retrying on exceptions and non-200 responses up to the policy's attempt limit."""
    responses = []
    while HTTP_OK not in responses and len(responses) < policy.max_tries:
        if responses:
            time.sleep(policy.wait_seconds)
        try:
            responses.append(receiver(batch))
        except Exception as error:
            # Log only the exception type: the message may include a header containing credentials.
            responses.append(type(error).__name__)
    return {
        "tries": len(responses),
        "status": SENT if HTTP_OK in responses else FAILED,
        "last_answer": str(responses[-1]),
    }


def send_batches(
    batches_df: DataFrame, receiver: Receiver, policy: RetryPolicy, failures: Failures
) -> DataFrame:
    """Return one export log row per attempted batch. Evaluating the result sends the batches, so write it only once.

    When a batch fails permanently, its task stops sending. Other tasks poll for failures once a second and then stop.
    """
    arrow_schema = to_arrow_schema(EXPORT_LOG)

    def send_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stopped, next_check = False, time.monotonic()
        for record_batch in record_batches:
            log_rows = []
            for row in record_batch.to_pylist():
                if not stopped and time.monotonic() >= next_check:
                    stopped = bool(failures.first())
                    next_check = time.monotonic() + FAILURE_CHECK_SECONDS
                if stopped:
                    break
                result = _send_with_retries(
                    receiver,
                    Batch(row["run_id"], row["batch_no"], row.pop("body")),
                    policy,
                )
                log_rows.append(row | result)
                if result["status"] == FAILED:
                    failures.add(row["batch_no"], result["last_answer"])
                    stopped = True
            yield pa.RecordBatch.from_pylist(log_rows, arrow_schema)

    return batches_df.sortWithinPartitions("batch_no").mapInArrow(
        send_partition, EXPORT_LOG
    )
