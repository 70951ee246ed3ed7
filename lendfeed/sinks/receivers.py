"""Receivers of profile batches.

A receiver is any picklable callable that takes a ``Batch`` and returns an HTTP status code or an error message. It
is called on the executors. A batch can be delivered more than once, so the destination must upsert profiles by
identity.
"""

from __future__ import annotations

import json
import os
import urllib.request
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, regexp_extract

from lendfeed.operators.batches import PROPERTIES
from lendfeed.sources.folder import Folder

HTTP_OK = 200
URL_ENV_VAR = "LENDFEED_UPLOAD_URL"
HEADERS_ENV_VAR = "LENDFEED_UPLOAD_HEADERS"

MAX_REASON_CHARACTERS = 300

_PROPERTY_TYPES = {
    **dict(
        eligible_spend="double",
        eligible_txns="bigint",
        prop_decile="int",
        file_date="date",
    ),
    **dict(
        loans="bigint",
        loan_id="string",
        stage_no="int",
        stage_date="date",
        latest_status="string",
    ),
}


class Batch(NamedTuple):
    run_id: str
    number: int
    body: str


Receiver = Callable[[Batch], int | str]


class FolderReceiver:
    """Writes each batch to the JSON file ``<run id>/batch-<number>.json``."""

    def __init__(self, folder: Folder):
        self.folder = folder
        folder.create()

    def __call__(self, batch: Batch) -> int:
        self.folder.write(
            f"{batch.run_id}/batch-{batch.number:08d}.json", batch.body.encode()
        )
        return HTTP_OK

    def received(self, spark: SparkSession, prefix: str = "") -> DataFrame:
        """Read all profiles in the folder, each with the run_id and batch_no of its batch."""
        fields_ddl = ", ".join(
            f"`{prefix}{PROPERTIES[name]}`: {dtype}"
            for name, dtype in _PROPERTY_TYPES.items()
        )
        schema = f"d array<struct<identity: bigint, type: string, profileData: struct<{fields_ddl}>>>"
        batches_df = spark.read.options(recursiveFileLookup=True, mode="FAILFAST").json(
            self.folder.uri, schema
        )
        path_pattern = r"([^/]+)/batch-([0-9]+)\.json\z"
        profiles_df = batches_df.select(
            regexp_extract("_metadata.file_path", path_pattern, 1).alias("run_id"),
            regexp_extract("_metadata.file_path", path_pattern, 2)
            .cast("long")
            .alias("batch_no"),
            inline("d"),
        )
        properties = {
            name: col("profileData")[prefix + alias]
            for name, alias in PROPERTIES.items()
        }
        return profiles_df.withColumns(properties).drop("profileData")


class HttpReceiver:
    """Posts each batch to the engagement service. Credentials are passed in ``headers`` and are never logged."""

    def __init__(
        self, url: str, headers: Mapping[str, str], timeout_seconds: float = 30
    ):
        if not url.startswith("https://"):
            raise ValueError("profiles and credentials are only sent over https")
        self.url = url
        self._headers = dict(headers)
        self.timeout_seconds = timeout_seconds

    @classmethod
    def from_environment(cls) -> HttpReceiver | None:
        """Build a receiver from LENDFEED_UPLOAD_URL and LENDFEED_UPLOAD_HEADERS (a JSON object), if the URL is set."""
        url = os.environ.get(URL_ENV_VAR)
        return (
            cls(url, json.loads(os.environ.get(HEADERS_ENV_VAR, "{}"))) if url else None
        )

    def __call__(self, batch: Batch) -> int | str:
        request = urllib.request.Request(
            self.url, batch.body.encode(), {"Content-Type": "application/json"}
        )
        for name, value in self._headers.items():
            request.add_header(name, value)
        with self._opener().open(request, timeout=self.timeout_seconds) as response:
            return (
                HTTP_OK
                if response.status == HTTP_OK
                else self._refusal(response.status, response.read(65536))
            )

    def _refusal(self, status: int, body: bytes) -> str:
        """Format the status code and response body as an error message, with credentials redacted."""
        reason = " ".join(body.decode(errors="replace").split())
        for secret in sorted(
            {part for value in self._headers.values() for part in value.split()},
            key=len,
        )[::-1]:
            reason = reason.replace(secret, "***")
        return f"{status} {reason[:MAX_REASON_CHARACTERS]}".strip()

    def _opener(self) -> urllib.request.OpenerDirector:
        """Build an opener that returns every response as is, since following a redirect would leak the credentials."""
        opener = urllib.request.OpenerDirector()
        opener.add_handler(urllib.request.ProxyHandler())
        opener.add_handler(urllib.request.HTTPSHandler())
        return opener
