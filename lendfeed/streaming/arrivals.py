"""Expose file arrivals in a drop folder as a stream.

Spark's file source cannot monitor the folder directly because it skips empty files, hidden files and previously seen
names. This module lists the folder instead and records each delivery, identified by name, modification time and size,
once in a small manifest alongside the checkpoint. The stream reads one manifest per micro-batch.
"""

import json
import posixpath
import re
import time
from collections import defaultdict

from pyspark.sql import DataFrame

from lendfeed.functions.dates import ISO_DATE_PATTERN
from lendfeed.sources.drop_folder import LISTING_SCHEMA, DropFolder, ListedFile
from lendfeed.sources.folder import Folder

MAX_FILES_PER_BATCH = 10_000

_PRESENT_FILES_MANIFEST = "_present.json"


class FileArrivalTracker:
    """Track file arrivals. State covers only files currently in the drop folder, so it does not grow with history."""

    def __init__(
        self,
        drop: DropFolder,
        checkpoint: str,
        files_per_batch: int = MAX_FILES_PER_BATCH,
    ):
        self.drop = drop
        self.folder = Folder.at(drop.spark, checkpoint) / "arrivals"
        self.files_per_wave = files_per_batch

    def stream(self) -> DataFrame:
        """Return a stream of manifest entries with the drop folder's listing schema."""
        self.folder.create()
        return (
            self.drop.spark.readStream.schema(LISTING_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .json(self.folder.uri)
        )

    def announce(self) -> None:
        """Write batch manifests for files that arrived since the last call, ordered by the date in the file name."""
        previous_state = self.folder.read_json(_PRESENT_FILES_MANIFEST) or {
            "next_wave": 0,
            "files": [],
        }
        batch_ids = {
            ListedFile(*file): batch_id for *file, batch_id in previous_state["files"]
        }
        current_files = self.drop.list_files()
        new_files = sorted(set(current_files) - batch_ids.keys(), key=_load_order_key)
        batch_ids |= {
            file: previous_state["next_wave"] + i // self.files_per_wave
            for i, file in enumerate(new_files)
        }

        # Persist batch assignments before writing the batch manifests, so the next call can finish an interrupted one.
        next_batch_id = (
            batch_ids[new_files[-1]] + 1 if new_files else previous_state["next_wave"]
        )
        state = {
            "next_wave": next_batch_id,
            "files": [[*file, batch_ids[file]] for file in current_files],
        }
        self.folder.write(_PRESENT_FILES_MANIFEST, json.dumps(state).encode())
        existing_manifests = set(self.folder.names())
        lines_by_manifest = defaultdict(list)
        for file in current_files:
            if (name := f"wave-{batch_ids[file]:09d}.json") not in existing_manifests:
                lines_by_manifest[name].append(json.dumps(file._asdict()))
        for name in sorted(lines_by_manifest):
            # Spark processes manifests in modification time order, so keep their timestamps distinct.
            time.sleep(0.02)
            self.folder.write(name, "\n".join(lines_by_manifest[name]).encode())


def _load_order_key(file: ListedFile) -> tuple[list[str], str]:
    return (
        re.findall(ISO_DATE_PATTERN, posixpath.basename(file.stored_as))[:1],
        file.stored_as,
    )
