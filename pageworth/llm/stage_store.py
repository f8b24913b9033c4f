"""Checkpoint each stage of a long-running job so that an interrupted run can resume."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth import filesystem

# Created in an attempt's folder once all rows are written. Parquet readers ignore it.
_COMPLETE_MARKER = "_complete"


class StageStore:
    """Checkpoint store in `folder` for the named `stages` of a job with file-backed `inputs`.

    The first run records a fingerprint in the folder. Later runs are rejected if their stage names,
    input files or `settings` differ, as compared by `repr`. Each stage attempt writes to its own
    folder, so nothing is overwritten or deleted, and partial output from an interrupted attempt is
    never read. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stages: Sequence[str],
        inputs: Sequence[DataFrame],
        settings: object = None,
    ) -> None:
        self._spark, self._folder = spark, folder
        job_signature = repr(
            [list(stages), [_file_digest(df) for df in inputs], settings]
        )
        marker = f"made-from-{hashlib.sha256(job_signature.encode()).hexdigest()[:16]}"
        if filesystem.holds(spark, folder, "*") and not filesystem.holds(
            spark, folder, marker
        ):
            raise ValueError(
                f"{folder} is neither empty nor made from these files and settings"
            )
        filesystem.make_folder(spark, filesystem.join(folder, marker))

    def path(self, stage: str) -> str | None:
        """Return the path of the stage's Parquet output, or `None` if no attempt has completed."""
        markers = filesystem.find(
            self._spark, filesystem.join(self._folder, stage), f"*/{_COMPLETE_MARKER}"
        )
        return markers[0].removesuffix(f"/{_COMPLETE_MARKER}") if markers else None

    def read(self, stage: str) -> DataFrame:
        path = self.path(stage)
        if path is None:
            raise ValueError(f"{self._folder} holds no result of the stage {stage}")
        return self._spark.read.parquet(filesystem.escape_glob(path))

    def write(self, stage: str, rows: DataFrame) -> None:
        attempt_path = filesystem.join(
            self._folder, stage, f"attempt-{uuid.uuid4().hex}"
        )
        rows.write.parquet(attempt_path)
        filesystem.make_folder(
            self._spark, filesystem.join(attempt_path, _COMPLETE_MARKER)
        )


def _file_digest(df: DataFrame) -> int | None:
    """Hash the name, size and mtime of each file that has rows, without reading data columns."""
    metadata_fields = ("file_name", "file_size", "file_modification_time")
    files = df.select(
        *(
            df.metadataColumn("_metadata")[field].alias(field)
            for field in metadata_fields
        )
    )
    return files.distinct().agg(F.bit_xor(F.xxhash64(*metadata_fields))).first()[0]
