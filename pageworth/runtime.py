"""Session-level helpers for shared scratch storage, lineage truncation and concurrent jobs."""

from __future__ import annotations

import math
import re
import tempfile
from collections.abc import Callable, Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, nullcontext
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then uses the machine's temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch directory that is deleted when its scope or the application exits."""
    return _new_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this context on exit.

    This keeps storage bounded in long-running streams. DataFrames materialized in the context
    cannot be read afterwards.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def output_folder(
    spark: SparkSession, output: str | None, name: str, new: bool = True
) -> str:
    """Return the path of `name` under `output`, or under a scratch directory if `output` is unset.

    If `new` is true and the path exists, raise `FileExistsError` so that the job fails fast.
    """
    path = filesystem.join(output or scratch_folder(spark), name)
    if new and filesystem.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    return path


def materialize(rows: DataFrame, drop_shuffles: bool = False) -> DataFrame:
    """Write `rows` to Parquet in the shared directory and read it back, truncating the lineage.

    The result survives executor loss and gives downstream joins accurate size statistics. With
    `drop_shuffles`, Spark deletes the upstream shuffle files immediately instead of waiting for
    garbage collection.
    """
    spark = rows.sparkSession
    shuffle_cleanup = session_option(spark, _SHUFFLE_CLEANUP_SETTING, "true")
    with shuffle_cleanup if drop_shuffles else nullcontext():
        return _store(rows, _new_folder(spark))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete its intermediate scratch tables."""
    return IterationCheckpointer(spark).advance(build)


class IterationCheckpointer:
    """Checkpoints the result of each iteration, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._latest: filesystem.TemporaryFolder | None = None

    def advance(self, build: Callable[..., DataFrame], *args: Any) -> DataFrame:
        """Checkpoint `build(*args)`, then delete the previous checkpoint.

        `build` may read the previous checkpoint and create scratch tables.
        """
        checkpoint_dir = _new_folder(self._spark)
        with scratch_scope():
            result = _store(build(*args), checkpoint_dir)
        if self._latest:
            self._latest.remove()
        self._latest = checkpoint_dir
        return result


def task_count(spark: SparkSession, portions: float | None = None) -> int:
    """Return a partition count for a small but compute-heavy stage that Spark would coalesce.

    Uses one partition per unit of work in `portions`, or `spark.sql.shuffle.partitions` if that is
    not given, with a minimum of one per core.
    """
    if portions is None:
        portions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil(portions), spark.sparkContext.defaultParallelism)


@contextmanager
def scans_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap file scan partitions at `size` bytes, unless the session limit is lower."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_SPLIT_SETTING).lower()
    ).groups()
    limit_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    with (
        session_option(spark, _SPLIT_SETTING, str(size))
        if size < limit_bytes
        else nullcontext()
    ):
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def among(expression: str, numbers: Collection[int]) -> Column:
    """Build an `IN` predicate on a SQL expression. Faster to build than `isin` for many values."""
    if not numbers:
        return F.lit(False)
    return F.expr(
        f"{expression} IN ({', '.join(f'{number:d}L' for number in sorted(numbers))})"
    )


def shared_shuffle(
    rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition `rows` by non-null `keys` in one shuffle that all downstream consumers reuse.

    Spark normally pushes each consumer's filters and projections below the shuffle, so the input is
    scanned and shuffled once per consumer. The generator blocks column pruning, and the 100% sample
    blocks predicate pushdown. Rows with a null key are dropped.
    """
    rows = rows.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    shuffled = (
        rows.repartition(*keys)
        if num_partitions is None
        else rows.repartition(num_partitions, *keys)
    )
    non_key_cols = F.inline(F.array(F.struct(*rows.drop(*keys).columns)))
    return shuffled.sample(fraction=1.0, seed=0).select(*keys, non_key_cols)


def _new_folder(spark: SparkSession) -> filesystem.TemporaryFolder:
    temp_dir = filesystem.TemporaryFolder(spark, shared_folder(spark))
    if scope := _scope.get():
        scope.callback(temp_dir.remove)
    return temp_dir


def _store(rows: DataFrame, folder: filesystem.TemporaryFolder) -> DataFrame:
    path = filesystem.join(folder.path, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def session_option(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session config option.

    If overlapping contexts set the same value, only the first restores the original.
    """
    previous_value = spark.conf.get(name)
    with ExitStack() as stack:
        if previous_value != value:
            spark.conf.set(name, value)
            stack.callback(spark.conf.set, name, previous_value)
        yield
