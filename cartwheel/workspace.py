"""Working directories and intermediate tables on storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartwheel.sources.files import Files

Item = TypeVar("Item")
Result = TypeVar("Result")

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, cleaned up only inside `temporary_work`."""
    prefix = f"{shared_folder(spark)}/cartwheel/{label}"
    cleanup = _cleanup.get()
    if cleanup is None:
        return f"{prefix}-{uuid.uuid4().hex}"
    return f"{cleanup.enter_context(Files(spark, prefix).draft(prefix))}/data"


@contextmanager
def temporary_work() -> Iterator[None]:
    """Delete the working directories created in this block on exit. Write results before then."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read the result back.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, it also gives
    downstream joins accurate size statistics and allows column pruning.
    """
    spark = rows.sparkSession
    path = new_folder(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `materialize` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed, label), observation.get


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle.

    Every action is attempted; the first error is raised after all have finished.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
