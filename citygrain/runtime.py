"""Shared runtime utilities: scratch storage, checkpointing, size limits and concurrency."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

R = TypeVar("R")


@dataclass(frozen=True)
class Limit:
    """An integer threshold that can be overridden with the Spark config ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum number of Spark jobs that a build submits concurrently.
CONCURRENT_JOBS = Limit("spark.citygrain.concurrentJobs", 8)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="citygrain-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/citygrain-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute global aggregates in the same pass."""
    observed_df, observation = observe(df, **measures)
    return checkpoint(observed_df), observation.get


def materialize_and_measure(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Parquet-backed variant of :func:`checkpoint_and_measure` for iterative self-joins.

    A checkpoint inherits its plan's size estimate, which every join multiplies until big-integer
    arithmetic dominates planning time. A Parquet round trip resets the estimate to the actual size.
    """
    (observed_df, observation), path = observe(df, **measures), new_scratch_path(
        df.sparkSession
    )
    observed_df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get


def observe(df: DataFrame, **measures: Column) -> tuple[DataFrame, Observation]:
    """Return ``df`` with an observation that collects ``measures`` during its first action."""
    observation = Observation()
    metrics = (expr.alias(name) for name, expr in measures.items())
    return df.observe(observation, *metrics), observation


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the inputs of ``df``. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], R]]
) -> dict[str, R]:
    """Run independent Spark actions concurrently, so small jobs do not leave executors idle.

    Each thread inherits the caller's job group and tags. On failure, pending actions are cancelled
    and the exception is raised once the running actions finish.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS.of(spark))
    try:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def memoize(factory: Callable[[], R]) -> Callable[[], R]:
    """Return a thread-safe getter that calls ``factory`` on first use and caches the result."""
    lock, cached = threading.Lock(), cache(factory)

    def get() -> R:
        with lock:
            return cached()

    return get
