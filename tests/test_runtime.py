from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from citygrain import runtime
from citygrain.operators.graphs import connected_components
from citygrain.operators.medians import aggregate_with_medians
from citygrain.session import configure_shuffle_partitions
from citygrain.sources.warehouse import Warehouse
from tests.support import session_conf, collect_sorted


def test_scratch_paths_use_configured_checkpoint_dir(spark, tmp_path):
    with session_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with session_conf(spark, {"spark.checkpoint.dir": tmp_path}):
            first = runtime.new_scratch_path(spark)
            second = Warehouse.at(spark, None).root
    assert (
        first != second
        and first.startswith(str(tmp_path))
        and second.startswith(str(tmp_path))
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_results_are_correct_when_tasks_retry_after_emitting_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    df = spark.range(1000, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    checkpointed_df, metrics = runtime.checkpoint_and_measure(df, rows=F.count("*"))
    assert metrics["rows"] == checkpointed_df.count() == 1000
    assert collect_sorted(aggregate_with_medians(df, [], {"middle": "id"})) == [
        (499.5,)
    ]
    components_df = connected_components(df.selectExpr("id AS src", "id + 2 AS dst"))
    assert collect_sorted(
        components_df.groupBy("component").count().select("count")
    ) == [(501,), (501,)]


def test_concurrent_actions_share_memoized_result_and_propagate_errors(spark):
    builds = []
    memoized_build = runtime.memoize(
        lambda: builds.append(spark.range(3).count()) or len(builds)
    )
    assert runtime.run_concurrently(
        spark, dict.fromkeys("abc", memoized_build)
    ) == dict.fromkeys("abc", 1)
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, {"fine": memoized_build, "broken": lambda: 1 / 0}
        )


def test_shuffle_partitions_are_configured_only_when_unset(spark, tmp_path):
    key = "spark.sql.shuffle.partitions"
    with session_conf(spark, {key: 3}):
        configure_shuffle_partitions(spark, str(tmp_path))
        assert spark.conf.get(key) == "3"
        spark.conf.unset(key)
        configure_shuffle_partitions(spark, str(tmp_path))
        assert int(spark.conf.get(key)) == spark.sparkContext.defaultParallelism
