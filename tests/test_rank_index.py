import random
from collections import defaultdict
from dataclasses import replace
from itertools import pairwise
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from citygrain.operators.rank_index import ROWS_PER_BUCKET, STEERING_BUCKETS, RankIndex
from citygrain.runtime import checkpoint
from citygrain.sources.warehouse import ROWS_PER_GROUP, Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    count_scanned_rows,
    measure_scratch_bytes,
    session_conf,
)

QUANTILES = {"least": 0.0, "decile": 0.1, "median": 0.5, "most": 1.0}


def test_quantiles_are_exact_at_every_grouping_level(spark, any_size):
    rng = random.Random(3)
    groups = {
        "hot": [rng.lognormvariate(9, 0.3) for _ in range(3_000)],
        "ties": [float(rng.randrange(4)) for _ in range(500)],
        "two values": [-1.0] * 40 + [1e6] * 40,
        "constant": [7.5] * 300,
        "one": [3.0],
        None: [rng.uniform(-5, 5) for _ in range(14)],
    }
    rows = [
        (g, rng.choice([*range(12), None]), v)
        for g, values in groups.items()
        for v in values
    ]
    df = make_df(
        spark,
        [*rows, ("hot", 1, None), ("nan", 1, np.nan)],
        "g string, y int, v double",
    )
    conf = {
        ROWS_PER_BUCKET.key: 7,
        STEERING_BUCKETS.key: 3 if any_size == "huge" else 9_999,
    }
    with session_conf(spark, conf):
        index = RankIndex.build(df, ["g", "y"], "v")
        index = replace(index, buckets=checkpoint(index.buckets))
        for keys in (["g"], ["g", "y"]):
            values_by_key = defaultdict(list)
            for row in rows:
                values_by_key[row[: len(keys)]].append(row[2])
            expected = [
                (
                    *key,
                    *np.quantile(values, [*QUANTILES.values()]).tolist(),
                    len(values),
                    fmean(values),
                )
                for key, values in values_by_key.items()
            ]
            assert_same_rows(
                index.quantiles(keys, QUANTILES, "n", "mean").collect(), expected
            )
        filtered_df = index.quantiles(keys, QUANTILES, "n", "mean", g="ties", y=None)
        assert_same_rows(
            filtered_df.collect(), [row for row in expected if row[0] == "ties"]
        )
        assert index.quantiles(["g"], QUANTILES, g="absent").collect() == []
    with pytest.raises(ValueError, match="first of g, y"):
        index.quantiles(["g"], QUANTILES, y=1)


def test_median_query_prunes_row_groups(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    num_rows = 120_000
    sales_df = spark.range(num_rows).selectExpr(
        "int(id % 2) AS g", f"double(id * 7919 % {num_rows}) AS v"
    )
    small_files_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": 50_000}
    with session_conf(spark, {ROWS_PER_GROUP.key: 1_000, **small_files_conf}):
        stored_df = warehouse.write_for_lookup(
            "serving", "sales", sales_df, ["g"], ["v"]
        )
    buckets_df = warehouse.write(
        "serving", "ranks", RankIndex.build(stored_df, ["g"], "v").buckets
    )
    medians_df = RankIndex(stored_df, buckets_df, ["g"], "v").quantiles(
        ["g"], {"median": 0.5}
    )
    assert_same_rows(
        medians_df.collect(), sales_df.groupBy("g").agg(F.median("v")).collect()
    )
    assert 0 < count_scanned_rows(medians_df) < num_rows / 20


def test_index_build_stores_histograms_instead_of_rows(spark):
    num_rows = 200_000
    sales_df = spark.range(num_rows).selectExpr(
        "1 AS g", "IF(id % 10 = 0, 5000.5D, 1000D + id) AS v"
    )
    buckets, scratch_bytes = measure_scratch_bytes(
        spark, lambda: RankIndex.build(sales_df, ["g"], "v").buckets.collect()
    )
    assert all(lower.high < upper.low for lower, upper in pairwise(buckets))
    assert sum(bucket.rows for bucket in buckets) == num_rows
    values = np.sort(sales_df.toArrow()["v"])
    for bucket in buckets:
        low_rank, high_rank = np.searchsorted(values, [bucket.low, bucket.high])
        assert (
            low_rank == bucket.before and high_rank - low_rank < ROWS_PER_BUCKET.default
        )
    assert scratch_bytes < 10 * num_rows
