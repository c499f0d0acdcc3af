import math
import random
import statistics
from collections import defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from citygrain.errors import DuplicateKeyError
from citygrain.operators import columns, filters, profiling, reshape
from citygrain.operators.clustering import with_clusters
from citygrain.operators.graphs import connected_components, propagate_values
from citygrain.operators.joins import (
    ROWS_PER_SALT,
    HotKeys,
    Lookup,
    join_summary,
    join_onto_spine,
)
from citygrain.operators.medians import aggregate_with_medians
from citygrain.operators.ranking import get_latest_per_key, rank_within_groups, running
from citygrain.operators.scoring import Score, measure_bounds, with_scores
from citygrain.operators.sessions import merge_intervals, find_event_runs, to_intervals
from tests.support import (
    assert_same_rows,
    make_df,
    physical_plan,
    session_conf,
    collect_sorted,
    union_find,
)


def test_medians_are_exact_for_any_distribution(spark, any_size):
    rng = random.Random(1)
    groups = {
        "hot": [rng.lognormvariate(9, 0.3) for _ in range(4000)],
        "odd": [rng.uniform(-5, 5) for _ in range(501)],
        "narrow": [1000 + rng.random() * 1e-9 for _ in range(600)],
        "two values": [1.0] * 100 + [1e6] * 100,
        "constant": [7.5] * 300,
        "extremes": [-math.inf, -1e308, 0.0, -0.0, 3.0, 1e308, math.inf, math.inf],
        "gaps": [1.0, 2.0, 3.0, 10.0, None, math.nan],
        "single": [4.0],
        "nothing": [None, math.nan],
        None: [1.0, 2.0],
    }
    df = make_df(
        spark,
        [(k, v) for k, values in groups.items() for v in values],
        "k string, v double",
    )
    result_df = aggregate_with_medians(
        df,
        ["k"],
        {"all": "v", "positive": F.when(F.col("v") > 0, F.col("v"))},
        rows=F.count("*"),
    )

    def median(values, lower_bound=-math.inf):
        valid_values = [v for v in values if v is not None and v >= lower_bound]
        return statistics.median(valid_values) if valid_values else None

    expected = {
        (k, median(values), median(values, 5e-324), len(values))
        for k, values in groups.items()
    }
    assert set(collect_sorted(result_df)) == expected
    assert "percentile" not in physical_plan(result_df)


def test_median_aggregation_includes_count_and_mean(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 9.0), ("a", None), ("b", None)]
    df = make_df(spark, rows, "k string, v double")
    result_df = aggregate_with_medians(df, ["k"], {"m": "v"}, count="n", mean="mean")
    assert collect_sorted(result_df) == [("a", 2.0, 3, 4.0), ("b", None, 0, None)]


def test_global_median_returns_one_row_even_for_empty_input(spark, any_size):
    df = make_df(spark, [(1.0,), (4.0,)], "v double")
    for input_df, expected in ((df, (2.5, 2)), (df.filter("v < 0"), (None, 0))):
        assert collect_sorted(
            aggregate_with_medians(input_df, [], {"m": "v"}, n=F.count("*"))
        ) == [expected]


def test_join_onto_spine_keeps_only_spine_keys(spark):
    spine_df = make_df(spark, [(1, "a"), (2, None)], "k int, name string")
    right_dfs = [
        make_df(spark, [(1, 5), (3, 6), (None, 7)], "k int, x int"),
        make_df(spark, [], "k int, y int"),
    ]
    joined_df = join_onto_spine(spine_df, right_dfs, "k")
    assert physical_plan(joined_df).count("Exchange") == 1
    assert collect_sorted(joined_df) == [(1, "a", 5, None), (2, None, None, None)]


def test_salting_splits_only_hot_keys_and_preserves_matches(spark):
    rows = [("hot" if n % 3 == 0 else f"rare {n}", n) for n in range(900)]
    df = make_df(spark, rows, "key string, n int")
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("rare 1", 3), ("none", 4)], "key string, m int"
    )
    with session_conf(spark, {ROWS_PER_SALT.key: 50}):
        hot_keys = HotKeys(df.groupBy("key").count(), ["key"], "count", len(rows))
    bucket_sizes = [
        n
        for *_, n in hot_keys.deal(df, ["n"]).groupBy("key", "_salt").count().collect()
    ]
    assert len(bucket_sizes) == 600 + 6 and max(bucket_sizes) < 75
    assert hot_keys.repeat(lookup_df).count() == 2 * 6 + 2
    assert collect_sorted(hot_keys.join(df, lookup_df, by=["n"])) == collect_sorted(
        df.join(lookup_df, "key")
    )


def test_join_summary_preserves_rows_with_hot_rare_and_null_keys(spark, any_size):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN NULL ELSE id END AS k"
    df = spark.range(120_000).selectExpr("id", key_expr)
    counts_df = df.filter("id != 2").groupBy("k").agg(F.count("*").alias("n"))
    joined_df = join_summary(df, counts_df, ["k"], weight="n")
    assert collect_sorted(joined_df.groupBy("n").count()) == [
        (None, 1),
        (1, 39_999),
        (40_000, 80_000),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, any_size, how):
    df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 200 THEN 0 WHEN id < 280 THEN id END AS k"
    )
    lookup_df = make_df(
        spark, [(0, 1), (0, 2), (250, 1), (999, 1), (None, 1)], "k bigint, step int"
    )
    joined_df = Lookup.measure(lookup_df).join(df, ["k"], "id % step = 0", how)
    expected_df = df.join(
        lookup_df.toDF("other", "step"), F.expr("k = other AND id % step = 0"), how
    )
    assert ("_salt" in physical_plan(joined_df)) == (any_size == "huge")
    assert collect_sorted(joined_df) == collect_sorted(expected_df.drop("other"))


def test_min_max_scaling_and_equal_interval_binning(spark):
    rows = [(10.0, 1, None), (20.0, 1, None), (40.0, 1, None), (None, 1, None)]
    df, bounds = measure_bounds(
        make_df(spark, rows, "x double, same int, none double"), ["x", "same", "none"]
    )
    x, constant = F.col("x"), F.col("same")
    assert collect_sorted(
        df.select(
            bounds["x"].scale(x),
            bounds["x"].inverse_scale(x),
            bounds["x"].interval_class(x, 7),
            bounds["same"].scale(constant),
            bounds["same"].inverse_scale(constant),
            bounds["same"].interval_class(constant, 7),
        )
    ) == [
        (None, None, None, 50.0, 50.0, 3),
        (0.0, 100.0, 0, 50.0, 50.0, 3),
        (33.3, 66.7, 2, 50.0, 50.0, 3),
        (100.0, 0.0, 6, 50.0, 50.0, 3),
    ]
    assert (bounds["none"].low, bounds["none"].high) == (0, 100)


def test_score_is_weighted_sum_of_rounded_inputs(spark):
    df = make_df(spark, [(10, 3), (20, 2), (40, 1)], "good int, bad int")
    score = Score({"good": 0.75, "bad": 0.25}, lower_is_better=("bad",))
    assert collect_sorted(with_scores(df, {"s": score}).select("s")) == [
        (0.0,),
        (37.5,),
        (100.0,),
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = make_df(spark, [(g, v) for g in "ab" for v in range(5)], "g string, v int")
    top_df = rank_within_groups(df, "g", [F.desc("v")], {"a": 1, "b": 2})
    assert "Partial" in physical_plan(top_df)
    assert collect_sorted(top_df) == [("a", 4, 1), ("b", 3, 2), ("b", 4, 1)]


def test_skewed_group_is_ranked_and_summed_across_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 8 + ["b", None]), v)
        for v in rng.sample(range(9**6), 4_000)
    ]
    expected, seen = [], defaultdict(list)
    for group, value in sorted(rows, key=lambda row: -row[1]):
        seen[group].append(value)
        expected.append((group, value, len(seen[group]), sum(seen[group])))
    df = make_df(spark, rows, "g string, v int")
    order = [F.desc("v")]
    with session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        totals_df = running(
            df, ["g"], order, n=(F.sum, F.lit(1)), total=(F.sum, F.col("v"))
        )
        actual = totals_df.withColumn("task", F.spark_partition_id()).collect()
        assert_same_rows(
            rank_within_groups(df, "g", order).collect(), [row[:3] for row in expected]
        )
    assert_same_rows([row[:4] for row in actual], expected)
    assert len({row.task for row in actual if row.g == "hot"}) > 2
    assert rank_within_groups(df.limit(0), "g", order).collect() == []


def test_latest_per_key_returns_latest_row_even_with_nulls(spark):
    df = make_df(
        spark,
        [("a", 1, 9, "old"), ("a", 2, 1, "tie"), ("a", 2, 2, None)],
        "k string, t int, n int, v string",
    )
    assert collect_sorted(get_latest_per_key(df, ["k"], ["t", "n"])) == [
        ("a", 2, 2, None)
    ]


def test_filters(spark):
    df = make_df(
        spark, [(0, 2024), (1, 2025), (1, None), (None, 2025)], "zone int, year int"
    )
    assert collect_sorted(filters.filter_by_values(df, zone=0, year=None)) == [
        (0, 2024)
    ]
    assert collect_sorted(filters.filter_latest_period(df, "year")) == [
        (None, 2025),
        (1, 2025),
    ]
    stages = {"zoned": F.col("zone") > 0, "old": F.col("year") < 2000}
    assert collect_sorted(filters.count_funnel_stages(df, stages)) == [
        (1, "raw", 4, 0),
        (2, "zoned", 2, 2),
        (3, "old", 0, 2),
    ]


def test_pivot_preserves_labels_and_keeps_first_non_null_value(spark):
    labels = ["a.b `c`", "Vols", "vols", "year"]
    rows = [(2020, label, float(i), i) for i, label in enumerate(labels, start=1)]
    rows += [(2020, "Vols", None, 0), (2020, "Vols", 99.0, 9), (2021, "Vols", None, 1)]
    long_df = make_df(spark, rows, "year int, label string, value double, line int")
    wide_df = reshape.pivot_first(long_df, ["year"], "label", "value", "line")
    assert wide_df.columns == ["year", "Vols", "a.b `c`", "vols_", "year_"]
    unpivoted_df = reshape.unpivot_labelled(wide_df, ["year"], "label", "value")
    assert collect_sorted(unpivoted_df) == sorted(row[:3] for row in rows[:4])


def test_header_matching_and_numbered_name_formatting():
    assert columns.matches("Poste Lden", any_of=["Lden", "lden"])
    assert not columns.matches("Seuil LDEN", any_of=["Lden", "lden"])
    assert not columns.matches("ardt soumis PM10", all_of=["ardt soumis", "NO2"])
    assert (
        columns.format_numbered_name("du 1er ardt NO2", "ardt", "arr_{:02d}")
        == "arr_01"
    )
    assert (
        columns.format_numbered_name("hors ardt NO2", "ardt", "arr_{:02d}")
        == "hors ardt NO2"
    )


def test_profiling_and_duplicate_key_detection(spark):
    rows = [
        ("a", math.nan, None),
        ("a", math.nan, None),
        ("b", 1.0, ""),
        ("b", 1.0, None),
    ]
    df = make_df(
        spark,
        [*rows, (None, None, "x"), (None, 2.0, "x")],
        "k string, x double, `t.t` string",
    )
    assert collect_sorted(profiling.profile_columns(df)) == [
        ("k", 1, 3, 6, 2),
        ("t.t", 3, 3, 6, 3),
        ("x", 2, 3, 6, 3),
    ]
    assert collect_sorted(profiling.find_duplicate_keys(df, "k")) == [
        ("a", 2, 1),
        ("b", 2, 2),
    ]
    assert collect_sorted(
        profiling.count_table_rows({"all": df, "none": df.limit(0)}, "t")
    ) == [("all", 6), ("none", 0)]
    with pytest.raises(DuplicateKeyError, match="'k'"):
        profiling.require_unique(df, "k")


def test_connected_components_on_path_star_and_disconnected_graphs(spark, any_size):
    rng = random.Random(2)
    path = rng.sample(range(-500, 500), 700)
    edges = list(zip(path, path[1:])) + [(1000, leaf) for leaf in range(1001, 1500)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges += [(2**62, 2**62), *edges[:50]]
    components = defaultdict(set)
    for node, component in collect_sorted(
        connected_components(make_df(spark, edges, "src bigint, dst bigint"))
    ):
        components[component].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, union_find(edges))
    )


def test_values_propagate_breadth_first(spark):
    pairs = ["ac", "bc", "cd", "ce", "de", "ef", "xy"]
    edges_df = make_df(
        spark,
        [tuple(p[::step]) for p in pairs for step in (1, -1)],
        "node string, neighbour string",
    )
    seeds_df = make_df(spark, [("a", 1.0), ("b", 4.0)], "node string, value double")
    propagated = [("c", 2.5, 1), ("d", 2.5, 2), ("e", 2.5, 2), ("f", 2.5, 3)]
    assert collect_sorted(propagate_values(seeds_df, edges_df)) == [
        ("a", 1.0, 0),
        ("b", 4.0, 0),
        *propagated,
    ]


def random_events():
    """Generate (key, second, id, flag) events; the flag flips rarely for one key, often for the other."""
    rng, events = random.Random(3), []
    for key, flip_probability in (("calm", 0.01), ("busy", 0.4)):
        second, flag = 0, True
        for _ in range(1500):
            second += rng.choices([0, 30, 120, 121, 5000], [10, 70, 18, 1, 1])[0]
            flag ^= rng.random() < flip_probability
            events.append((key, second, len(events), flag))
    return events


def brute_force_runs(events):
    runs, previous = [], None
    for event in events:
        key, second, _, flag = event
        if (
            flag
            and previous
            and previous[0] == key
            and previous[3]
            and second - previous[1] <= 120
        ):
            runs[-1].append(event)
        elif flag:
            runs.append([event])
        previous = event
    return [
        (run[0][0], run[0][2], at(run[0][1]), at(run[-1][1]), len(run)) for run in runs
    ]


def at(offset_seconds):
    return datetime.fromtimestamp(1762128000 + offset_seconds, UTC)


def make_events_df(spark, events):
    rows = [(key, at(second), i, flag) for key, second, i, flag in reversed(events)]
    return make_df(spark, rows, "k string, t timestamp, i bigint, flag boolean")


def test_event_runs_are_merged_across_time_buckets(spark):
    events = random_events()
    latest_df = make_events_df(spark, events).withColumn("revision", F.lit(2))
    stale_df = latest_df.filter("i % 7 = 0").withColumns(
        {"flag": ~F.col("flag"), "revision": F.lit(1)}
    )
    runs_df = find_event_runs(
        latest_df.union(stale_df), "k", ("t", "i", "revision"), F.col("flag"), 120
    )
    assert_same_rows(runs_df.collect(), brute_force_runs(events))


def test_merged_intervals_are_independent_of_batching(spark):
    events = random_events()
    df = make_events_df(spark, events)
    batches = [to_intervals(df.filter(f"i % 3 = {n}"), "k", "t", 120) for n in range(3)]
    expected_runs = brute_force_runs([(*event[:3], True) for event in events])
    merged_df = merge_intervals(columns.union_all(batches), ["k"], 120)
    assert_same_rows(
        merged_df.collect(), [(key, *rest) for key, _, *rest in expected_runs]
    )


def test_clustering_recovers_well_separated_groups_in_order(spark):
    rng = random.Random(4)
    rows = [
        (g, g * 1000 + rng.gauss(0, 5), g % 2 + rng.gauss(0, 0.01), 1.0)
        for g in (1, 2, 3) * 30
    ]
    df = make_df(
        spark,
        [*rows, (0, None, 1.0, 1.0)],
        "group int, a double, b double, constant double",
    )
    clusters_df = with_clusters(df, ["a", "b", "constant"], k=3).select(
        "group", "cluster"
    )
    assert set(collect_sorted(clusters_df)) == {(1, 1), (2, 2), (3, 3)}


def test_fewer_than_k_distinct_points_get_one_cluster_each(spark):
    df = make_df(spark, [(9.0,), (9.0,), (-1.0,)], "a double")
    assert collect_sorted(with_clusters(df, ["a"], k=5)) == [
        (-1.0, 1),
        (9.0, 2),
        (9.0, 2),
    ]
    assert collect_sorted(with_clusters(df.limit(0), ["a"], k=5)) == []
