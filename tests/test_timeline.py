"""Tests that skew-aware windows match a Python reference and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from orderflow.operators import timeline
from orderflow.operators.timeline import Timeline
from tests.support import make_df, values

SCHEMA = "key string, place int, value int, colour string"
BUCKETING_STRATEGIES = {
    "by_expression": lambda: floor(col("place") / 25),
    "by_range": lambda: None,
}


def make_random_rows():
    rng = random.Random(7)
    keys = ["hot"] * 35 + ["warm"] * 27 + [f"k{n}" for n in range(38)]
    return [
        {
            "key": rng.choice(keys),
            "place": position,
            "value": rng.randrange(-50, 50),
            "colour": rng.choice(["red", "red", "blue"]),
        }
        for position in rng.sample(range(-500, 500), 300)
    ]


def compute_expected_rows(rows, *partition_cols):
    results = []
    for row in rows:
        partition = sorted(
            (r["place"], r["value"])
            for r in rows
            if all(r[c] == row[c] for c in partition_cols)
        )
        before = [value for position, value in partition if position < row["place"]]
        after = [value for position, value in partition if position > row["place"]]
        results.append(
            {
                "place": row["place"],
                "previous": before[-1] if before else None,
                "following": after[0] if after else None,
                "sum_before": sum(before),
                "count_before": len(before),
                "max_before": max(before, default=None),
                "min_after": min(
                    (value for value in after if value > 40), default=None
                ),
                "total": sum(value for _, value in partition),
            }
        )
    return sorted(results, key=lambda result: result["place"])


@pytest.mark.parametrize("slicing", BUCKETING_STRATEGIES)
@pytest.mark.parametrize("within", [(), ("colour",)])
def test_window_measures_match_python_reference(strained_spark, slicing, within):
    rows = make_random_rows()
    split = Timeline.split(
        make_df(strained_spark, rows, SCHEMA),
        ["key"],
        ["place"],
        slice_by=BUCKETING_STRATEGIES[slicing](),
    )
    measures = {
        "previous": timeline.lag_value("value"),
        "following": timeline.lead_value("value"),
        "sum_before": timeline.sum_before("value"),
        "count_before": timeline.count_before(),
        "max_before": timeline.max_before("value"),
        "min_after": timeline.min_after(when(col("value") > 40, col("value"))),
        "total": timeline.aggregate_over_key(F.sum, "value"),
    }
    result_df = split.scan(*within, **measures).rows.select("place", *measures)

    assert values(split.hot.select("key").distinct()) == [("hot",), ("warm",)]
    assert result_df.toArrow().sort_by("place").to_pylist() == compute_expected_rows(
        rows, "key", *within
    )


@pytest.mark.parametrize("row_count", [11, 300])
def test_global_window_is_bucketed_only_for_large_inputs(strained_spark, row_count):
    rows = make_random_rows()[:row_count]
    global_timeline = Timeline.single(make_df(strained_spark, rows, SCHEMA), ["place"])
    result_df = global_timeline.scan(sum_before=timeline.sum_before("value")).rows
    expected = [
        (row["place"], row["sum_before"]) for row in compute_expected_rows(rows)
    ]
    assert (global_timeline.hot is not None) == (row_count == 300)
    assert values(result_df, "place", "sum_before") == expected


def test_keep_first_deduplicates_by_tiebreaker(strained_spark):
    rows = [row | {"place": row["place"] % 3} for row in make_random_rows()]
    split = Timeline.split(
        make_df(strained_spark, rows * 2, SCHEMA), ["key"], ["place"]
    )
    min_values = {}
    for row in sorted(rows, key=lambda row: row["value"]):
        min_values.setdefault((row["key"], row["place"]), row["value"])
    deduplicated = values(split.keep_first("value").rows, "key", "place", "value")
    assert deduplicated == sorted(
        (*dedup_key, value) for dedup_key, value in min_values.items()
    )


@pytest.mark.parametrize("slicing", BUCKETING_STRATEGIES)
def test_hot_key_is_distributed_across_tasks(spark, slicing):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    position = col("id")
    df = session.range(300_000).select(
        when(position % 3 == 0, -1).otherwise(position).alias("key"),
        position.alias("place"),
    )
    split = Timeline.split(
        df, ["key"], ["place"], slice_by=BUCKETING_STRATEGIES[slicing]()
    )
    indexed_df = split.scan(earlier=timeline.count_before()).rows

    task_stats = (
        indexed_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("earlier"))
        .collect()
    )
    assert max(max_index for _, _, max_index in task_stats) == 99_999
    assert max(row_count for _, row_count, _ in task_stats) < 30_000


def test_key_is_hot_only_if_it_exceeds_average_rows_per_task(strained_spark):
    def get_hot_keys(other_row_count):
        key = greatest(col("id"), lit(0)).alias("key")
        return timeline.find_hot_keys(
            strained_spark.range(-100, other_row_count).select(key), ["key"]
        )

    assert len(get_hot_keys(other_row_count=200)) == 1
    assert get_hot_keys(other_row_count=5_000) == []


@pytest.mark.parametrize("key", ["id DIV 2", "id DIV 100000"], ids=["ordinary", "hot"])
@pytest.mark.parametrize("drops_copies", [False, True])
def test_task_count_scales_with_rows_regardless_of_shuffle_partitions(
    spark, key, drops_copies
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.orderflow.hotKeyRows", "500")
    session.conf.set("spark.orderflow.taskRows", "1000")

    for row_count in (8_000, 32_000):
        df = session.range(row_count).selectExpr(f"{key} AS key", "id")
        split = Timeline.split(df, ["key"], ["id"], slice_by=floor(col("id") / 20))
        if drops_copies:
            split = split.keep_first("id")
        result_df = split.scan(next_id=timeline.lead_value("id")).rows
        task_stats = result_df.groupBy(spark_partition_id()).agg(
            count("*"), count("next_id")
        )
        _, partition_sizes, next_id_counts = zip(*task_stats.collect())
        assert sum(partition_sizes) == row_count
        assert sum(next_id_counts) == row_count - df.select("key").distinct().count()
        assert max(partition_sizes) < 2_000
