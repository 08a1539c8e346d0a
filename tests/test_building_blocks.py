"""Test the general-purpose operators against brute-force implementations."""

import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, least, lit

from orderflow.operators.graphs import connected_components, shortest_paths
from orderflow.operators.key_filter import FILTER_WORDS, build_key_filter
from orderflow.operators.ranges import aggregate_ranges
from orderflow.operators.ranking import rank_top_k_distinct
from tests.support import make_df, values


def make_edge_case_graph():
    """Build a graph with a long chain, a hub, a cycle, a self-loop, duplicate and random edges."""
    rng = random.Random(3)
    chain = [(n, n + 1) for n in range(37)]
    hub = [(100, n) for n in range(101, 140)]
    cycle = [(200, 201), (201, 202), (202, 200), (202, 200), (203, 203)]
    return (
        chain
        + hub
        + cycle
        + [tuple(rng.choices(range(300, 350), k=2)) for _ in range(45)]
    )


def compute_distances_from(start, edges):
    distances, frontier = {start: 0}, [start]
    for node in frontier:
        for source, target in edges:
            if source == node and target not in distances:
                distances[target] = distances[node] + 1
                frontier.append(target)
    return distances


def test_connected_components(strained_spark):
    edges = make_edge_case_graph()
    undirected_edges = edges + [(b, a) for a, b in edges]
    expected = {
        frozenset(compute_distances_from(a, undirected_edges))
        for a, b in edges
        if a != b
    }

    edges_df = make_df(
        strained_spark, [{"a": a, "b": b} for a, b in edges], "a int, b int"
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_shortest_paths(strained_spark):
    edges = make_edge_case_graph()
    expected = {
        (source, target, hops)
        for source, _ in edges
        for target, hops in compute_distances_from(source, edges).items()
        if hops
    }
    rows = [{"source": source, "target": target} for source, target in edges]
    paths_df = shortest_paths(make_df(strained_spark, rows, "source int, target int"))
    assert values(paths_df) == sorted(expected)


def test_aggregate_ranges(spark):
    rng = random.Random(5)
    spans = [(rng.randrange(-70, 70), rng.randrange(-70, 70)) for _ in range(200)]
    ranges = [
        {
            "key": rng.choice("ab"),
            "start": start,
            "stop": stop,
            "total": index,
            "top": index,
        }
        for index, (start, stop) in enumerate([*spans, (5, 5), (-9_000, 17_000)])
    ]
    totals_by_position = defaultdict(list)
    for row in ranges:
        for position in range(row["start"], row["stop"]):
            totals_by_position[row["key"], position].append(row["total"])

    ranges_df = make_df(
        spark, ranges, "key string, start bigint, stop bigint, total int, top int"
    )
    aggregated_df = aggregate_ranges(ranges_df, ["key"], total=F.sum, top=F.max)
    assert values(aggregated_df) == sorted(
        (*group_key, sum(totals), max(totals))
        for group_key, totals in totals_by_position.items()
    )


@pytest.mark.parametrize(
    ("batch_size", "stray_rate"), [(1e6, 1 / 8_500), (2e7, 1 / 17), (1e10, 1)]
)
def test_key_filter_has_no_false_negatives_and_expected_false_positive_rate(
    spark, batch_size, stray_rate
):
    """Scale the filter down so 10,000 keys give the same fill ratio as ``batch_size`` keys."""
    df = spark.range(-10_000, 1_000_000).withColumn("key", col("id").cast("string"))
    is_batch_key = col("id") < 0
    num_words = round(FILTER_WORDS * 10_000 / batch_size)
    filtered_df = df.transform(
        build_key_filter(df.filter(is_batch_key), "key", words=num_words)
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(is_batch_key), count_if(~is_batch_key)
    ).first()
    assert true_positives == 10_000
    assert false_positives / 1_000_000 == pytest.approx(stray_rate, rel=0.2)


def test_key_filter_drops_rows_ending_at_or_before_earliest_batch_time_per_key(spark):
    def make_timestamped_df(*pairs):
        rows = [
            {"key": key, "time": day and datetime(2025, 3, day)} for key, day in pairs
        ]
        return make_df(spark, rows, "key string, time timestamp_ntz")

    time_col = col("time")
    batch_df = make_timestamped_df(("a", 5), ("a", 9), ("b", 1))
    key_filter = build_key_filter(
        batch_df, "key", batch_time=time_col, row_end=time_col
    )
    filtered_df = key_filter(
        make_timestamped_df(
            ("a", 4), ("a", 5), ("a", 6), ("a", None), ("b", 4), ("c", None)
        )
    )
    assert values(filtered_df, "key", F.day("time")) == [
        ("a", 6),
        ("a", None),
        ("b", 4),
    ]


def test_top_k_ranking_deduplicates_across_partitions(spark):
    df = spark.range(900, numPartitions=7).select(least(col("id"), lit(600)).alias("n"))
    assert values(rank_top_k_distinct(df, 3, "place", desc("n"))) == [
        (1, 600),
        (2, 599),
        (3, 598),
    ]
