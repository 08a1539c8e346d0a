"""Tests for source mixing: per-source targets, fair queuing and the budget cutoff."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderflow.llm import queries
from orderflow.llm.mixing import mix_sources
from tests.llm.corpus import DOCUMENTS_SCHEMA, table
from tests.support import values

#: Ten words per document: 3,000 words in "a", 100 in "b", 1,000 in "c" and 900 with a null source.
SOURCES = ["a"] * 300 + ["b"] * 10 + ["c"] * 100 + [None] * 90
ROWS = [(doc_id, "word\t" * 10, source) for doc_id, source in enumerate(SOURCES)]


def make_weights(spark, **weights_by_source):
    return table(spark, weights_by_source.items(), "source string, weight double")


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    allocation = queries.training_mix(table(spark, ROWS, DOCUMENTS_SCHEMA)).allocation()
    source_totals_df = allocation.groupBy("source", "source_size", "target").agg(
        F.sum("taken")
    )
    assert values(source_totals_df) == [
        ("a", 3_000, pytest.approx(3_500), 3_500),
        ("b", 100, 200, 200),
        ("c", 1_000, 2_000, 2_000),
        (None, 900, 1_800, 1_800),
    ]
    assert {taken for (taken,) in values(allocation, "taken")} == {10, 20}


def test_target_proportions_hold_throughout_mix(spark):
    mix = mix_sources(
        table(spark, ROWS, DOCUMENTS_SCHEMA), make_weights(spark, a=3, c=1, b=0), 0.4
    )
    rows = mix.corpus().collect()
    assert [row.mix_offset for row in rows] == list(range(0, 2_000, 10))
    for start in range(0, 200, 20):
        assert Counter(row.source for row in rows[start : start + 20]) == {
            "a": 15,
            "c": 5,
        }
    source_a_ids = [row.doc_id for row in rows if row.source == "a"]
    assert len(set(source_a_ids)) == 150 and source_a_ids != sorted(source_a_ids)


def test_mix_depends_on_seed_but_not_partitioning(spark, strained_spark):
    def get_mix_order(session, rows, seed):
        docs = table(session, rows, DOCUMENTS_SCHEMA)
        mix = mix_sources(docs, make_weights(session, a=1, c=1), 0.2, seed=seed)
        return values(mix.corpus(), "mix_offset", "doc_id")

    assert (
        get_mix_order(strained_spark, ROWS[::-1], 1)
        == get_mix_order(spark, ROWS, 1)
        != get_mix_order(spark, ROWS, 2)
    )


def test_budget_above_all_caps_selects_every_non_empty_document(spark):
    rows = [
        (1, "x y", "a"),
        (1, "x y", "a"),
        (None, "z", "a"),
        (2, None, "a"),
        (3, " ", "b"),
    ]
    mix = mix_sources(
        table(spark, rows, DOCUMENTS_SCHEMA),
        make_weights(spark, a=1, b=1),
        9.0,
        max_passes=2,
    )
    assert values(mix.allocation(), "doc_id", "size", "target", "taken") == [
        (1, 2, 6, 4),
        (2, 0, 6, 0),
        (3, 0, 0, 0),
        (None, 1, 6, 2),
    ]


def test_sample_sources_are_within_one_document_of_target(spark, data_root):
    allocation = queries.source_mix(spark, str(data_root / "sf0.01"))
    agg_exprs = [F.sum("taken"), F.max("size"), F.sum("size")]
    source_stats = values(allocation.groupBy("source", "target").agg(*agg_exprs))
    assert all(
        abs(taken - target) <= max_size
        for _, target, taken, max_size, _ in source_stats
    )
    assert sum(row[1] for row in source_stats) == pytest.approx(
        1.5 * sum(row[4] for row in source_stats)
    )
