"""Edge cases for all operators and stages: nulls, duplicates, long text, column conflicts, no rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, create_map, lit

import corpus_pipeline
from orderflow.llm import queries
from orderflow.llm.decontamination import find_benchmark_items
from orderflow.llm.html_extraction import extract_main_text
from orderflow.llm.licenses import scan_licenses
from orderflow.llm.quality_classifier import (
    TrainingConfig,
    score_quality,
    train_quality,
)
from orderflow.llm.simhash import near_duplicate_groups
from orderflow.llm.substring_dedup import remove_repeated_spans
from orderflow.llm.toxicity import score_toxicity, train_toxicity
from orderflow.llm.url_filters import apply_url_rules
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose, table

ROWS = [
    (-1, prose("repeated", 5), "a"),
    (-1, prose("repeated", 5), "a"),
    (-1, prose("same id", 5), "a"),
    (-2, prose("long", 15_000), None),
    (-3, "", "b"),
    (-4, None, "b"),
    (None, "\x00 \U0001f375", "b"),
    (None, None, None),
]
#: The operators' output and intermediate column names, plus some names that need quoting.
CONFLICTING_COLUMNS = (
    "_cuts _fields _key a.b b`c benchmark_matches component fingerprint Host id key label licenses"
    " mix_pass offset pass path quality removed row rule size tie toxicity verdict"
).split()


def make_labels(docs):
    return docs.select("doc_id", (col("doc_id") == -1).cast("int").alias("label"))


OPERATORS = {
    "text": lambda docs: extract_main_text(docs, "text"),
    "licenses": scan_licenses,
    "removed removed_words": remove_repeated_spans,
    "toxicity toxic_passages": lambda docs: score_toxicity(
        docs, train_toxicity(docs, make_labels(docs))
    ),
    "quality": lambda docs: score_quality(
        docs,
        train_quality(docs, make_labels(docs), TrainingConfig(epochs=1, min_steps=1)),
    ),
    "benchmark_matches": lambda docs: find_benchmark_items(
        docs, table(docs.sparkSession, [(None, ROWS[0][1])], "item_id int, text string")
    ),
    "host path rule verdict": lambda docs: apply_url_rules(
        docs,
        table(
            docs.sparkSession,
            queries.URL_RULES,
            "host string, path string, verdict string",
        ),
        url_column="text",
    ),
}


@pytest.fixture(params=[ROWS, []], ids=["odd", "empty"])
def docs(request, strained_spark):
    df = table(
        strained_spark,
        request.param,
        f"{DOCUMENTS_SCHEMA}, lang string, n_chars bigint",
    )
    return df.withColumns(
        {name: create_map(lit("own"), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def count_row_hashes(df):
    return Counter(hash(repr(sorted(row.asDict().items()))) for row in df.collect())


@pytest.mark.parametrize("added", OPERATORS)
def test_operator_preserves_rows_and_overwrites_only_output_columns(docs, added):
    result = OPERATORS[added](docs)
    assert not any("map" in dict(result.dtypes)[name] for name in added.split())
    assert len(result.collect()) == docs.count()
    assert count_row_hashes(result.drop(*added.split())) == count_row_hashes(
        docs.drop(*added.split())
    )


def test_reports_have_one_row_per_document(docs):
    assert len(near_duplicate_groups(docs).collect()) == docs.count()
    distinct_count = docs.select("doc_id", "text", "source").distinct().count()
    assert len(queries.training_mix(docs).allocation().collect()) == distinct_count


@pytest.mark.parametrize(("number", "dropped"), [(0, 0), (1, 3), (2, 0), (3, 0)])
def test_filter_stage_leaves_clean_rows_unchanged(docs, data_root, number, dropped):
    stage = corpus_pipeline.STAGES[number][1]
    filtered_df = stage(docs.sparkSession, docs, str(data_root / "sf0.001"))
    assert filtered_df.dtypes == docs.dtypes
    assert (row_counts := count_row_hashes(filtered_df)) <= count_row_hashes(docs)
    assert row_counts.total() == max(docs.count() - dropped, 0)


def test_mix_stage_selects_only_non_empty_documents(docs):
    mixed_df = corpus_pipeline.mix(docs.sparkSession, docs, "unused")
    row_counts = count_row_hashes(mixed_df.drop("mix_pass", "mix_offset"))
    assert (
        row_counts.keys()
        == count_row_hashes(docs.filter("text != ''").drop("mix_pass")).keys()
    )
    assert max(row_counts.values(), default=2) == 2
