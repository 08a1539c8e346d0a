"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. Every stage preserves all columns of ``docs``, regardless of name, and
returns empty output for empty input. Texts are read without truncation. See the operators in
``orderflow.llm`` for tie-breaking and null id handling.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from orderflow.llm import queries
from orderflow.llm.decontamination import (
    MATCHES_COLUMN,
    find_benchmark_items,
    with_overlapping_chunks,
)
from orderflow.llm.simhash import drop_near_duplicates
from orderflow.llm.substring_dedup import remove_repeated_spans
from orderflow.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic. Null texts, empty texts and duplicate rows are kept."""

    def filter_non_toxic(df: DataFrame) -> DataFrame:
        scored_df = queries.with_toxicity(spark, df, sf_dir)
        return scored_df.filter(col("toxicity") < queries.TOXICITY_THRESHOLD)

    return _apply_preserving_columns(docs, filter_non_toxic)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group.

    Null and empty texts form a group, as do duplicate rows.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and recompute ``n_chars`` for the modified documents.

    A document is dropped only if all of its text was removed. Null texts, empty texts and
    duplicate rows are kept.
    """

    def deduplicate_spans(df: DataFrame) -> DataFrame:
        is_unchanged = col("removed_words") == 0
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        deduped_df = remove_repeated_spans(df).filter(
            is_unchanged | (col("text") != "")
        )
        return (
            deduped_df.withColumn("n_chars", n_chars)
            if "n_chars" in df.columns
            else deduped_df
        )

    return _apply_preserving_columns(docs, deduplicate_spans)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item. Null and empty texts and repeated rows stay.

    Pieces of items count too, since the stage before leaves only fragments of a repeated leak.
    """
    benchmark_df = with_overlapping_chunks(
        queries.read_table(spark, sf_dir, "benchmark")
    )
    return _apply_preserving_columns(
        docs,
        lambda df: find_benchmark_items(df, benchmark_df).filter(
            size(MATCHES_COLUMN) == 0
        ),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ordered training mix, with one row per occurrence of a document.

    Adds ``mix_pass`` and ``mix_offset``. Null and empty texts are excluded, and duplicate rows
    count as one document.
    """
    return queries.training_mix(docs).corpus()


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with pass-through columns aliased so that it cannot overwrite them."""
    aliases = [
        name if name in ("doc_id", "text", "n_chars") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
