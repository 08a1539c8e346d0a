"""Mix sources to target weights using weighted fair queueing.

Each source queues its documents in a seeded random order, once per allowed pass. A document's
virtual finish time is its source's cumulative word count divided by that source's target. All
queues are merged by a range sort on finish time and truncated at the total budget, so the target
proportions hold in any contiguous slice of the mix as well as overall.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderflow.llm.frames import (
    document_key,
    deduplicate_by_key,
    to_valid_utf8,
    unique_column_name,
)
from orderflow.sources.scratch import materialize, materialize_with_metric

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``, exposing the per-document allocation and the mixed corpus."""

    _rows: DataFrame
    _key: Column
    _documents: DataFrame
    _schedule: DataFrame
    _id_column: str
    _text_column: str

    def allocation(self) -> DataFrame:
        """Return the word allocation for each document.

        The columns are the id, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        sampled_words = self._schedule.groupBy("key").agg(F.sum("size").alias("taken"))
        return self._documents.join(sampled_words, "key", "left").select(
            col("id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "queue.source",
        )

    def corpus(self) -> DataFrame:
        """Return the sampled rows in mix order, one per occurrence, with all input columns.

        ``mix_pass`` numbers a document's occurrences from 1, and ``mix_offset`` is the number of
        words preceding the row. Existing columns with those names are replaced.
        """
        key_column = unique_column_name(self._rows, "_key")
        keyed_df = self._rows.drop("mix_pass", "mix_offset").withColumn(
            key_column, self._key
        )
        schedule_df = self._schedule.select("key", "pass", "offset").toDF(
            key_column, "mix_pass", "mix_offset"
        )
        sampled_df = deduplicate_by_key(keyed_df, key_column, self._text_column).join(
            schedule_df, key_column
        )
        return sampled_df.drop(key_column).orderBy("mix_offset")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_passes: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixResult:
    """Sample ``budget_share`` times the word count of ``docs``, split among sources by ``weights``.

    ``weights`` has ``source`` and ``weight`` columns. Each target is capped at ``max_passes`` times
    the source's word count, and the excess is redistributed to the others by weight. Documents are
    never split, so targets are met approximately. The result depends only on the rows and the seed.

    Null is treated as a regular source. Sources without a positive weight are not sampled. Null and
    empty texts have size 0 and are never sampled; long texts count in full. Rows are deduplicated
    by id (including null), text and source. Finish time ties are broken by id. Other columns may
    have any name, and empty input yields an empty mix.
    """
    source = col(source_column).cast("string")
    # Wrap the source in a struct to get a null-safe join key.
    queue = struct(source.alias("source")).alias("queue")
    key = document_key(id_column, text_column).withField("source", source).alias("key")
    word_count = (
        regexp_count(to_valid_utf8(text_column), lit(_WORD)).cast("long").alias("size")
    )
    doc_sizes, doc_count = materialize_with_metric(
        docs.select(key, col(id_column).alias("id"), queue, word_count).distinct(),
        count("*"),
    )
    targets, budget = _compute_source_targets(
        doc_sizes, weights, budget_share, max_passes
    )
    documents = doc_sizes.join(targets, "queue")
    schedule_df = _schedule(
        documents, budget, max_passes, seed, range_rows=math.isqrt(doc_count) + 1
    )
    return MixResult(
        docs, key, documents, materialize(schedule_df), id_column, text_column
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_passes: int
) -> tuple[DataFrame, float]:
    """Return per-source ``source_size``, ``source_rows`` and ``target``, and the total target."""
    source_weights = (
        weights.filter(col("weight") > 0)
        .groupBy(struct(col("source").cast("string").alias("source")).alias("queue"))
        .agg(F.max("weight").cast("double").alias("weight"))
    )
    sources, total_words = materialize_with_metric(
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"), count("*").alias("source_rows"))
        .join(source_weights, "queue", "left")
        .fillna({"weight": 0.0}),
        F.sum("source_size"),
    )
    weight = col("weight")
    cap = col("source_size") * float(max_passes)

    # Water-filling: raise the words per unit of weight until no capped source has excess to share.
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources.select(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        remaining_budget = budget_share * (total_words or 0) - (capped_words or 0.0)
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = remaining_budget / uncapped_weight
    targets = sources.withColumn("target", least(weight * words_per_weight, cap))
    return targets, (capped_words or 0.0) + words_per_weight * (uncapped_weight or 0.0)


def _schedule(
    documents: DataFrame, budget: float, max_passes: int, seed: int, range_rows: int
) -> DataFrame:
    """Return ``key``, ``pass``, ``size`` and ``offset`` for each document occurrence in the mix."""
    queued_df = (
        documents.filter((col("size") > 0) & (col("target") > 0))
        .withColumn("pass", explode(sequence(lit(1), lit(max_passes))))
        .withColumn("draw", xxhash64(lit(seed), "pass", "key") / 2.0**64 + 0.5)
    )
    draw_bucket = floor(col("draw") * ceil(col("source_rows") / range_rows))
    queued_df = _with_offset(queued_df, ["queue", "pass"], draw_bucket, ["draw", "key"])
    cumulative_words = (
        (col("pass") - 1) * col("source_size") + col("offset") + col("size")
    )
    finish_times = queued_df.select(
        "key", "pass", "size", (cumulative_words / col("target")).alias("finish")
    )

    finish_bucket = floor(col("finish") * range_rows)
    merged_df = _with_offset(
        materialize(finish_times), [], finish_bucket, ["finish", "key"]
    )
    within_budget = col("offset") + col("size") / 2 <= budget
    return merged_df.filter(within_budget).select("key", "pass", "size", "offset")


def _with_offset(
    df: DataFrame,
    group_columns: Sequence[str],
    range_bucket: Column,
    order_columns: Sequence[str],
) -> DataFrame:
    """Add ``offset``, the total ``size`` of the group's preceding rows by ``order_columns``.

    ``range_bucket`` splits the sort order into ranges. Rows are sorted within each range, and only
    the range totals go to a single task, so even the largest source is spread across the cluster.
    """

    def sum_preceding_sizes(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("size").over(running_window) - col("size")

    range_keys = [*group_columns, "range"]
    df = df.withColumn("range", range_bucket)
    range_totals = df.groupBy(*range_keys).agg(F.sum("size").alias("size"))
    range_start = sum_preceding_sizes(
        Window.partitionBy(*group_columns).orderBy("range")
    ).alias("start")
    offset_in_range = sum_preceding_sizes(
        Window.partitionBy(*range_keys).orderBy(*order_columns)
    )
    joined_df = df.join(range_totals.select(*range_keys, range_start), range_keys)
    return joined_df.withColumn("offset", col("start") + offset_in_range).drop(
        "range", "start"
    )
