"""Substring deduplication using sliding windows of sentences.

Each span of a few consecutive sentences is hashed, and spans are grouped by hash across the corpus.
The first occurrence of a span is kept. Sentences covered by a later occurrence are removed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from orderflow.llm.frames import (
    document_key,
    to_valid_utf8,
    unique_column_name,
    with_struct_fields,
)
from orderflow.llm.words import Words, chunk_slices, build_range_hasher

_SENTENCE_ENDS = list(b".!?")
_CLOSING_MARKS = list(b"\"')]")
#: Bytes of text per chunk in which duplicate spans are detected locally, before the shuffle.
_LOCAL_BYTES = 8 << 20


@dataclass(frozen=True)
class SpanRule:
    """Configuration for splitting a text into spans.

    A sentence ends at a line break or with a word that ends in ``.``, ``!`` or ``?``. Spans are
    compared by their words, ignoring the whitespace between them.
    """

    #: Sentences per span. A span starts at every sentence.
    sentences: int = 3
    #: Spans grow by whole sentences to this many words, so stock phrases are not duplicates.
    min_words: int = 20
    #: Length of the extra spans that catch passages pasted mid-sentence or rewrapped. They are
    #: added next to each full stop and text boundary, and next to line breaks where regular spans
    #: are longer. Each sentence of at least this length is also a span. In stretches this long
    #: without a full stop, the extra spans start at content-defined anchors. This detects every
    #: verbatim duplicate of twice as many words. Set to None to disable.
    edge_words: int | None = 25
    #: In a partially covered sentence, a covered fragment needs this many words to be removed.
    min_fragment_words: int = 8


def remove_repeated_spans(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate passages from ``docs`` and add ``removed_words`` and ``removed``.

    ``removed`` lists the removed code point ranges of the original text. The first occurrence is
    the earliest in the document with the lowest id; null ids sort last, and ties are broken by a
    hash of the text. Rows with the same id and text count as one document and get the same result.
    Texts without duplicates, including null and empty ones, are returned unchanged, and long texts
    are not truncated. Existing columns with the two added names are replaced; all others are kept.
    """
    key_column = unique_column_name(docs, "_key")
    spans_column = unique_column_name(docs, "_cuts")
    keyed_docs = docs.withColumn(key_column, document_key(id_column, text_column))
    duplicates = (
        _find_duplicate_spans(
            keyed_docs.select(
                f"{key_column}.*", to_valid_utf8(text_column).alias("text")
            ),
            rule,
        )
        .groupBy(struct("id", "digest").alias(key_column))
        .agg(collect_set("words").alias(spans_column))
    )
    ranges_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    return_type = pa.struct(
        {"text": pa.string(), "removed_words": pa.int64(), "removed": ranges_type}
    )

    @arrow_udf(from_arrow_type(return_type))
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = (
            _remove_duplicate_spans(texts[chunk], spans[chunk], rule)
            for chunk in chunk_slices(texts)
        )
        return pa.concat_arrays([pa.array(list(rows), return_type) for rows in results])

    # Only send texts that contain duplicate spans to Python.
    affected_text = when(
        col(spans_column).isNotNull(), to_valid_utf8(text_column)
    ).otherwise("")
    joined = keyed_docs.join(duplicates, key_column, "left").withColumn(
        spans_column, remove_spans(affected_text, spans_column)
    )
    result = struct(
        coalesce(col(spans_column)["text"], col(text_column)).alias(text_column),
        col(spans_column)["removed_words"].alias("removed_words"),
        col(spans_column)["removed"].alias("removed"),
    )
    return with_struct_fields(joined, result).drop(key_column, spans_column)


def _find_duplicate_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return ``id``, ``digest`` and packed ``words`` range for each occurrence after the first.

    Duplicates within a chunk of documents are flagged locally and are not shuffled by their span
    hash, so a passage found in a third of the corpus does not create a skewed partition.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"], _LOCAL_BYTES):
                yield _extract_span_occurrences(batch[chunk], rule)

    spans = texts.mapInArrow(
        extract_occurrences, "id long, digest long, words long, hash long"
    )
    # The lowest bit of the hash flags duplicates that were detected locally.
    is_local_duplicate = col("hash").bitwiseAND(1) == 1
    rank = F.rank().over(Window.partitionBy("hash").orderBy("id", "digest", "words"))
    return spans.withColumn("place", rank).where(
        is_local_duplicate | (col("place") > 1)
    )


def _extract_span_occurrences(batch: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    """Extract the spans of each distinct document in a batch and flag local duplicates."""
    keys = np.stack([batch["id"].to_numpy(), batch["digest"].to_numpy()], axis=1)
    keys, unique_indices = np.unique(keys, axis=0, return_index=True)
    texts = batch["text"].take(unique_indices)
    occurrences = []
    for chunk in chunk_slices(texts):
        words = Words.between_spaces(texts[chunk])
        hash_ranges = build_range_hasher(words.hashes())
        starts, ends = _find_spans(words, hash_ranges, rule)
        hashes = hash_ranges(starts, ends).view(np.int64) & ~1
        occurrences.append(
            (chunk.start + words.owners()[starts], _packed(words, starts, ends), hashes)
        )
    text_indices, ranges, hashes = map(np.concatenate, zip(*occurrences))
    ids, digests = keys[text_indices].T
    shuffle_keys = (ids * 2 ^ digests) | 1
    first_indices = np.unique(hashes, return_index=True)[1]
    shuffle_keys[first_indices] = hashes[first_indices]
    return pa.record_batch(
        {"id": ids, "digest": digests, "words": ranges, "hash": shuffle_keys}
    )


def _packed(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Pack each word range into one integer: the offset in its text, then a 32-bit length."""
    return (starts - words.bounds[words.owners()[starts]]) << 32 | (ends - starts)


def _follows_full_stop(words: Words) -> np.ndarray:
    """Return a mask of words after sentence-ending punctuation, plus an entry for the end."""
    last_bytes = words.data[words.ends - 1]
    last_bytes = np.where(
        np.isin(last_bytes, _CLOSING_MARKS), words.data[words.ends - 2], last_bytes
    )
    return np.concatenate([[False], np.isin(last_bytes, _SENTENCE_ENDS)])


def _starts_sentence(words: Words) -> np.ndarray:
    """Return a mask of words that start a sentence, with a trailing True as an end sentinel."""
    is_start = _follows_full_stop(words)
    is_start[0] = True
    is_start[np.searchsorted(words.starts, np.flatnonzero(words.data == 0x0A))] = True
    return is_start


def _select_anchors(words: Words, hash_ranges: Callable, size: int) -> np.ndarray:
    """Select start positions for spans of ``size`` words in stretches without a full stop.

    Winnowing (Schleimer et al., 2003) picks the minimum span hash in each window of ``size``
    positions, so all copies of a passage get the same anchors regardless of the surrounding text.
    """
    in_bounds = np.arange(len(words.starts)) + size <= words.bounds[words.owners() + 1]
    is_candidate = in_bounds & ~_follows_full_stop(words)[:-1]
    run_ids = np.cumsum(~is_candidate)[is_candidate]
    positions = np.flatnonzero(is_candidate)[np.bincount(run_ids)[run_ids] >= size]
    if not len(positions):
        return positions
    windows = sliding_window_view(positions, size)
    window_starts = np.flatnonzero(windows[:, -1] - windows[:, 0] < size)
    min_offsets = sliding_window_view(
        hash_ranges(positions, positions + size), size
    ).argmin(axis=1)
    return np.unique(positions[window_starts + min_offsets[window_starts]])


def _find_spans(
    words: Words, hash_ranges: Callable, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word indices of each span, in text order."""
    boundaries = np.flatnonzero(_starts_sentence(words))
    starts, ends = boundaries[:-1], boundaries[1:]
    text_indices = words.owners()[starts]
    text_starts = words.bounds[text_indices]
    text_ends = words.bounds[text_indices + 1]

    end_indices = np.maximum(
        np.arange(len(starts)) + rule.sentences,
        np.searchsorted(boundaries, starts + rule.min_words),
    )
    span_ends = np.append(boundaries, boundaries[-1] + 1).take(end_indices, mode="clip")
    in_bounds = span_ends <= text_ends
    candidates = [(starts, span_ends, in_bounds)]
    if edge_words := rule.edge_words:
        is_short = in_bounds & (span_ends - starts <= edge_words)
        # Another copy may be wrapped differently, so a short span replaces the edge span only
        # at a line break. Full stops and text boundaries are the same in every copy.
        is_stable_boundary = _follows_full_stop(words)
        is_stable_boundary[words.bounds] = True
        needs_start_span = is_stable_boundary[starts] | ~is_short
        needs_end_span = is_stable_boundary[ends] | ~np.isin(ends, span_ends[is_short])
        anchors = _select_anchors(words, hash_ranges, edge_words)
        candidates += [
            (anchors, anchors + edge_words, slice(None)),
            (
                starts,
                starts + edge_words,
                (starts + edge_words <= text_ends) & needs_start_span,
            ),
            (
                ends - edge_words,
                ends,
                (ends - edge_words >= text_starts) & needs_end_span,
            ),
            (starts, ends, ends - starts > edge_words),
        ]
    spans = np.sort(
        np.concatenate([(start << 32 | end)[mask] for start, end, mask in candidates])
    )
    return np.divmod(spans[np.diff(spans, prepend=-1) > 0], 1 << 32)


def _remove_duplicate_spans(
    texts: pa.Array, spans: pa.ListArray, rule: SpanRule
) -> Iterator[tuple]:
    """Yield each cleaned text (None keeps the original), removed word count and removed ranges."""
    words = Words.between_spaces(texts)
    starts_sentence = _starts_sentence(words)
    for text, packed_spans, (start, end) in zip(texts, spans, words.by_text()):
        if start == end:
            yield None, 0, []
            continue
        is_removed = _removal_mask(
            packed_spans.values.to_numpy(), starts_sentence[start:end], rule
        )
        boundaries = start + np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        )
        removed_ranges = words.character_spans(boundaries[::2], boundaries[1::2])
        yield _remove_ranges(text.as_py(), removed_ranges), int(
            is_removed.sum()
        ), removed_ranges


def _removal_mask(
    packed_spans: np.ndarray, starts_sentence: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Mark the words to remove from a text: fully covered sentences and long covered fragments."""
    starts, lengths = np.divmod(packed_spans, 1 << 32)
    size = len(starts_sentence) + 1
    coverage_deltas = np.bincount(starts, minlength=size) - np.bincount(
        starts + lengths, minlength=size
    )
    is_covered = np.cumsum(coverage_deltas)[:-1] > 0
    sentence_ids = np.cumsum(starts_sentence)
    fragment_ids = np.cumsum(starts_sentence | np.diff(is_covered, prepend=False))
    min_lengths = np.minimum(
        np.bincount(sentence_ids)[sentence_ids], rule.min_fragment_words
    )
    return is_covered & (np.bincount(fragment_ids)[fragment_ids] >= min_lengths)


def _remove_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """Remove ``ranges`` from ``text``, keeping the adjacent whitespace with more line breaks."""
    boundaries = [0, *(offset for span in ranges for offset in span), len(text)]
    parts, previous_trailing = [], ""
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        fragment = text[start:end]
        if content := fragment.strip(" \t\n\v\f\r"):
            leading, _, trailing = fragment.partition(content)
            if parts:
                leading = max(
                    previous_trailing,
                    leading,
                    key=lambda whitespace: whitespace.count("\n"),
                )
            parts += [
                leading if parts or not start else "",
                content,
                trailing * (end == len(text)),
            ]
            previous_trailing = trailing
    return "".join(parts)
