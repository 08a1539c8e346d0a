"""Finding benchmark items in documents, word for word or lightly edited.

Items and item-sized windows of a document are embedded by a random walk (Chakraborty, Goldenberg
and Koucký, 2016): at each step the walk writes down the word under it, and a coin that depends on
the step and that word says whether it moves on. Two walks that an edit has parted tend to meet
again, so a small edit distance becomes a small Hamming distance. Sampling a few steps gives an LSH
key. That is repeated until a target recall is reached, and every collision is verified exactly.

Long walks drift too far apart for that, so a long item is keyed by consecutive segments. However
its edits are spread, some segment has no more than its share, and a hit on it locates the item.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    floor,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    when,
)

from orderflow.llm.frames import (
    map_texts,
    broadcast_model,
    to_valid_utf8,
    unique_column_name,
    with_struct_fields,
)
from orderflow.llm.words import CHUNK_BYTES, Words, chunk_slices, ngram_hashes, mix64
from orderflow.sources.scratch import materialize

MATCHES_COLUMN = "benchmark_matches"

#: Items that would need more repetitions or a wider window are split into segments.
_MAX_REPETITIONS = 256
_MAX_WINDOW_WORDS = 128
_RECALL_TRIALS = 300
_WALK_BATCH_SIZE = 1 << 15
#: Maximum size of the pre-join Bloom filter. A saturated filter only increases shuffle volume.
_MAX_FILTER_BITS = 1 << 28
#: Matches any character that ``Words.normalised`` treats as part of a word.
_LETTER = r"[0-9A-Za-z]|[^\x00-\xBF\u2000-\u203F\u3000-\u303F]"


@dataclass(frozen=True)
class MatchConfig:
    """When a passage counts as a benchmark item, and how hard the search tries."""

    #: Maximum word insertions, deletions and substitutions, as a fraction of the item's length.
    max_edit_share: float = 0.2
    #: Probability of finding a passage at the edit limit. Exact copies are always found.
    target_recall: float = 0.98
    sampled_steps: int = 4
    #: Shorter items must match exactly, since fuzzy matching gives false positives in clean text.
    min_item_words: int = 8
    seed: int = 0

    def max_edits(self, item_words: int) -> int:
        """Return the maximum edit distance allowed for an item of ``item_words`` words."""
        return (
            int(self.max_edit_share * item_words)
            if item_words >= self.min_item_words
            else 0
        )


def find_benchmark_items(
    docs_df: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = 8 << 20,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``benchmark_matches`` column listing the benchmark items found in each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching ignores case and punctuation. Each
    match holds the ``item_id``, the minimum word-level edit distance (``edits``), and the ``start``
    and ``end`` code point offsets of the first passage at that distance. A benchmark with up to
    ``block_bytes`` of text is broadcast to avoid a shuffle. A larger one is hashed on the executors
    and joined to the documents on LSH keys, with identical results.

    Items may be of any length, and edit distance is always computed over the whole item. Items
    shorter than ``min_item_words`` must match exactly, and items with no words never match.
    Documents are searched in full. Null or empty texts and an empty benchmark give no matches.
    Duplicate documents are preserved, while items are deduplicated. An existing
    ``benchmark_matches`` column is overwritten.
    """
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    return_type = (
        f"array<struct<item_id {item_id_type}, edits int, start int, end int>>"
    )
    digest_column = unique_column_name(docs_df, "_digest")
    joined_column = unique_column_name(docs_df, "_more")
    items_df = benchmark.select(
        "item_id", to_valid_utf8("text").alias("text")
    ).distinct()
    item_bytes = octet_length("text") + 1
    total_bytes, max_item_bytes = items_df.agg(
        F.sum(item_bytes), F.max(item_bytes)
    ).first()
    if (total_bytes or 0) <= block_bytes:
        index_broadcast = broadcast_model(
            docs_df.sparkSession, _build_indexes(items_df.collect(), matching)
        )
        raw_matches = map_texts(
            lambda texts: _find_matches(texts, *index_broadcast.value),
            return_type,
            text_column,
        )
    else:
        keyed_df = docs_df.withColumn(digest_column, md5(to_valid_utf8(text_column)))
        texts_df = keyed_df.select(digest_column, to_valid_utf8(text_column)).toDF(
            "digest", "text"
        )
        # A word and its separator take at least two bytes.
        plan = _WindowPlan.up_to(max_item_bytes // 2, matching)
        filter_bits = min(64 << total_bytes.bit_length(), _MAX_FILTER_BITS)
        matches_df = _find_matches_by_join(
            texts_df.dropDuplicates(["digest"]), items_df, plan, filter_bits
        )
        docs_df = keyed_df.join(
            matches_df.toDF(digest_column, joined_column), digest_column, "left"
        )
        raw_matches = coalesce(joined_column, array()).cast(return_type)
    matches = array_sort(array_distinct(raw_matches)).alias(MATCHES_COLUMN)
    return with_struct_fields(docs_df, struct(matches)).drop(
        digest_column, joined_column
    )


def with_overlapping_chunks(
    benchmark: DataFrame, chunk_words: int = 15, stride: int = 4
) -> DataFrame:
    """Return ``item_id`` and ``text`` rows for each item and its overlapping chunks.

    Use this to detect partial contamination. With the default edit threshold, any 12 consecutive
    words of an item match one of its chunks.
    """
    items_df = benchmark.select("item_id", to_valid_utf8("text").alias("text"))
    # Drop punctuation-only tokens, or a chunk of code could normalise to a single common word.
    words = F.filter(split("text", r"\s+"), lambda word: word.rlike(_LETTER))
    last_start = F.size(words) - chunk_words + 1
    starts = array_append(sequence(lit(1), last_start, lit(stride)), last_start)
    chunks = transform(
        starts, lambda start: array_join(F.slice(words, start, chunk_words), " ")
    )
    return items_df.union(
        items_df.select("item_id", explode(when(last_start > 1, chunks)))
    )


def closest_passage(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return ``(edits, start, end)`` for the first span of ``text`` closest to ``item``."""
    # Each dynamic programming cell is encoded as edit distance * ``base`` + span start.
    base = len(text) + 1
    row = np.arange(base)
    insertion_costs = row * base
    for word in item:
        costs = row + base
        np.minimum(costs[1:], row[:-1] + base * (text != word), out=costs[1:])
        row = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
    end = int(np.argmin(row // base))
    return *divmod(int(row[end]), base), end


def closest_passage_near(
    item: np.ndarray, text: np.ndarray, starts: np.ndarray
) -> tuple[int, int, int]:
    """Run ``closest_passage`` only on the regions of ``text`` around the windows at ``starts``."""
    starts = np.unique(starts)
    best_match = (len(item) + 1, 0, 0)
    for cluster in np.split(
        starts, np.flatnonzero(np.diff(starts) > 3 * len(item)) + 1
    ):
        low = max(int(cluster[0]) - len(item), 0)
        high = cluster[-1] + 2 * len(item)
        edits, start, end = closest_passage(item, text[low:high])
        best_match = min(best_match, (edits, low + start, low + end))
        if not edits:
            break
    return best_match


class UnreachableRecallError(ValueError):
    """Raised when the collision rate for a window size is too low to reach the target recall."""


@dataclass(frozen=True)
class RandomWalkHasher:
    """Hashes windows of ``size`` words with independent random walks, each sampled separately."""

    size: int
    #: Odd multiplier per step and repetition. The top bit of its product with a word hash
    #: decides whether the walk advances.
    coins: np.ndarray
    #: Mask per step and repetition: whether the emitted word is included in the key.
    sampled: np.ndarray

    @classmethod
    def reaching_recall(cls, size: int, matching: MatchConfig) -> RandomWalkHasher:
        """Build a hasher with the fewest repetitions that reach target recall on random edits."""
        rng = np.random.default_rng([matching.seed, size])
        # A walk takes two steps per word. Sample one step from each equal-width stratum.
        shape = (2 * size, _MAX_REPETITIONS)
        num_strata = matching.sampled_steps
        draws = np.arange(num_strata)[:, None] + rng.random(
            (num_strata, _MAX_REPETITIONS)
        )
        sampled = np.zeros(shape, bool)
        np.put_along_axis(
            sampled, (draws * 2 * size / num_strata).astype(int), True, axis=0
        )
        hasher = cls(size, rng.integers(0, 1 << 64, shape, np.uint64) | 1, sampled)

        originals, edited = _generate_edited_pairs(
            _next_window_size(size) - 1, matching, rng
        )
        starts = np.arange(0, originals.size, originals.shape[1])
        collides = hasher.keys(originals.ravel(), starts) == hasher.keys(
            edited.ravel(), starts
        )
        recall = np.logical_or.accumulate(collides).mean(axis=1)
        repetitions = 1 + int(np.searchsorted(recall, matching.target_recall))
        if repetitions > _MAX_REPETITIONS:
            raise UnreachableRecallError(
                f"recall stops at {recall[-1]:.2f} for windows of {size} words"
            )
        return cls(
            size, hasher.coins[:, :repetitions].copy(), sampled[:, :repetitions].copy()
        )

    @property
    def repetitions(self) -> int:
        """Number of LSH keys per window."""
        return self.coins.shape[1]

    def keys(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash the sampled steps for each repetition and window. Windows are zero-padded."""
        windows = np.zeros((len(starts), self.size + 1), np.uint64)
        windows[:, :-1] = word_hashes.take(
            starts[:, None] + np.arange(self.size), mode="clip"
        )
        positions = np.tile(
            np.arange(0, windows.size, self.size + 1), (self.coins.shape[1], 1)
        )
        keys = np.repeat(self.coins[0][:, None], len(starts), axis=1)
        for multipliers, sampled in zip(self.coins, self.sampled):
            emitted = windows.take(positions)
            keys[sampled] = mix64(keys[sampled] + emitted[sampled])
            positions += (emitted * multipliers[:, None] >> 63).view(np.int64)
        return keys


@dataclass(frozen=True)
class _ExactHasher:
    """Hashes windows that must match exactly."""

    size: int
    repetitions = 1

    def keys(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        keys = np.full((1, len(starts)), self.size, np.uint64)
        for offset in range(self.size):
            keys = mix64(keys + word_hashes.take(starts + offset, mode="clip"))
        return keys


@dataclass(frozen=True)
class _WindowPlan:
    """Selects the window sizes that reach the target recall and segments items to fit them."""

    matching: MatchConfig
    by_size: dict[int, RandomWalkHasher | _ExactHasher]

    @classmethod
    def up_to(cls, max_item_words: int, matching: MatchConfig) -> _WindowPlan:
        hashers = {
            size: _ExactHasher(size)
            for size in range(1, max(matching.min_item_words, 2))
        }
        size = matching.min_item_words
        while size <= min(max_item_words, _MAX_WINDOW_WORDS):
            try:
                hashers[size] = RandomWalkHasher.reaching_recall(size, matching)
            except UnreachableRecallError:
                break
            size = _next_window_size(size)
        return cls(matching, hashers)

    def segments(self, items: Words) -> dict[int, np.ndarray]:
        """Return the starting word offset of each segment, grouped by window size."""
        sizes = sorted(self.by_size)
        starts_by_size = defaultdict(list)
        for start, end in items.by_text():
            for low, high in pairwise(
                self._cuts(end - start, _next_window_size(sizes[-1]) - 1)
            ):
                starts_by_size[sizes[bisect_right(sizes, high - low) - 1]].append(
                    start + low
                )
        return {size: np.array(starts) for size, starts in starts_by_size.items()}

    def _cuts(self, length: int, max_segment_words: int) -> list[int]:
        if not length:
            return []
        num_segments = -(-length // max_segment_words)
        if length // num_segments < max(self.matching.min_item_words, 2):
            # Short segments must match exactly. Use more segments than edits so one stays intact.
            num_segments = min(
                max(num_segments, self.matching.max_edits(length) + 1), length
            )
        return [length * i // num_segments for i in range(num_segments + 1)]


@dataclass(frozen=True)
class _LshIndex:
    """Sorted index of LSH keys for all segments with the same window size."""

    matching: MatchConfig
    walks: RandomWalkHasher | _ExactHasher
    #: One (item index, word offset within the item) pair per segment.
    segments: list[tuple[int, int]]
    keys: np.ndarray
    key_segments: np.ndarray
    #: Single-hash Bloom filter of the segments' word trigrams.
    triples: np.ndarray

    @classmethod
    def all_of(cls, items: Words, plan: _WindowPlan) -> Iterator[_LshIndex]:
        word_hashes = items.hashes()
        row_indices = items.owners()
        for size, starts in plan.segments(items).items():
            hasher = plan.by_size[size]
            item_indices = row_indices[starts]
            segments = list(
                zip(
                    item_indices.tolist(),
                    (starts - items.bounds[item_indices]).tolist(),
                )
            )
            keys = hasher.keys(word_hashes, starts).ravel()
            order = np.argsort(keys)
            trigrams = _segment_trigram_hashes(word_hashes, starts, size)
            bloom_filter = np.zeros(64 << len(trigrams).bit_length(), bool)
            bloom_filter[trigrams & (len(bloom_filter) - 1)] = True
            yield cls(
                plan.matching,
                hasher,
                segments,
                keys[order],
                order % len(starts),
                bloom_filter,
            )

    def collisions(
        self, word_hashes: np.ndarray, trigrams: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (segment index, window start) pairs that share at least one LSH key."""
        in_filter = self.triples.take(trigrams & (len(self.triples) - 1))
        for starts, keys in _iter_window_keys(
            word_hashes, in_filter, self.walks, self.matching
        ):
            low = np.searchsorted(self.keys, keys)
            counts = np.searchsorted(self.keys, keys, "right") - low
            hits = np.repeat(np.arange(len(keys)), counts)
            entries = np.arange(len(hits)) + (low + counts - np.cumsum(counts))[hits]
            yield from set(
                zip(
                    self.key_segments[entries].tolist(),
                    starts[hits % len(starts)].tolist(),
                )
            )


def _iter_window_keys(
    word_hashes: np.ndarray,
    in_filter: np.ndarray,
    hasher: RandomWalkHasher | _ExactHasher,
    matching: MatchConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of start offsets and LSH keys for windows that pass the trigram prefilter.

    An edit changes at most three trigrams, so a window with too few trigrams in the Bloom filter
    cannot match any item. Pruning these windows does not reduce recall.
    """
    num_trigrams = max(hasher.size - 2, 0)
    min_hits = num_trigrams - 3 * matching.max_edits(_next_window_size(hasher.size) - 1)
    prefix_sums = np.cumsum(np.pad(in_filter, (1, num_trigrams)), dtype=np.int32)
    starts = np.flatnonzero(
        prefix_sums[num_trigrams : num_trigrams + len(word_hashes)]
        - prefix_sums[: len(word_hashes)]
        >= min_hits
    )
    batch_size = max(_WALK_BATCH_SIZE // hasher.repetitions, 1)
    for batch_starts in (
        starts[i : i + batch_size] for i in range(0, len(starts), batch_size)
    ):
        yield batch_starts, hasher.keys(word_hashes, batch_starts).ravel()


def _next_window_size(size: int) -> int:
    """Return the next window size, about 25% larger. Items use the largest size they can fill."""
    return size + max(size // 4, 1)


def _trigram_hashes(word_hashes: np.ndarray) -> np.ndarray:
    return (ngram_hashes(word_hashes, 3) >> 24).view(np.int64)


def _segment_trigram_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Hash the trigrams of the segments at ``starts``, assuming the maximum length for ``size``."""
    positions = starts[:, None] + np.arange(_next_window_size(size) - 3)
    return _trigram_hashes(word_hashes).take(positions, mode="clip").ravel()


def _generate_edited_pairs(
    length: int, matching: MatchConfig, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random word sequences and copies at the edit limit, truncated to ``length``."""
    originals = rng.integers(1, 1 << 64, (_RECALL_TRIALS, 2 * length), np.uint64)
    edited = originals.tolist()
    for words in edited:
        for position in sorted(
            rng.permutation(length)[: matching.max_edits(length)], reverse=True
        ):
            num_deleted, num_inserted = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
            words[position : position + num_deleted] = rng.integers(
                1, 1 << 63, num_inserted
            ).tolist()
    return originals[:, :length], np.array(
        [words[:length] for words in edited], np.uint64
    )


def _build_indexes(
    item_rows: list[tuple[Any, str]], matching: MatchConfig
) -> tuple[list[tuple[Any, np.ndarray]], list[_LshIndex]]:
    """Return each item's id and word hashes, along with one LSH index per window size."""
    words = Words.normalised(pa.array([text for _, text in item_rows], pa.string()))
    items = zip(
        (item_id for item_id, _ in item_rows),
        np.split(words.hashes(), words.bounds[1:-1]),
    )
    plan = _WindowPlan.up_to(np.diff(words.bounds).max(initial=0), matching)
    return list(items), list(_LshIndex.all_of(words, plan))


def _find_matches(
    texts: pa.Array, items: list[tuple[Any, np.ndarray]], indexes: list[_LshIndex]
) -> list[list[tuple]]:
    words = Words.normalised(texts)
    word_hashes = words.hashes()
    row_indices = words.owners()
    trigrams = _trigram_hashes(word_hashes)
    candidates = defaultdict(list)
    for index in indexes:
        for segment_idx, start in index.collisions(word_hashes, trigrams):
            item_idx, offset = index.segments[segment_idx]
            candidates[row_indices[start], item_idx].append(start - offset)
    matches: list[list[tuple]] = [[] for _ in texts]
    for (row_idx, item_idx), starts in candidates.items():
        item_id, item = items[item_idx]
        starts = starts - words.bounds[row_idx]
        if match := _verify_candidate(
            item, words, word_hashes, row_idx, starts, indexes[0].matching
        ):
            matches[row_idx].append((item_id, *match))
    return matches


def _find_matches_by_join(
    texts_df: DataFrame, items_df: DataFrame, plan: _WindowPlan, filter_bits: int
) -> DataFrame:
    """Join on LSH keys and return the ``digest`` and verified matches of each matching text."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words in _iter_tokenized_chunks(batches):
            word_hashes, matches = words.hashes(), []
            for row_idx, candidates in enumerate(batch["suspects"]):
                item_keys, item_texts, start_lists = candidates.values.flatten()
                item_tokens = Words.normalised(item_texts)
                item_hashes = np.split(item_tokens.hashes(), item_tokens.bounds[1:-1])
                for item_key, item, start_list in zip(
                    item_keys.to_pylist(), item_hashes, start_lists
                ):
                    starts = start_list.values.to_numpy()
                    if match := _verify_candidate(
                        item, words, word_hashes, row_idx, starts, plan.matching
                    ):
                        matches.append((row_idx, item_key, *match))
            if matches:
                row_indices, *fields = np.array(matches).T
                names = ["digest", "item", "edits", "start", "end"]
                yield pa.record_batch(
                    [batch["digest"].take(row_indices), *fields], names=names
                )

    items_df = materialize(items_df.withColumn("item", monotonically_increasing_id()))
    # Batch each text's candidate items by size so rows stay bounded however many there are.
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("digest").orderBy("item")
    )
    return (
        _find_candidates_by_join(
            texts_df, items_df.select("item", "text"), plan, filter_bits
        )
        .join(items_df.select("item", "text"), "item")
        .withColumn("load", floor(cumulative_bytes / CHUNK_BYTES))
        .groupBy("digest", "load")
        .agg(collect_list(struct("item", "text", "starts")).alias("suspects"))
        .join(texts_df, "digest")
        .mapInArrow(
            verify_candidates,
            "digest string, item long, edits long, start long, end long",
        )
        .join(items_df.select("item", "item_id"), "item")
        .groupBy("digest")
        .agg(collect_set(struct("item_id", "edits", "start", "end")))
    )


def _find_candidates_by_join(
    texts_df: DataFrame, items_df: DataFrame, plan: _WindowPlan, filter_bits: int
) -> DataFrame:
    """Return the (``digest``, ``item``) pairs that share an LSH key, with candidate ``starts``."""

    def compute_segment_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words in _iter_tokenized_chunks(batches):
            word_hashes = words.hashes()
            row_indices = words.owners()
            for size, starts in plan.segments(words).items():
                keys = plan.by_size[size].keys(word_hashes, starts).view(np.int64)
                trigrams = _segment_trigram_hashes(word_hashes, starts, size) + size
                columns = {
                    "item": batch["item"].take(row_indices[starts]),
                    "offset": starts - words.bounds[row_indices[starts]],
                    "size": np.full(len(starts), size),
                    "keys": _split_into_equal_lists(keys.T.ravel(), len(starts)),
                    "triples": _split_into_equal_lists(trigrams, len(starts)),
                }
                yield pa.record_batch(columns)

    schema = "item long, offset long, size long, keys array<long>, triples array<long>"
    segments_df = materialize(items_df.mapInArrow(compute_segment_keys, schema))
    sizes = [size for (size,) in segments_df.select("size").distinct().collect()]
    hashes_df = segments_df.select(explode(concat("keys", "triples")).alias("hash"))
    bloom_filter = broadcast_model(
        texts_df.sparkSession, _build_bloom_filter(hashes_df, filter_bits)
    )

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        return (
            bloom_filter.value.take((hashes & (filter_bits - 1)) >> 6) >> (hashes & 63)
            & 1
            == 1
        )

    def compute_window_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words in _iter_tokenized_chunks(batches):
            word_hashes = words.hashes()
            row_indices = words.owners()
            trigrams = _trigram_hashes(word_hashes)
            for hasher in map(plan.by_size.get, sizes):
                in_filter = might_contain(trigrams + hasher.size)
                for batch_starts, keys in _iter_window_keys(
                    word_hashes, in_filter, hasher, plan.matching
                ):
                    hits = np.flatnonzero(might_contain(keys.view(np.int64)))
                    starts = batch_starts[hits % len(batch_starts)]
                    columns = {
                        "key": keys[hits].view(np.int64),
                        "digest": batch["digest"].take(row_indices[starts]),
                        "start": starts - words.bounds[row_indices[starts]],
                    }
                    yield pa.record_batch(columns)

    return (
        texts_df.mapInArrow(compute_window_keys, "key long, digest string, start long")
        .join(segments_df.select("item", "offset", explode("keys").alias("key")), "key")
        .groupBy("digest", "item")
        .agg(collect_set(col("start") - col("offset")).alias("starts"))
    )


def _build_bloom_filter(hashes_df: DataFrame, filter_bits: int) -> np.ndarray:
    """Build a single-hash Bloom filter from the ``hash`` column, packed into 64-bit integers."""
    slot = shiftright(col("hash").bitwiseAND(filter_bits - 1), 6)
    slot_masks = (
        hashes_df.groupBy(slot)
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63)))"))
        .toArrow()
    )
    bitset = np.zeros(filter_bits // 64, np.int64)
    bitset[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    return bitset


def _iter_tokenized_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for chunk_slice in chunk_slices(batch["text"]):
            yield batch[chunk_slice], Words.normalised(batch["text"][chunk_slice])


def _split_into_equal_lists(values: np.ndarray, num_lists: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(num_lists + 1) * (len(values) // num_lists), values
    )


def _verify_candidate(
    item: np.ndarray,
    words: Words,
    word_hashes: np.ndarray,
    row_idx: int,
    starts: np.ndarray,
    matching: MatchConfig,
) -> tuple[int, int, int] | None:
    """Match the full item near ``starts`` in the text at ``row_idx``.

    Return the edit distance and code point range, or ``None`` if the edit limit is exceeded.
    """
    low, high = words.bounds[row_idx : row_idx + 2]
    max_edits = matching.max_edits(len(item))
    if high - low < len(item) - max_edits:
        return None
    edits, start, end = closest_passage_near(item, word_hashes[low:high], starts)
    if edits > max_edits:
        return None
    return (
        edits,
        *words.character_spans(np.array([low + start]), np.array([low + end]))[0],
    )
