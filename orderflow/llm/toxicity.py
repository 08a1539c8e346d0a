"""Toxic passage detection using maximal-scoring segments.

Each word is scored by its log-odds of appearing in toxic rather than clean text, estimated under a
Dirichlet prior. One linear scan finds all maximal-scoring segments of a text (Ruzzo and Tompa,
1999). In clean text, their scores follow an extreme-value distribution (Karlin and Altschul, 1990
and 1993), which is used to test their significance at any text length and to combine them into one
evidence score. Logistic calibration converts that score to a probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from orderflow.llm.frames import (
    sample_labelled_texts,
    map_texts,
    broadcast_model,
    with_struct_fields,
)
from orderflow.llm.words import Words, chunk_slices, ngram_hashes, build_range_hasher
from orderflow.operators.ranking import select_first_per_key
from orderflow.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)

#: Prefix lengths in bytes, matched alongside the whole word so unseen inflections also score.
STEM_BYTES = (4, 5, 6, 7)
#: Cross-validation folds. Calibration scores each text with a lexicon fitted on the other folds.
FOLDS = 5

#: The Dirichlet prior: pseudo-counts per term, split in proportion to the class sizes.
_PRIOR_COUNT = 1.0
#: A lexicon term must be this much likelier in toxic text, by this many standard deviations.
_MIN_ODDS, _MIN_DEVIATIONS = 2.0, 3.5
#: Maximum score of an out-of-vocabulary word. Segment statistics require a negative score drift.
_MAX_BACKGROUND_LOG_ODDS = -1e-3
#: Significance threshold on the expected count of equally strong passages in a same-length clean text.
_MAX_E_VALUE = 0.1
#: A word counts as a repeat if this many words on each side also match an earlier occurrence.
_CONTEXT_WORDS = 3


class Segment(NamedTuple):
    """The word range ``first:after`` of a text and its total score."""

    first: int
    after: int
    score: float


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of the significant terms, sorted by hash, and a background for all other words."""

    terms: np.ndarray
    log_odds: np.ndarray
    background: float = _MAX_BACKGROUND_LOG_ODDS

    def word_scores(self, words: Words) -> np.ndarray:
        """Return the log-odds of each word's longest matching term."""
        scores = np.full(len(words.starts), self.background)
        prefix_filter = np.zeros(1 << 20, bool)
        prefix_filter[self.terms >> 44] = True
        for terms in _term_hashes(words):
            candidates = np.flatnonzero(prefix_filter[terms >> 44])
            term_indices = np.searchsorted(self.terms[:-1], terms[candidates])
            is_match = self.terms[term_indices] == terms[candidates]
            scores[candidates[is_match]] = self.log_odds[term_indices[is_match]]
        return scores


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null model: ``n`` clean words average ``rate * n * exp(-decay * s)`` segments above ``s``."""

    decay: float
    rate: float

    def surprise(self, score: float, length: int) -> float:
        """Return the negative log E-value (expected count of chance segments scoring this high)."""
        return self.decay * score - math.log(self.rate * length)

    def is_significant(self, score: float, length: int) -> bool:
        """Return whether a segment with this score is unlikely to occur by chance."""
        return self.surprise(score, length) > -math.log(_MAX_E_VALUE)

    def evidence(self, scores: Sequence[float], length: int) -> float:
        """Return the negative log p-value of these segment scores in a clean text."""
        if not scores:
            return 0.0
        max_surprise = self.surprise(max(scores), length)
        single_evidence = (
            max_surprise
            if max_surprise > 30
            else -math.log(-math.expm1(-math.exp(-max_surprise)))
        )
        significant = [
            self.surprise(s, length) for s in scores if self.is_significant(s, length)
        ]
        if (count := len(significant)) < 2:
            return single_evidence
        total = sum(significant)
        log_factorials = math.lgamma(count + 1) + math.lgamma(count)
        return max(
            single_evidence, total - (count - 1) * math.log(total) + log_factorials
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted model returned by ``train_toxicity``."""

    lexicon: Lexicon
    extremes: ExtremeValueModel
    slope: float
    intercept: float

    def probability(self, scores: Sequence[float], length: int) -> float:
        """Return the probability that a text is toxic, given its segment scores and word count."""
        evidence = math.log1p(self.extremes.evidence(scores, length))
        return 0.5 + 0.5 * math.tanh((self.slope * evidence + self.intercept) / 2)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    max_terms: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model on the full text of at most ``max_training_rows`` labelled documents.

    ``labels`` has ``id_column`` and ``label``, 1 for toxic; null labels are ignored. Exact and near
    duplicates count once, so their rare words are not learned as toxic. The lexicon is limited to
    the ``max_terms`` most significant terms. Without labels, every text scores 0.5.
    """
    with scratch_scope():
        sample = sample_labelled_texts(
            docs, labels, max_training_rows, id_column, text_column
        )
        fingerprinted = sample.withColumn(
            "family", map_texts(_min_shingle_hashes, "long", "text")
        )
        sample = materialize(
            select_first_per_key(
                fingerprinted, ["family", "label"], "id", "text"
            ).select(
                "text", "label", pmod(xxhash64("family"), lit(FOLDS)).alias("fold")
            )
        )
        lexicons = _fit_lexicons(sample, max_terms)
        background = _background_log_odds(_scan_held_out_texts(sample, lexicons))
        lexicons = [replace(lexicon, background=background) for lexicon in lexicons]
        scans = sorted(_scan_held_out_texts(sample, lexicons).collect())

    null_model = _fit_extreme_value_model([scan for scan in scans if not scan.label])
    evidence = np.log1p(
        [null_model.evidence(scan.scores, scan.length) for scan in scans]
    )
    coefficients = _fit_logistic(evidence, np.array([scan.label for scan in scans]))
    return ToxicityModel(lexicons[FOLDS], null_model, *coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` probability and the significant ``toxic_passages`` to ``docs``.

    A passage has a ``start`` and ``end`` in code points, and its log-odds as ``score``. Only the
    text is read, without truncation. Rows are scored independently with no shuffle, so duplicate
    rows are kept and get the same score. Null and empty texts get the model's lowest score.
    Existing columns with the two added names are replaced. A line repeated within a text is
    reported each time but counts once towards the probability.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    schema = "toxicity double, toxic_passages array<struct<start int, end int, score double>>"
    predictions = map_texts(
        lambda texts: _score_texts(texts, model_broadcast.value), schema, text_column
    )
    return with_struct_fields(docs, predictions)


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal-scoring segments, in order, in linear time. Ties are not merged."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Per segment: start, end, and the nearest earlier segment starting from a lower prefix sum.
    segments: list[tuple[int, int, int]] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start, predecessor = position, len(segments) - 1
        while predecessor >= 0:
            previous_start, previous_end, next_predecessor = segments[predecessor]
            if prefix_sums[previous_start] < prefix_sums[start]:
                if prefix_sums[previous_end] >= prefix_sums[position + 1]:
                    break
                start = previous_start
                del segments[predecessor:]
            predecessor = next_predecessor
        segments.append((start, position + 1, predecessor))
    return [
        Segment(start, end, float(prefix_sums[end] - prefix_sums[start]))
        for start, end, _ in segments
    ]


def _score_texts(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[float, list]]:
    words = Words.normalised(texts)
    scores = model.lexicon.word_scores(words)
    masked_scores = _mask_repeated_words(scores, words, model.lexicon.background)
    for start, end in words.by_text():
        segments, length = maximal_segments(scores[start:end]), end - start
        significant = [
            segment
            for segment in segments
            if model.extremes.is_significant(segment.score, length)
        ]
        word_ranges = start + np.array(
            [segment[:2] for segment in significant], int
        ).reshape(-1, 2)
        passages = [
            (*span, segment.score)
            for span, segment in zip(words.character_spans(*word_ranges.T), significant)
        ]
        if not np.array_equal(masked_scores[start:end], scores[start:end]):
            segments = maximal_segments(masked_scores[start:end])
        yield model.probability(
            [segment.score for segment in segments], length
        ), passages


def _mask_repeated_words(
    scores: np.ndarray, words: Words, background: float
) -> np.ndarray:
    """Return ``scores`` with ``background`` for words repeated in the same context within a text.

    The extreme-value model assumes independent words, which does not hold for repeated lines.
    """
    positions = np.flatnonzero(scores > 0)
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    starts = words.starts[
        np.maximum(positions - _CONTEXT_WORDS, words.bounds[text_indices])
    ]
    ends = words.ends[
        np.minimum(positions + _CONTEXT_WORDS, words.bounds[text_indices + 1] - 1)
    ]
    masked_scores, seen = scores.copy(), set()
    for position, text_index, start, end in np.stack(
        [positions, text_indices, starts, ends], axis=1
    ).tolist():
        context_key = (
            text_index,
            words.starts[position] - start,
            words.data[start:end].tobytes(),
        )
        if context_key in seen:
            masked_scores[position] = background
        seen.add(context_key)
    return masked_scores


def _term_hashes(words: Words) -> list[np.ndarray]:
    """Hash each word's stems, shortest first, followed by the whole word."""
    hash_ranges = build_range_hasher(words.data)
    ends = [
        *(np.minimum(words.ends, words.starts + size) for size in STEM_BYTES),
        words.ends,
    ]
    return [
        (hash_ranges(words.starts, end) + salt).view(np.int64)
        for salt, end in enumerate(ends)
    ]


def _min_shingle_hashes(texts: pa.Array) -> Iterator[int]:
    """Yield each text's MinHash over five-word shingles, which near duplicates likely share."""
    words = Words.normalised(texts)
    hashes = words.hashes()
    for start, end in words.by_text():
        yield int(ngram_hashes(hashes[start:end], 5).min(initial=2**64 - 1) >> 1)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count toxic and total occurrences per term and fold. A word counts once per text."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"], 2 << 20):
            words = Words.normalised(batch["text"][chunk])
            text_indices, terms = words.owners(), _term_hashes(words)
            unique_indices = np.unique(terms[-1] + text_indices, return_index=True)[1]
            fold_labels = (
                batch[chunk]
                .select(["fold", "label"])
                .take(text_indices[unique_indices])
            )
            occurrences = [
                fold_labels.append_column("term", pa.array(hashes[unique_indices]))
                for hashes in terms
            ]
            counts = pa.Table.from_batches(occurrences).group_by(
                ["term", "fold"], use_threads=False
            )
            counts = counts.aggregate([("label", "sum"), ("label", "count")])
            yield from counts.rename_columns(
                ["term", "fold", "toxic", "uses"]
            ).to_batches()


def _fit_lexicons(sample: DataFrame, max_terms: int) -> list[Lexicon]:
    """Fit one lexicon with each fold held out, followed by one on all folds."""

    def out_of_fold_counts() -> Column:
        def sum_excluding_fold(name: str, fold: int) -> Column:
            return F.sum(when(col("fold") != fold, col(name)).otherwise(0)).alias(name)

        return array(
            *(
                struct(sum_excluding_fold("toxic", k), sum_excluding_fold("uses", k))
                for k in range(FOLDS + 1)
            )
        )

    counts, totals = materialize_with_metric(
        sample.mapInArrow(_term_counts, "term long, fold long, toxic long, uses long"),
        out_of_fold_counts(),
    )
    base_rates = lit(
        [((toxic or 0) + 1) / ((total or 0) + 2) for toxic, total in totals]
    )
    base_rate = base_rates[col("lexicon")]
    toxic = col("count.toxic")
    total = col("count.uses")
    clean = total - toxic
    log_odds = log(toxic / base_rate + _PRIOR_COUNT) - log(
        clean / (1 - base_rate) + _PRIOR_COUNT
    )

    # Likelihood-ratio test against the null hypothesis that the term has exactly the minimum odds.
    min_rate = _MIN_ODDS * base_rate / (_MIN_ODDS * base_rate + 1 - base_rate)
    deviance = 2 * toxic * log(toxic / (total * min_rate)) + 2 * clean * log(
        greatest(clean, lit(1)) / (total * (1 - min_rate))
    )
    rank = row_number().over(
        Window.partitionBy("lexicon").orderBy(desc("deviance"), "term")
    )
    selected_terms = (
        counts.groupBy("term")
        .agg(out_of_fold_counts().alias("counts"))
        .select("term", posexplode("counts").alias("lexicon", "count"))
        .withColumn("deviance", when(toxic > total * min_rate, deviance))
        .filter(col("deviance") >= _MIN_DEVIATIONS**2)
        .select("lexicon", "term", log_odds.alias("log_odds"), rank.alias("place"))
        .filter(col("place") <= max_terms)
        .toArrow()
        .sort_by("term")
    )
    lexicon_ids, terms, scores, _ = (
        column.to_numpy() for column in selected_terms.columns
    )
    return [
        Lexicon(terms[lexicon_ids == k], scores[lexicon_ids == k])
        for k in range(FOLDS + 1)
    ]


def _scan_held_out_texts(sample: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Return each text's ``label``, ``length``, ``listed`` word count and segment ``scores``."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                held_out = batch.filter(folds == fold)
                for chunk in chunk_slices(held_out["text"]):
                    yield _scan_batch(held_out[chunk], lexicons[fold])

    return sample.mapInArrow(
        scan_partition, "label int, length long, listed long, scores array<double>"
    )


def _scan_batch(batch: pa.RecordBatch, lexicon: Lexicon) -> pa.RecordBatch:
    words = Words.normalised(batch["text"])
    masked_scores = _mask_repeated_words(
        lexicon.word_scores(words), words, lexicon.background
    )
    scores_by_text = np.split(masked_scores, words.bounds[1:-1])
    segment_scores = [
        [segment.score for segment in maximal_segments(scores)]
        for scores in scores_by_text
    ]
    return pa.record_batch(
        {
            "label": batch["label"],
            "length": np.diff(words.bounds),
            "listed": [int(np.count_nonzero(scores > 0)) for scores in scores_by_text],
            "scores": pa.array(segment_scores, pa.list_(pa.float64())),
        }
    )


def _background_log_odds(scans: DataFrame) -> float:
    """Estimate the log-odds of out-of-vocabulary words, pooled as one term."""
    oov_rate = (F.sum("length") - F.sum("listed") + 1) / (F.sum("length") + 1)
    rates_by_label = dict(scans.groupBy("label").agg(oov_rate).collect())
    return min(
        math.log(rates_by_label.get(1, 1) / rates_by_label.get(0, 1)),
        _MAX_BACKGROUND_LOG_ODDS,
    )


def _fit_extreme_value_model(clean_scans: list) -> ExtremeValueModel:
    """Fit the tail of the segment scores in clean texts, above their median.

    True log-odds have a decay of 1, which is used as a prior with the weight of a few segments.
    """
    scores = np.array([score for scan in clean_scans for score in scan.scores] or [0.0])
    threshold = np.median(scores)
    excess = scores[scores >= threshold] - threshold
    decay = min((len(excess) + 5) / (excess.sum() + 5), 1.0)
    total_words = sum(scan.length for scan in clean_scans) + 1
    return ExtremeValueModel(
        float(decay), min(len(excess) * math.exp(decay * threshold) / total_words, 1.0)
    )


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Newton's method. A small L2 penalty keeps both finite."""
    features = np.stack([evidence, np.ones_like(evidence)], axis=1)
    weights, penalty = np.zeros(2), 0.05
    for _ in range(50):
        probabilities = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + penalty * np.eye(2)
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - penalty * weights
        )
    return max(float(weights[0]), 0.0), float(weights[1])
