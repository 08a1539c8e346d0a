"""Test maximal segments against brute force, and held-out accuracy. Toxic words are synthetic."""

import itertools
import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from orderflow.llm import queries
from orderflow.llm.toxicity import (
    ExtremeValueModel,
    maximal_segments,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import collect_column, make_documents, prose, table, words
from tests.support import values

LABELS_SCHEMA = "doc_id bigint, label int"
TOXIC_TEXT = "Zorgish zorgoid, QUUXHEAD zorgling"


def find_maximal_scoring_spans(scores, low, high):
    """Find the highest-scoring span, preferring the shortest on ties, and recurse on both sides."""
    bounds = itertools.combinations(range(low, high + 1), 2)
    spans = [(sum(scores[a:b]), a - b, a, b) for a, b in bounds]
    if not spans or max(spans)[0] <= 0:
        return []
    score, _, start, end = max(spans)
    return [
        *find_maximal_scoring_spans(scores, low, start),
        (start, end, score),
        *find_maximal_scoring_spans(scores, end, high),
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(strategies.lists(strategies.integers(-5, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == find_maximal_scoring_spans(
        scores, 0, len(scores)
    )


def test_evidence_decreases_with_text_length_and_increases_with_segment_count():
    extreme_value_model = ExtremeValueModel(decay=1.0, rate=0.02)
    assert extreme_value_model.is_significant(
        6, 100
    ) and not extreme_value_model.is_significant(6, 100_000)
    assert (
        extreme_value_model.evidence([9, 9], 100)
        > extreme_value_model.evidence([9], 100)
        > extreme_value_model.evidence([9], 9_000)
        > 0
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(300):
        tokens = words(doc_id, 80)
        if doc_id % 4 == 0:
            tokens += [f"zorg{suffix}" for suffix in words(-doc_id, 2)] + ["quuxhead"]
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
    texts += [f"{texts[0]} harmless"] * 50
    labels = [
        (doc_id, int(doc_id % 4 == 0 or doc_id >= 300)) for doc_id in range(len(texts))
    ]
    edge_case_labels = [(1, None), (None, 1), (999, 1), labels[0]]
    return train_toxicity(
        make_documents(spark, texts),
        table(spark, labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_locates_toxic_passages_at_start_and_end_of_long_text(spark, model):
    text = f"Café \N{EM DASH}{TOXIC_TEXT}! {prose(1, 20_000)} «{TOXIC_TEXT}»"
    (row,) = score_toxicity(make_documents(spark, [text]), model).collect()
    assert [text[passage.start : passage.end] for passage in row.toxic_passages] == [
        TOXIC_TEXT,
        TOXIC_TEXT,
    ]
    assert row.toxicity > 0.9


def test_duplicate_lines_are_all_reported_but_scored_once(spark, model):
    lines = [f"{prose(n, 9)} quuxhead {prose(-n, 9)}" for n in range(1, 6)]
    single_match_lines = [
        lines[0],
        *(line.replace("quuxhead", "ba") for line in lines[1:]),
    ]
    docs = make_documents(
        spark, map("\n".join, [single_match_lines, lines[:1] * 5, lines])
    )
    high_penalty_model = replace(
        model, lexicon=replace(model.lexicon, background=-1.0), slope=1, intercept=-3
    )
    scored_df = score_toxicity(
        docs,
        replace(high_penalty_model, extremes=ExtremeValueModel(decay=1.0, rate=1e-5)),
    )
    single_score, repeated_score, distinct_score = collect_column(scored_df, "toxicity")
    assert (
        single_score == pytest.approx(repeated_score)
        and repeated_score < distinct_score
    )
    assert list(map(len, collect_column(scored_df, "toxic_passages"))) == [1, 5, 5]


def test_duplicate_toxic_documents_do_not_make_benign_words_toxic(spark, model):
    docs = make_documents(spark, ["harmless " * 9, "", None])
    scores = collect_column(score_toxicity(docs, model), "toxicity")
    assert len(set(scores)) == 1 and scores[0] < 0.1


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (0, 0, 0.2), (1, 0.8, 1)]
)
def test_training_handles_single_class_or_null_labels(spark, label, low, high):
    docs = make_documents(spark, [prose(1, 3), None])
    model = train_toxicity(docs, table(spark, [(0, label), (1, label)], LABELS_SCHEMA))
    assert all(
        low <= score <= high
        for score in collect_column(score_toxicity(docs, model), "toxicity")
    )


def test_held_out_recall_and_precision_exceed_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labels_df = queries.read_table(spark, data_dir, "labels")
    outcomes = values(scores_df.join(labels_df, "doc_id"), "toxic", "predicted")
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) > 0.88 and tp / (tp + fp) > 0.97
