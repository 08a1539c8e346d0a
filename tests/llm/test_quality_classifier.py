"""Tests for the quality classifier on synthetic prose, junk text and held-out sample documents."""

import numpy as np

from orderflow.llm import queries
from orderflow.llm.frames import sample_labelled_texts
from orderflow.llm.quality_classifier import (
    TrainingConfig,
    score_quality,
    train_quality,
)
from tests.llm.corpus import collect_column, make_documents, prose, table
from tests.support import values

LABELS_SCHEMA = "doc_id bigint, label int"
SHARDED_TRAINING = TrainingConfig(shard_rows=40, min_steps=150, epochs=2)


def junk(seed, sentences):
    return prose(seed, sentences).upper().replace(" ", "!!! ")


def make_training_data(spark):
    texts = [(prose if doc_id % 2 else junk)(doc_id, 4) for doc_id in range(120)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(122)] + [(3, None), (None, 0)]
    return make_documents(spark, [*texts, "", None]), table(
        spark, labels, LABELS_SCHEMA
    )


def test_scores_unseen_texts_without_truncation(spark):
    model = train_quality(*make_training_data(spark), SHARDED_TRAINING)
    texts = [
        prose("new", 5),
        junk("new", 5),
        prose("start", 300) + junk("rest", 15_000),
        "",
        None,
    ]
    scored_df = score_quality(make_documents(spark, texts), model)
    good, bad, mostly_bad, empty, null = collect_column(scored_df, "quality")
    assert good > 0.9 and max(bad, mostly_bad) < 0.1 and 0 < empty == null < 1


def test_model_is_independent_of_partitioning_and_duplicate_rows(spark, strained_spark):
    docs, labels = make_training_data(strained_spark)
    repartitioned_model = train_quality(
        docs.union(docs).repartition(7), labels, SHARDED_TRAINING
    )
    assert np.array_equal(
        train_quality(*make_training_data(spark), SHARDED_TRAINING).embeddings,
        repartitioned_model.embeddings,
    )


def test_training_sample_size_is_capped(spark):
    assert (
        sample_labelled_texts(*make_training_data(spark), 30, "doc_id", "text").count()
        == 30
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = make_documents(spark, ["Some text.", None])
    model = train_quality(docs, table(spark, [], LABELS_SCHEMA))
    assert collect_column(score_quality(docs, model), "quality") == [0.5, 0.5]


def test_per_class_recall_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    predictions = values(held_out_df, "quality", "predicted")
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in predictions
                    if true_label == label
                ]
            )
            > 0.95
        )
