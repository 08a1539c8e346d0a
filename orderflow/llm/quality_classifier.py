"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

A document is represented by the mean embedding of its hashed word and character n-grams. A softmax
layer maps that mean to class probabilities. Training runs stochastic gradient descent (SGD) in
numpy on several shards in parallel and averages their parameters after each epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from orderflow.llm.frames import (
    sample_labelled_texts,
    map_texts,
    broadcast_model,
    with_struct_fields,
)
from orderflow.llm.words import Words, chunk_slices, ngram_hashes
from orderflow.sources.scratch import persisted

_NUM_CLASSES = 2
_CHARACTER_HASH_BASE = 0x9E3779B1
#: A low softmax learning rate keeps embeddings aligned across shards, so they can be averaged.
_OUTPUT_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters."""

    #: Maximum number of labelled documents to sample. Texts are not truncated.
    max_rows: int = 15_000
    shard_rows: int = 2_500
    epochs: int = 4
    #: Minimum steps per epoch. Small shards are cycled until they reach it.
    min_steps: int = 1_000
    learning_rate: float = 2.0
    dimensions: int = 8
    bucket_bits: int = 17
    word_grams: tuple[int, ...] = (1, 2)
    character_grams: tuple[int, ...] = (2, 3, 5)
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Model parameters: one embedding per hash bucket, plus the softmax weights and bias."""

    training: TrainingConfig
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a model on at most ``config.max_rows`` labelled documents. Training is deterministic.

    ``labels`` has the columns ``id_column`` and ``label`` (1 for high quality); null labels are
    ignored. Duplicate rows count once. If there are no labels, the model scores every text 0.5.
    """
    rng = np.random.default_rng(config.seed)
    model = QualityModel(
        config,
        np.zeros((1 << config.bucket_bits, config.dimensions), np.float32),
        rng.normal(0, config.dimensions**-0.5, (config.dimensions, _NUM_CLASSES)),
        np.zeros(_NUM_CLASSES),
    )
    num_shards = max(
        math.ceil(min(labels.count(), config.max_rows) / config.shard_rows), 1
    )
    sample = sample_labelled_texts(
        docs, labels, config.max_rows, id_column, text_column
    ).distinct()
    sharded = sample.withColumn("shard", pmod(xxhash64("id"), lit(num_shards)))
    with persisted(sharded.repartition("shard")) as training_data:
        for epoch in range(config.epochs):
            model = _train_epoch(training_data, model, epoch)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``quality`` column with the probability that the text is high quality.

    The score depends only on the text, which is not truncated. Rows are scored independently
    without a shuffle, so duplicates are kept and get the same score. Null and empty texts have no
    n-grams and are scored from the softmax bias alone. An existing ``quality`` column is replaced.
    """
    # Averaging commutes with the linear layer, so the logits can be precomputed per bucket.
    logits = np.ascontiguousarray((model.embeddings @ model.output).T, np.float32)
    logits_broadcast = broadcast_model(docs.sparkSession, logits)
    config, bias = model.training, model.bias

    def score_texts(texts: pa.Array) -> Iterator[tuple[float]]:
        for buckets in _extract_features(texts, config):
            mean_logits = logits_broadcast.value.take(buckets, axis=1).sum(
                axis=1
            ) / max(len(buckets), 1)
            yield (float(_softmax(mean_logits + bias)[1]),)

    return with_struct_fields(
        docs, map_texts(score_texts, "quality double", text_column)
    )


def _extract_features(texts: pa.Array, config: TrainingConfig) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each text's n-grams, preserving case and punctuation."""
    words = Words.between_spaces(texts)
    hashes = words.hashes()
    word_buckets = {}
    for n in config.word_grams:
        word_buckets[n] = ngram_hashes(hashes, n) >> (64 - config.bucket_bits)
        if n > 1:
            # N-grams that start with the same word twice share one bucket, regardless of the word.
            word_buckets[n][hashes == np.roll(hashes, -1)] = 0

    for text, (start, end) in zip(texts.to_pylist(), words.by_text()):
        features = [
            ngrams[start : max(end - n + 1, 0)] for n, ngrams in word_buckets.items()
        ]
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        ngrams = np.ones(len(code_points) + 1, np.uint32)
        for n in range(1, max(config.character_grams, default=0) + 1):
            ngrams = (ngrams[:-1] + code_points[n - 1 :]) * _CHARACTER_HASH_BASE
            if n in config.character_grams:
                features.append(ngrams >> (32 - config.bucket_bits))
        yield np.concatenate(features, dtype=np.intp, casting="unsafe")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()


def _train_epoch(
    training_data: DataFrame, model: QualityModel, epoch: int
) -> QualityModel:
    """Train a copy of ``model`` on each shard for one epoch and average the resulting parameters."""
    model_broadcast = broadcast_model(training_data.sparkSession, model)

    def train_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by([("id", "ascending"), ("text", "ascending")])
        layers = _train_on_shard(model_broadcast.value, sorted_shard, epoch)
        return pa.table(
            {"shard": shard["shard"][:1], "layers": [[x.tobytes() for x in layers]]}
        )

    trained = training_data.groupBy("shard").applyInArrow(
        train_shard, "shard long, layers array<binary>"
    )
    shard_params = trained.toArrow().sort_by("shard")["layers"]
    model_broadcast.destroy()
    if not len(shard_params):
        return model

    def average_layer(index: int, template: np.ndarray) -> np.ndarray:
        layers = (
            np.frombuffer(params[index].as_buffer(), template.dtype)
            for params in shard_params
        )
        return sum(layers).reshape(template.shape) / len(shard_params)

    layers = (model.embeddings, model.output, model.bias)
    return QualityModel(
        model.training, *(average_layer(*layer) for layer in enumerate(layers))
    )


def _train_on_shard(
    model: QualityModel, shard: pa.Table, epoch: int
) -> tuple[np.ndarray, ...]:
    """Run one SGD epoch over a shard's documents in random order and return the updated layers."""
    config = model.training
    embeddings = model.embeddings.copy()
    output_weights = model.output.copy()
    bias = model.bias.copy()
    num_steps = max(len(shard), config.min_steps)
    order = np.random.default_rng([config.seed, epoch]).permutation(len(shard))
    examples = _iter_examples(shard.take(order), config)
    for step, (buckets, frequencies, label) in zip(range(num_steps), examples):
        lr = config.learning_rate * (1 - (epoch + step / num_steps) / config.epochs)
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output_weights + bias)
        error[label] -= 1
        if len(buckets):
            # Scale the update so its effect on the mean embedding is independent of text length.
            update = (
                lr / (frequencies @ frequencies) * (output_weights @ error)
            ).astype(np.float32)
            embeddings[buckets] = vectors - np.outer(frequencies, update)
        output_weights -= (
            _OUTPUT_LEARNING_RATE * lr / (1 + hidden @ hidden) * np.outer(hidden, error)
        )
        bias -= _OUTPUT_LEARNING_RATE * lr * error
    return embeddings, output_weights, bias


def _iter_examples(
    shard: pa.Table, config: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield (distinct buckets, relative frequencies, label) per document, cycling indefinitely."""
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_pylist()
    while True:
        for chunk in chunk_slices(texts):
            for features, label in zip(
                _extract_features(texts[chunk], config), labels[chunk]
            ):
                buckets, counts = np.unique(
                    features.astype(np.int32), return_counts=True
                )
                yield buckets, (counts / max(len(features), 1)).astype(
                    np.float32
                ), label
