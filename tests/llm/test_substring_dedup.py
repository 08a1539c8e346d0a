"""Tests for substring deduplication using repeated spans of synthetic sentences."""

import random

from orderflow.llm import queries, substring_dedup
from orderflow.llm.substring_dedup import SpanRule, remove_repeated_spans
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_column,
    make_documents,
    prose,
    table,
    words,
)
from tests.support import values

SHARED_PASSAGE = prose("shared", 7)


def test_sentence_span_removal_matches_brute_force(strained_spark):
    rng = random.Random(2)
    sentence_pool = [prose(n, 1, length=n + 1) for n in range(7)]
    corpus = [rng.choices(sentence_pool, k=rng.randrange(12)) for _ in range(150)]
    seen, expected = set(), []
    for sentences in corpus:
        duplicate_indices = set()
        for start in range(len(sentences) - 2):
            if (span := tuple(sentences[start : start + 3])) in seen:
                duplicate_indices |= {start, start + 1, start + 2}
            seen.add(span)
        expected.append(
            " ".join(
                text for i, text in enumerate(sentences) if i not in duplicate_indices
            )
        )

    docs = make_documents(strained_spark, map(" ".join, corpus)).repartition(7)
    deduped_df = remove_repeated_spans(
        docs, SpanRule(sentences=3, min_words=1, edge_words=None)
    )
    assert collect_column(deduped_df, "text") == expected


def test_keeps_first_occurrence_and_reports_removed_spans(spark):
    texts = [
        f"{SHARED_PASSAGE} End.",
        f"Café. {SHARED_PASSAGE}\nNext line.",
        SHARED_PASSAGE.replace(". ", ".\n\n"),
    ]
    deduped_df = remove_repeated_spans(make_documents(spark, texts))
    assert collect_column(deduped_df, "text") == [texts[0], "Café.\nNext line.", ""]
    assert collect_column(deduped_df, "removed_words") == [0, 56, 56]
    assert collect_column(deduped_df, "removed")[1] == [(6, 6 + len(SHARED_PASSAGE))]


def test_removes_mid_sentence_duplicate_and_preserves_surrounding_text(spark):
    texts = []
    for sentence_end in range(1, 51):
        passage = words(sentence_end, 51)
        passage[sentence_end - 1] += "."
        texts += [
            f"own{suffix} start {' '.join(passage)} end{suffix}." for suffix in "ab"
        ]
    deduped_df = remove_repeated_spans(make_documents(spark, texts))
    removed_counts = collect_column(deduped_df, "removed_words")
    assert not any(removed_counts[::2]) and min(removed_counts[1::2]) >= 25
    assert all(
        text[:4] + text[-5:] == "ownbendb."
        for text in collect_column(deduped_df, "text")[1::2]
    )


def test_removes_rewrapped_duplicate_without_sentence_boundaries(spark):
    texts = []
    for n in range(60):
        passage = words(n, 50 + 5 * n)
        lines = [" ".join(passage[i : i + 11]) for i in range(0, len(passage), 11)]
        texts += [" ".join([*words(f"a{n}", n), *passage]), "own " + "\n".join(lines)]
    deduped_df = remove_repeated_spans(make_documents(spark, texts).repartition(3))
    removed_counts = collect_column(deduped_df, "removed_words")
    deduped_texts = collect_column(deduped_df, "text")
    assert not any(removed_counts[::2]) and min(removed_counts[1::2]) >= 25
    assert all(
        text.startswith("own") and len(text.split()) <= 50
        for text in deduped_texts[1::2]
    )


def test_removes_rewrapped_duplicate_with_sentence_boundaries(spark):
    def make_duplicate_pair(seed, width):
        passage = prose(seed, 5, length=12).split()
        lines = [
            " ".join(passage[i : i + width]) for i in range(0, len(passage), width)
        ]
        return [" ".join(passage), "\n".join(lines)]

    standalone, embedded = [], []
    for width in range(1, 16):
        standalone += [
            *make_duplicate_pair(f"a{width}", width),
            *reversed(make_duplicate_pair(f"b{width}", width)),
        ]
        embedded += [
            f"own{n} {text} end{n}"
            for n, text in enumerate(make_duplicate_pair(f"c{width}", width))
        ]
    removed_counts = collect_column(
        remove_repeated_spans(make_documents(spark, standalone + embedded)),
        "removed_words",
    )
    assert removed_counts[: len(standalone)] == [0, 60] * 30
    assert not any(removed_counts[::2]) and min(removed_counts[1::2]) >= 48


def test_flags_all_sample_documents_with_fifty_word_repeats_without_false_positives(
    spark, data_root
):
    def find_docs_with_repeated_ngrams(texts, ngram_size):
        seen, doc_ids = set(), set()
        for doc_id, text in enumerate(texts):
            tokens = text.split()
            ngram_hashes = [
                hash(ngram)
                for ngram in zip(*(tokens[offset:] for offset in range(ngram_size)))
            ]
            prev_seen_count = len(seen)
            seen.update(ngram_hashes)
            if len(seen) < prev_seen_count + len(ngram_hashes):
                doc_ids.add(doc_id)
        return doc_ids

    data_dir = str(data_root / "sf0.01")
    texts = collect_column(queries.read_table(spark, data_dir, "documents"), "text")
    flags = collect_column(queries.deduplicated_texts(spark, data_dir), "has_repeats")
    flagged_ids = {doc_id for doc_id, has_repeats in enumerate(flags) if has_repeats}
    assert (
        set()
        < find_docs_with_repeated_ngrams(texts, 50)
        <= flagged_ids
        <= find_docs_with_repeated_ngrams(texts, SpanRule().min_words)
    )


def test_keeps_short_repeats_and_shared_sentence_prefixes(spark):
    boilerplate = "Thank you. You are welcome. See you soon. Bye."
    texts = [
        boilerplate,
        boilerplate,
        f"{SHARED_PASSAGE} The cat sat.",
        f"{SHARED_PASSAGE} The cat ran.",
    ]
    deduped_df = remove_repeated_spans(make_documents(spark, texts))
    assert collect_column(deduped_df, "text") == [*texts[:3], "The cat ran."]


def test_removes_duplicate_at_end_of_long_text(spark):
    text = f"{SHARED_PASSAGE} {prose('filler', 15_000)}"
    assert collect_column(
        remove_repeated_spans(make_documents(spark, [f"{text} {SHARED_PASSAGE}"])),
        "text",
    ) == [text]


def test_treats_duplicate_rows_as_one_document_and_orders_null_ids_last(spark):
    rows = [(None, SHARED_PASSAGE), (4, SHARED_PASSAGE), (4, SHARED_PASSAGE), (5, None)]
    deduped_df = remove_repeated_spans(
        table(spark, rows, DOCUMENTS_SCHEMA).repartition(4)
    )
    assert values(deduped_df, "doc_id", "text") == [
        (4, SHARED_PASSAGE),
        (4, SHARED_PASSAGE),
        (5, None),
        (None, ""),
    ]


def test_deduplicates_span_hashes_within_task_before_shuffle(spark):
    duplicate_docs = (
        spark.range(500)
        .selectExpr("id", "id AS digest", f"'{SHARED_PASSAGE}' AS text")
        .toArrow()
    )
    spans = substring_dedup._extract_span_occurrences(
        duplicate_docs.combine_chunks().to_batches()[0], SpanRule()
    )
    assert max(count["counts"].as_py() for count in spans["hash"].value_counts()) < 20
