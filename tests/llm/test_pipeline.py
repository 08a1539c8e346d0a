"""Tests for the five pipeline stages on a synthetic corpus with one injected case per stage."""

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_column,
    make_documents,
    prose,
    table,
)

BENCHMARK_ITEM = prose("benchmark item", 2)
SHARED_PASSAGE = prose("shared passage", 8)


def test_pipeline_removes_injected_cases_and_mixes_clean_documents(spark, tmp_path):
    clean = {doc_id: prose(doc_id, 60) for doc_id in range(80)} | {
        80: f"{prose(80, 60)} {SHARED_PASSAGE}"
    }
    toxic = {
        doc_id: f"Zorgish quuxhead. {prose(doc_id, 9)}" for doc_id in range(100, 125)
    }
    injected = {
        200: clean[1],
        201: clean[2].replace(". ", ".\n") + " More.",
        206: f"{prose(206, 60)} {SHARED_PASSAGE}",
        203: f"{prose(203, 60)} {BENCHMARK_ITEM}",
        204: f"{prose(204, 9)} You zorgish quuxhead!",
    }
    texts = clean | toxic | injected
    tables = {
        "documents": (
            [
                (doc_id, text, f"s{doc_id % 3}", len(text))
                for doc_id, text in texts.items()
            ],
            f"{DOCUMENTS_SCHEMA}, n_chars bigint",
        ),
        "labels": (
            [(n, int(n in toxic)) for n in clean | toxic],
            "doc_id bigint, toxic int",
        ),
        "benchmark": ([(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    mixed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = clean | {206: prose(206, 60)}
    assert {row.doc_id: row.text for row in mixed_rows}.items() <= expected.items()
    # The lowest-weight source is only partially sampled; the others are included in full.
    assert {row.doc_id for row in mixed_rows} >= {
        doc_id for doc_id in expected if doc_id % 3 != 1
    }
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert abs(len(mixed_rows) - 1.5 * len(expected)) <= 1


def test_filters_new_batch_with_model_trained_on_labelled_documents(spark, tmp_path):
    training_texts = [
        f"{'Zorgish quuxhead. ' * (n % 4 == 0)}{prose(n, 9)}" for n in range(120)
    ]
    make_documents(spark, training_texts).write.parquet(f"{tmp_path}/documents.parquet")
    labels = table(
        spark, [(n, int(n % 4 == 0)) for n in range(120)], "doc_id bigint, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    batch = make_documents(
        spark, [prose("new", 9), f"{prose('rude', 9)} You zorgish quuxhead!", None]
    )
    assert collect_column(
        corpus_pipeline.drop_toxic(spark, batch, str(tmp_path)), "doc_id"
    ) == [0, 2]
