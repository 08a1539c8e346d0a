"""Made-up benchmark items, planted whole and edited."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from orderflow.llm import queries
from orderflow.llm.decontamination import (
    MATCHES_COLUMN,
    MatchConfig,
    RandomWalkHasher,
    closest_passage,
    closest_passage_near,
    find_benchmark_items,
    with_overlapping_chunks,
)
from tests.llm.corpus import collect_column, make_documents, prose, table, words

BENCHMARK_ITEMS = [words(f"item {n}", length) for n, length in enumerate(range(8, 108))]


def search(spark, texts, items=BENCHMARK_ITEMS, **options):
    rows = [(item_id, item and " ".join(item)) for item_id, item in enumerate(items)]
    benchmark = table(spark, rows * 2, "item_id bigint, text string")
    return collect_column(
        find_benchmark_items(make_documents(spark, texts), benchmark, **options),
        MATCHES_COLUMN,
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    row[i] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_word != right_word),
                )
            )
    return row[-1]


@settings(database=None, deadline=None)
@given(
    *[strategies.lists(strategies.integers(0, 2), max_size=size) for size in (6, 12)]
)
def test_closest_passage_matches_brute_force(item, text):
    spans = itertools.combinations_with_replacement(range(len(text) + 1), 2)
    edits, start, end = closest_passage(np.array(item), np.array(text))
    assert edits == min(edit_distance(item, text[a:b]) for a, b in spans)
    assert edits == edit_distance(item, text[start:end])


def test_verifies_distant_hits_separately_and_returns_earliest_best_match():
    item = np.arange(1, 11)
    text = np.zeros(5_000, int)
    for start in (0, 1_000, 3_000, 4_990):
        text[start : start + 10] = item
    text[4] = 99
    assert closest_passage_near(item, text, np.array([1])) == (1, 0, 10)
    assert closest_passage_near(item, text, np.array([4_990, 2_998, 1])) == (
        0,
        3_000,
        3_010,
    )
    assert closest_passage_near(item, text, np.arange(5_000)) == closest_passage(
        item, text
    )


def test_recall_is_near_target_at_max_edits(spark):
    rng, texts = random.Random(1), []
    for doc_id, item in enumerate(BENCHMARK_ITEMS * 4):
        edited = list(item)
        for _ in range(MatchConfig().max_edits(len(item))):
            i, (removed, added) = rng.randrange(len(edited)), rng.choice(
                [(1, 1), (1, 0), (0, 1)]
            )
            edited[i : i + removed] = [f"typo{i}"] * added
        texts.append(
            " ".join([*words(doc_id, 30), *edited, *words(-doc_id, doc_id % 3 * 20)])
        )
    matched_ids = [
        [match.item_id for match in matches] for matches in search(spark, texts)
    ]
    assert (
        np.mean(
            [ids == [n % len(BENCHMARK_ITEMS)] for n, ids in enumerate(matched_ids)]
        )
        >= 0.96
    )


@pytest.mark.parametrize("length", [150, 500, 5_000])
def test_long_items_match_exact_and_edited_but_not_partial_copies(spark, length):
    rng = random.Random(length)
    item = words("long", length)
    max_edits = MatchConfig().max_edits(length)
    # Inject synthetic typos.
    passages = [item, ["typo"] * max_edits + item[max_edits:]]
    for _ in range(8):
        edited = list(item)
        for i in sorted(rng.sample(range(length), max_edits), reverse=True):
            removed, added = rng.choice([(1, 1), (1, 0), (0, 1)])
            edited[i : i + removed] = ["typo"] * added
        passages.append([*words("before", 300), *edited, *words("after", 40)])
    passages += [
        BENCHMARK_ITEMS[5],
        item[: length // 2],
        ["typo"] * (max_edits + 1) + item[max_edits + 1 :],
    ]
    results = search(spark, map(" ".join, passages), [item, BENCHMARK_ITEMS[5]])
    assert results[0] == [(0, 0, 0, len(" ".join(item)))]
    assert results[1][0].edits == max_edits
    assert [[match.item_id for match in matches] for matches in results] == [
        [0]
    ] * 10 + [[1], [], []]


def test_falls_back_to_exact_segments_when_random_walks_cannot_reach_recall(spark):
    item = BENCHMARK_ITEMS[32]
    # Inject synthetic typos.
    text = " ".join("typo" if i % 5 in (1, 3) else word for i, word in enumerate(item))
    config = MatchConfig(max_edit_share=0.4, target_recall=1.0, sampled_steps=30)
    assert search(spark, [text], [item], matching=config) == [[(0, 16, 0, len(text))]]


@pytest.mark.parametrize("block_bytes", [8 << 20, 15_000])
def test_locates_matches_ignoring_case_and_punctuation(spark, block_bytes):
    uppercase_item = ",\n".join(BENCHMARK_ITEMS[5]).upper()
    texts = [" ".join(item) for item in BENCHMARK_ITEMS] + [
        f"{prose(1, 20_000)} “{uppercase_item}”"
    ]
    *exact_matches, (match,) = search(spark, texts, block_bytes=block_bytes)
    assert exact_matches == [
        [(n, 0, 0, len(text))] for n, text in enumerate(texts[:-1])
    ]
    assert (match.item_id, texts[-1][match.start : match.end]) == (5, uppercase_item)


def test_large_benchmark_gives_same_matches_without_collecting_text_to_driver(
    strained_spark, monkeypatch
):
    items = [
        *BENCHMARK_ITEMS[::9],
        BENCHMARK_ITEMS[9],
        words("long", 400),
        ["lone"],
        BENCHMARK_ITEMS[3][:3],
        None,
    ]
    # Inject synthetic typos.
    texts = [
        " ".join([prose("lead", 2), item[0], "typo", *item[1:]]) for item in items[:-1]
    ]
    texts += [
        texts[0],
        " ".join(BENCHMARK_ITEMS[3] + BENCHMARK_ITEMS[18]),
        prose("clean", 9),
        "",
        None,
    ]
    expected = search(strained_spark, texts, items)
    assert sum(map(bool, expected)) >= 15

    def forbid_string_columns(action):
        def wrapper(df):
            assert "string" not in dict(df.dtypes).values()
            return action(df)

        return wrapper

    dataframe_cls = type(strained_spark.range(1))
    for name in ("collect", "toLocalIterator", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, forbid_string_columns(getattr(dataframe_cls, name))
        )
    assert search(strained_spark, texts, items, block_bytes=1_000) == expected


def test_ignores_partial_and_reordered_items_but_matches_complete_short_item(spark):
    item = BENCHMARK_ITEMS[40]
    texts = [" ".join(part) for part in (item[:24], item[24:], sorted(item), item[:3])]
    short_item_matches = [(1, 0, 0, len(texts[3]))]
    results = search(spark, [*texts, "", None], [item, item[:3], None])
    assert results == [short_item_matches, [], [], short_item_matches, [], []]
    assert search(spark, texts, []) == [[]] * 4


def test_short_items_require_exact_match(spark):
    items = [[f"w{length}x{i}" for i in range(length)] for length in range(1, 8)]
    copies = [" ".join(item) for item in items]
    # Inject synthetic typos. The last two texts contain an item only if concatenated.
    near_misses = [" ".join([*item[:-1], "typo"]) for item in items] + items[1]
    results = search(spark, copies + near_misses, [*items, ["?!"]])
    assert (
        results == [[(n, 0, 0, len(text))] for n, text in enumerate(copies)] + [[]] * 9
    )


def test_single_word_surrounded_by_punctuation_is_not_a_chunk(spark):
    item = " ".join([*BENCHMARK_ITEMS[10], *"}" * 20, "end", *"}" * 20])
    benchmark = with_overlapping_chunks(
        table(spark, [(1, item)], "item_id bigint, text string")
    )
    results = collect_column(
        find_benchmark_items(make_documents(spark, [item, "The end."]), benchmark),
        MATCHES_COLUMN,
    )
    assert list(map(bool, results)) == [True, False]


def test_overlapping_chunks_match_excerpts_at_any_offset(spark):
    item = BENCHMARK_ITEMS[40]
    texts = [
        f"{prose(i, 3)} {' '.join(item[i : i + 13])} {prose(-i, 3)}" for i in range(36)
    ]
    benchmark = table(
        spark, [(1, " ".join(item)), (2, None)], "item_id bigint, text string"
    )
    docs = make_documents(spark, [*texts, " ".join(item[:9])])
    results = collect_column(
        find_benchmark_items(docs, with_overlapping_chunks(benchmark)), MATCHES_COLUMN
    )
    assert list(map(bool, results)) == [True] * 36 + [False]


def test_higher_recall_needs_more_repetitions_and_unreachable_recall_raises():
    low_recall_hasher, high_recall_hasher = (
        RandomWalkHasher.reaching_recall(40, MatchConfig(target_recall=r))
        for r in (0.5, 0.99)
    )
    assert low_recall_hasher.coins.shape[1] < high_recall_hasher.coins.shape[1]
    with pytest.raises(ValueError, match="recall"):
        RandomWalkHasher.reaching_recall(
            40, MatchConfig(max_edit_share=0.6, sampled_steps=30)
        )


def test_detects_all_contaminated_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    items = collect_column(
        queries.read_table(spark, data_dir, "benchmark"), "text", "item_id"
    )
    texts = collect_column(queries.read_table(spark, data_dir, "documents"), "text")
    normalized_texts = ["".join(text.lower().split()) for text in texts]
    expected = [
        any("".join(item.lower().split()) in text for item in items)
        for text in normalized_texts
    ]
    assert any(expected)
    assert (
        collect_column(queries.benchmark_leaks(spark, data_dir), "contaminated")
        == expected
    )
