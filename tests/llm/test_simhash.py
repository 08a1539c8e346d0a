"""Tests comparing SimHash fingerprints and connected components with brute-force results."""

import random
import re

import pytest
import xxhash

from orderflow.llm import queries
from orderflow.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    spanning_edges,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_column,
    make_documents,
    prose,
    table,
)
from tests.support import values


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "a B\x0bc",
        "É é\u00a0x y z",
        "a a a a a a b",
        prose(1, 5_000),
    ]
    fingerprints = collect_column(
        near_duplicate_groups(make_documents(spark, texts)), "fingerprint"
    )
    assert [value % 2**64 for value in fingerprints] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("distance", "count", "cell_rows"), [(4, 1, 8), (4, 10**8, 512), (0, 1, 8)]
)
def test_spanning_edges_give_same_components_as_all_pairs(
    strained_spark, distance, count, cell_rows
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(100)] + [0]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    dense_cluster = [fingerprints[0] ^ rng.getrandbits(14) for _ in range(150)]
    same_popcount = [
        sum(rng.choice([1, 2]) << 2 * n for n in range(32)) for _ in range(40)
    ]
    signed = {
        value - (value >> 63 << 64)
        for value in fingerprints + dense_cluster + same_popcount
    }

    fingerprints_df = table(strained_spark, zip(signed), "fingerprint bigint")
    edges = values(spanning_edges(fingerprints_df, count, distance, cell_rows))
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_pairs_within_distance(signed, distance)
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = prose("copied", 300)
    rows = [
        (7, text),
        (3, text + " more"),
        (None, text),
        (None, "alone"),
        (5, None),
        (6, ""),
    ]
    docs = table(
        spark,
        [*rows, (9, "twice", "a"), (9, "twice", "a"), (9, "other")],
        DOCUMENTS_SCHEMA,
    )
    assert values(drop_near_duplicates(docs), "doc_id") == [
        (3,),
        (5,),
        (9,),
        (9,),
        (None,),
    ]
    assert (None, 3) in values(near_duplicate_groups(docs), "doc_id", "component_id")


def test_sample_document_groups_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = values(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in docs}
    components = find_connected_components(
        fingerprints.values(), find_pairs_within_distance(fingerprints.values(), 4)
    )
    assert values(queries.simhash_groups(spark, data_dir)) == [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
