"""Golay blocking keys miss no near-duplicate pairs, and dense clusters and long chains are grouped correctly."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    ascii_lower,
    components,
    make_doc,
    generate_text,
    split_on_whitespace,
    write_documents,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, rows
from tillbook.llm.components import connected_components
from tillbook.llm.golay import GolayKeyGenerator
from tillbook.llm.queries import simhash_duplicates
from tillbook.llm.simhash import build_fingerprint_edges
from tillbook.session import settings


def reference_simhash(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def brute_force_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def flip_random_bits(
    rng: random.Random, value: int, bit_positions: range, count: int
) -> int:
    return (
        (value ^ sum(1 << bit for bit in rng.sample(bit_positions, count))) + 2**63
    ) % 2**64 - 2**63


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    docs = [
        make_doc(i, f"{generate_text(i % 8, 300)} {generate_text(100 + i, i % 5)}")
        for i in range(160)
    ]
    docs += [
        *EDGE_CASE_DOCS,
        make_doc(950, "Two  WORDS"),
        make_doc(951, "two\nwords"),
        make_doc(952, generate_text(906)),
    ]
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    groups = components(len(docs), brute_force_pairs(fingerprints, 2))
    assert len(set(groups)) < len(set(fingerprints))
    expected = [
        (
            doc["doc_id"],
            f"{fingerprint:016x}",
            min({docs[i]["doc_id"] for i in group} - {None}, default=None),
        )
        for doc, fingerprint, group in zip(docs, fingerprints, groups, strict=True)
    ]
    assert_same_rows(
        simhash_duplicates(spark, write_documents(tmp_path, docs)).drop("kept"),
        expected,
    )


@pytest.mark.parametrize("distance", range(9))
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    rng = random.Random(distance)
    key_generator = GolayKeyGenerator(distance)
    for _ in range(300):
        fingerprint = rng.getrandbits(64) - 2**63
        left_keys, right_keys = (
            key_generator(np.array([x]))[0]
            for x in (
                fingerprint,
                flip_random_bits(rng, fingerprint, range(64), distance),
            )
        )
        assert set(left_keys) & set(right_keys)


def test_keys_of_random_fingerprints_rarely_collide():
    keys, _ = GolayKeyGenerator(2)(
        np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)
    )
    assert len(keys) <= 16 * 10_000 and len(keys) - len(set(keys.tolist())) < 100


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_dense_cluster_components_match_brute_force(spark, distance):
    rng = random.Random(0)
    fingerprints = sorted(
        {
            flip_random_bits(rng, 0, range(0, 64, 3), rng.randint(3, 7))
            for _ in range(250)
        }
    )
    edges = rows(
        build_fingerprint_edges(
            spark.createDataFrame([(x,) for x in fingerprints], "node long"), distance
        )
    )
    actual = components(
        len(fingerprints),
        [
            (fingerprints.index(left), fingerprints.index(right))
            for left, right in edges
        ],
    )
    assert actual == components(
        len(fingerprints), brute_force_pairs(fingerprints, distance)
    )


def test_finds_components_that_span_partitions(spark):
    chain = random.Random(0).sample(range(-15, 15), 30)
    edges = [
        *zip(chain, chain[1:]),
        *[(200, spoke) for spoke in range(100, 140)],
        (7_000, 7_000),
    ]
    with settings(spark, LARGE_DATA_CONF):
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long").repartition(4)
        )
    assert dict(rows(components_df)) == dict.fromkeys(
        range(-14, 15), -15
    ) | dict.fromkeys([*range(101, 140), 200], 100)
