"""Tests that source mixing is deterministic and meets its target proportions throughout the output."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_doc,
    documents,
    generate_text,
    split_on_whitespace,
    write_documents,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, get_physical_plan, rows
from tillbook.llm.mixing import mix_sources, build_source_schedule
from tillbook.llm.queries import source_mix
from tillbook.session import settings

DOCS = [
    make_doc(i, generate_text(i, 5 + i * 7 % 90), source="aaabbcd"[i % 7])
    for i in range(140)
]


def expected_targets(sizes: Counter) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, remaining, targets = (
        {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)},
        sizes.total(),
        {},
    )
    while True:
        shares = {
            name: Fraction(remaining * weight, sum(weights.values()))
            for name, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def test_sources_meet_targets_with_at_most_three_epochs_per_document(spark, tmp_path):
    docs, sizes = DOCS + EDGE_CASE_DOCS, Counter()
    for row in docs:
        sizes[row["source"]] += len(split_on_whitespace(row["text"]))
    targets = {name: float(target) for name, target in expected_targets(sizes).items()}
    result_df = source_mix(spark, write_documents(tmp_path, docs))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    actual = result_df.collect()
    assert_same_rows(
        [row[:4] for row in actual],
        [
            (
                row["doc_id"],
                len(split_on_whitespace(row["text"])),
                sizes[row["source"]],
                targets[row["source"]],
            )
            for row in docs
        ],
    )
    assert all(0 <= row.taken <= 3 * row.size for row in actual)
    sampled_words = {
        name: sum(row.taken for row in actual if row.source == name) for name in sizes
    }
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_schedule_matches_van_der_corput_sequence(spark):
    shares = [(1, 0, 700), (2, 700, 701), (3, 701, 1100)]
    points = [int(f"{i:011b}"[::-1], 2) for i in range(2048)]
    order = [
        source
        for point in points
        for source, low, high in shares
        if low <= point < high
    ]
    expected = [
        (slot, source, order[:slot].count(source)) for slot, source in enumerate(order)
    ]
    shares_df = spark.createDataFrame(shares, "source_no long, low long, high long")
    assert_same_rows(build_source_schedule(shares_df, 1100), expected)
    assert all(
        abs(block - slot * 700 / 1100) < 3
        for slot, source, block in expected
        if source == 1
    )


def test_blocks_are_full_and_independent_of_partitioning(spark):
    def collect_pieces(docs):
        mix = mix_sources(docs, {"a": 1, "b": 3}, total_words=4000, block_words=50)
        return sorted(
            rows(
                mix.pieces.select(
                    "slot", "offset", "n_words", "id", "epoch", "first_word"
                )
            )
        )

    pieces = collect_pieces(documents(spark, DOCS))
    words_per_slot = defaultdict(int)
    for slot, offset, n_words, *_ in pieces:
        assert offset == words_per_slot[slot]
        words_per_slot[slot] += n_words
    assert words_per_slot == dict.fromkeys(range(80), 50)
    assert Counter(DOCS[piece[3]]["source"] for piece in pieces if piece[1] == 0) == {
        "a": 20,
        "b": 60,
    }
    with settings(spark, LARGE_DATA_CONF):
        assert collect_pieces(documents(spark, DOCS[::-1]).repartition(3)) == pieces
