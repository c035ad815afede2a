"""Tests that chunk deduplication removes duplicate passages at any position and preserves all other text."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_doc,
    documents,
    generate_text,
    write_documents,
)
from tests.support import assert_same_rows
from tillbook.llm.chunk_dedup import (
    GEAR_TABLE,
    split_into_chunks,
    compute_gear_hashes,
    remove_repeated_passages,
)
from tillbook.llm.queries import repeated_passages
from tillbook.llm.texts import TextBatch

PASSAGES = [generate_text(5_000 + i, 51) for i in range(60)]
COMMON_PASSAGE = generate_text(6_000, 200)
# Each short passage appears in three documents, and the long passage in twenty.
OVERLAPPING_TEXTS = [
    f"é😀 {generate_text(i, 20 + i)} {PASSAGES[i % 60]} {generate_text(1_000 + i)}"
    for i in range(180)
]
OVERLAPPING_TEXTS += [
    f"{generate_text(i, i)} {COMMON_PASSAGE}" for i in range(180, 200)
]
CLEAN_DOCS = (
    [make_doc(i, generate_text(i)) for i in range(300, 340)]
    + EDGE_CASE_DOCS
    + [make_doc(None, COMMON_PASSAGE)]
)
COPY = make_doc(400, generate_text(300))
TWICE = make_doc(401, f"{generate_text(401)} and again {generate_text(401)}")


def get_chunk_bytes(*texts: str) -> list[bytes]:
    batch = TextBatch(pa.array(texts))
    chunks = split_into_chunks(batch, reach=3)
    return [
        batch.raw[start:end]
        for start, end in zip(chunks.starts, chunks.ends, strict=True)
    ]


def test_gear_hash_matches_bytewise_rolling_hash():
    data, expected = generate_text(1).encode(), [0]
    for byte in data:
        expected.append(((expected[-1] << 1) + int(GEAR_TABLE[byte])) % 2**16)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]


def test_chunking_is_lossless_and_independent_of_batching():
    texts = [
        generate_text(1),
        "",
        "short",
        "日本語の長い文には空白がありません。" * 9,
        generate_text(2),
    ]
    assert get_chunk_bytes(*texts) == [
        chunk for text in texts for chunk in get_chunk_bytes(text)
    ]
    assert [
        "".join(map(bytes.decode, get_chunk_bytes(text))) for text in texts
    ] == texts


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(1, 2_000)
    changed = Counter(get_chunk_bytes(text)) - Counter(
        get_chunk_bytes(f"{text[:5_000]}something new{text[5_000:]}")
    )
    assert 1 <= changed.total() <= 4


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory) -> list:
    docs = [
        *(make_doc(*pair) for pair in enumerate(OVERLAPPING_TEXTS)),
        *CLEAN_DOCS,
        COPY,
        TWICE,
    ]
    return repeated_passages(
        spark, write_documents(tmp_path_factory.mktemp("passages"), docs[::-1])
    ).collect()


def test_keeps_only_first_occurrence_of_passage(found):
    by_id = {row.doc_id: row for row in found}
    for doc_id, text in enumerate(OVERLAPPING_TEXTS):
        row, passage = by_id[doc_id], (
            PASSAGES[doc_id % 60] if doc_id < 180 else COMMON_PASSAGE
        )
        assert row.repeated_chars > 0
        if doc_id < 60 or doc_id == 180:
            assert row.text == text
        else:
            ((start, end),) = row.removed_spans
            assert (
                text[start:end].strip() in passage
                and row.text == text[:start] + text[end:]
            )
    assert by_id[199].removed_chars > 0.9 * len(COMMON_PASSAGE)


def test_removes_exact_duplicates_and_repeats_within_document(found):
    by_id = {row.doc_id: row for row in found}
    assert by_id[400].text == ""
    assert by_id[401].text.startswith(generate_text(401)) and by_id[
        401
    ].removed_chars > 0.7 * len(generate_text(401))


def test_clean_documents_are_unchanged(found):
    clean_ids = {row["doc_id"] for row in CLEAN_DOCS}
    actual = [
        (row.doc_id, row.text, row.removed_chars)
        for row in found
        if row.doc_id in clean_ids
    ]
    assert_same_rows(
        actual, [(row["doc_id"], row["text"] or "", 0) for row in CLEAN_DOCS]
    )


def get_window_spans(text: str, n_words: int = 51) -> list[tuple[int, int]]:
    spans = [word.span() for word in re.finditer(r"\S+", text)]
    return [(first[0], last[1]) for first, last in zip(spans, spans[n_words - 1 :])]


def assert_duplicate_windows_removed(spark, texts: list[str]) -> None:
    """Assert that each text has a duplicate 51-word window, is flagged, and has every later occurrence cut."""
    docs = documents(spark, [make_doc(*pair) for pair in enumerate(texts)])
    counts = Counter(
        text[start:end] for text in texts for start, end in get_window_spans(text)
    )
    seen = set()
    for text, row in zip(
        texts, remove_repeated_passages(docs).orderBy("doc_id").collect(), strict=True
    ):
        assert (
            any(counts[text[start:end]] > 1 for start, end in get_window_spans(text))
            and row.repeated_chars > 0
        )
        for start, end in get_window_spans(text):
            assert text[start:end] not in seen or any(
                span.start < end and start < span.end for span in row.removed_spans
            )
            seen.add(text[start:end])
        assert (
            row.deduplicated_text[:40] == text[:40]
            and row.deduplicated_text[-40:] == text[-40:]
        )


@pytest.mark.parametrize("unit", ["the", "buy now", "on and off"])
def test_detects_repeated_phrases_regardless_of_length_and_context(spark, unit):
    # Synthetic spam, with the starting word of the repeated phrase shifted in each text.
    runs = [
        " ".join((unit.split() * 300)[i:][:n_words])
        for i, n_words in enumerate([51, 252, 52, 53, 120, 51])
    ]
    assert_duplicate_windows_removed(
        spark,
        [
            f"{generate_text(i, 20)} {run} {generate_text(50 + i, 20)}"
            for i, run in enumerate(runs)
        ],
    )


def test_inner_chunks_do_not_exceed_window_size():
    for text in (generate_text(1, 5_000), "ha " * 500):
        assert (
            0
            < max(
                len(chunk.split())
                for chunk in get_chunk_bytes(f"{generate_text(2)} {text}")[1:]
            )
            <= 13
        )


def generate_numeric_text(seed: int, upper_bound: int) -> str:
    return " ".join(map(str, random.Random(seed).choices(range(upper_bound), k=51)))


@pytest.mark.parametrize("below", [10, 100])
def test_detects_duplicate_passages_of_short_words(spark, below):
    texts = [
        f"{generate_text(i, 20)} {generate_numeric_text(i % 200, below)} {generate_text(500 + i, 20)}"
        for i in range(400)
    ]
    assert_duplicate_windows_removed(spark, texts)


def test_unrelated_numeric_texts_are_not_flagged_despite_shared_chunks(spark):
    docs = documents(
        spark, [make_doc(i, generate_numeric_text(i, 10)) for i in range(2_000)]
    )
    assert remove_repeated_passages(docs).filter("repeated_chars > 0").isEmpty()
