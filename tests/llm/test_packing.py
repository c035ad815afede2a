"""Tests that sequence packing preserves all tokens in order and finds minimum-cost split points."""

import zlib
from functools import cache
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCS, make_doc, documents, generate_text
from tests.support import get_physical_plan
from tillbook.llm import packing, queries
from tillbook.llm.tokenizing import Tokenizer, tokenizer_path


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(tokenizer_path(queries.PACKING_VOCABULARY))


def check_and_get_sequence_lengths(
    pieces: list, docs: list[dict], reference_tokenizer
) -> list[int]:
    """Check that the ordered pieces reconstruct the documents, and return each sequence's token count."""
    pieces_by_row = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.row_no)
    ]
    for row, doc_pieces in zip(docs, pieces_by_row, strict=True):
        ids = [
            *reference_tokenizer.encode(
                row["text"] or "", add_special_tokens=False
            ).ids,
            0,
        ]
        assert (
            np.frombuffer(
                b"".join(piece.token_ids for piece in doc_pieces), "<u4"
            ).tolist()
            == ids
        )
        assert [piece.start for piece in doc_pieces] + [len(ids)] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]
        assert {(piece.doc_id, piece.doc_tokens) for piece in doc_pieces} == {
            (row["doc_id"], len(ids))
        }
    sequence_lengths = {}
    for piece in pieces:
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    return list(sequence_lengths.values())


def test_packing_is_lossless_with_low_padding_and_whole_sentences(spark, library):
    docs = [
        make_doc(i, generate_text(i, 1 + i * 37 % 900)) for i in range(80)
    ] + EDGE_CASE_DOCS
    result_df = queries.packed_pieces(documents(spark, docs))
    assert "Exchange" not in get_physical_plan(result_df)
    pieces = sorted(
        result_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    lengths = check_and_get_sequence_lengths(pieces, docs, library)
    assert max(lengths) <= 1024 and sum(lengths) >= 0.97 * 1024 * len(lengths)
    assert all(piece.ids_crc32 == zlib.crc32(piece.token_ids) for piece in pieces)
    last_ids = {int.from_bytes(piece.token_ids[-4:], "little") for piece in pieces} - {
        0
    }
    assert {library.decode([token]) for token in last_ids} <= {".", "\n"}


@pytest.mark.parametrize("window", [1, 40])
def test_splits_oversized_sentences_and_packs_batches_separately(
    spark, library, monkeypatch, window
):
    monkeypatch.setattr(packing, "STRETCH_BYTES", 500)
    docs = [make_doc(i, "and on " * (10 * i)) for i in range(12)]
    tokenizer = Tokenizer(tokenizer_path(queries.PACKING_VOCABULARY))
    pieces = (
        packing.pack_documents(documents(spark, docs), tokenizer, window)
        .coalesce(1)
        .collect()
    )
    assert max(check_and_get_sequence_lengths(pieces, docs, library)) == window


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 3, 25])),
        min_size=1,
        max_size=25,
    )
)
def test_splits_minimize_padding_plus_penalties(segments):
    positions = [0, *accumulate(length for length, _ in segments)]
    penalties = dict(
        zip(positions, [0, *(penalty for _, penalty in segments)], strict=True)
    )

    def sequence_cost(start: int, end: int) -> float:
        return 10 - (end - start) + penalties[end] if 0 < end - start <= 10 else np.inf

    @cache
    def min_cost_from(start: int) -> float:
        return min(
            (
                sequence_cost(start, end) + min_cost_from(end)
                for end in positions
                if end > start
            ),
            default=0,
        )

    splits = packing.find_optimal_splits(positions, list(penalties.values()), 10)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert sum(
        sequence_cost(*sequence) for sequence in pairwise(splits)
    ) == min_cost_from(0)
