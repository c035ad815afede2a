"""Pack documents in order into training sequences, preferring to split at document or sentence boundaries."""

import re
from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from tillbook.llm.texts import TextBatch, map_text_batches, lengths_to_offsets
from tillbook.llm.tokenizing import Tokenizer, ids_as_binary

# Splits are optimized per batch of this size. The last sequence of each batch may be only partly filled.
STRETCH_BYTES = 2 * 1024 * 1024
SEQUENCE_BITS = 32
ROWS_PER_PARTITION = 2**33
SENTENCE_END = re.compile(r"""[.!?]["')\]]*$""")
LINE_END = re.compile(r"[\n。！？]$")


class SplitPenalties(NamedTuple):
    """Penalties, in padding tokens, for splitting a document between sentences and mid-sentence."""

    between_sentences: int = 16
    truncation: int = 128


def find_optimal_splits(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the splits, from the first of ``positions`` to the last, that minimize padding plus penalties.

    A sequence from position i to j needs ``window - (j - i)`` padding tokens. The total length is the
    same on every path, so each sequence costs ``window`` plus the penalty at its end, and its best start
    is the lowest-cost position within the window. A monotonic queue keeps that position at the front.
    """
    queue = deque([(0, positions[0], 0)])
    predecessors = [0] * len(positions)
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += window + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


class _SequencePacker:
    """Packs the batches of one partition, assigning consecutive sequence ids across batches."""

    def __init__(
        self, tokenizer: Tokenizer, window: int, end_id: int, penalties: SplitPenalties
    ):
        self._tokenizer = tokenizer
        self._window = window
        self._end_id = end_id
        self._penalties = penalties
        tokens = tokenizer.vocabulary()
        tokens += [""] * (end_id + 1 - len(tokens))
        self._ends_line = np.array([bool(LINE_END.search(token)) for token in tokens])
        self._may_end_sentence = self._ends_line | [
            bool(SENTENCE_END.search(token)) for token in tokens
        ]
        self._starts_word = np.array([token.startswith(" ") for token in tokens])
        self._next_sequence: int | None = None

    def _allowed_cuts(
        self, ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[list[int], list[int]]:
        candidates = np.flatnonzero(self._may_end_sentence[ids[:-1]])
        sentence_ends = (
            candidates[
                self._ends_line[ids[candidates]]
                | self._starts_word[ids[candidates + 1]]
            ]
            + 1
        )
        boundaries = np.union1d(doc_offsets, sentence_ends)
        # Allow long sentences to be split every sixteenth of a window, so a valid split always exists.
        stride = max(self._window // 16, 1)
        extra_splits = (np.diff(boundaries) - 1) // stride
        steps = (
            np.arange(extra_splits.sum())
            - np.repeat(lengths_to_offsets(extra_splits)[:-1], extra_splits)
            + 1
        )
        positions = np.sort(
            np.concatenate(
                [boundaries, np.repeat(boundaries[:-1], extra_splits) + steps * stride]
            )
        )
        penalties = np.full(len(positions), self._penalties.truncation)
        penalties[np.searchsorted(positions, boundaries)] = (
            self._penalties.between_sentences
        )
        penalties[np.searchsorted(positions, doc_offsets)] = 0
        return positions.tolist(), penalties.tolist()

    def __call__(
        self, texts: TextBatch, doc_ids: pa.Array, row_numbers: pa.Array
    ) -> list:
        ids, offsets = self._tokenizer.encode(texts)
        ids = np.insert(ids, offsets[1:], self._end_id)
        offsets = offsets + np.arange(len(offsets))
        splits = np.array(
            find_optimal_splits(*self._allowed_cuts(ids, offsets), self._window)
        )
        segment_offsets = np.union1d(offsets, splits)
        starts = segment_offsets[:-1]
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        seq_idx = np.searchsorted(splits, starts, "right") - 1
        if self._next_sequence is None:
            # Spark assigns row ids to an in-memory table before partitioning it, so its partitions differ in
            # their first row number. For any other table they differ in the partition id.
            self._next_sequence = (
                sum(divmod(row_numbers[0].as_py(), ROWS_PER_PARTITION)) << SEQUENCE_BITS
            )
        first_sequence_id, self._next_sequence = (
            self._next_sequence,
            self._next_sequence + len(splits) - 1,
        )
        return [
            doc_ids.take(doc_idx),
            row_numbers.take(doc_idx),
            starts - offsets[doc_idx],
            np.diff(segment_offsets),
            np.diff(offsets)[doc_idx],
            first_sequence_id + seq_idx,
            starts - splits[seq_idx],
            ids_as_binary(ids, segment_offsets),
        ]


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    window: int = 1024,
    end_id: int = 0,
    penalties: SplitPenalties = SplitPenalties(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``window`` tokens.

    Returns one row per document segment: the document id, ``row_no``, the segment's ``start`` and
    ``length`` within ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and ``token_ids``
    as little-endian unsigned 32-bit integers. There is no shuffle and row order is preserved within each
    partition, so sort first if another order is needed. Sequence ids increase in that order, with a gap
    after each partition.

    Null or empty text yields only the end id, and long text spans multiple sequences. Duplicate rows are
    each packed with a distinct ``row_no``; null ids stay null. Ties between splits go to the later one.
    Other columns are ignored, and empty input returns no rows.
    """
    if window < 1 or min(penalties) < 0:
        raise ValueError(
            "The window must be positive, and penalties must not be negative"
        )
    schema = (
        f"`{id_column}` {docs.select(id_column).dtypes[0][1]}, row_no long, start long, length long, "
        "doc_tokens long, sequence_id long, offset long, token_ids binary"
    )
    packer = _SequencePacker(tokenizer, window, end_id, penalties)
    return map_text_batches(
        docs,
        packer,
        schema,
        text,
        id_column,
        monotonically_increasing_id(),
        batch_bytes=STRETCH_BYTES,
    )
