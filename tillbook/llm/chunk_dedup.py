"""Deduplicate passages by detecting repeated runs of content-defined chunks.

A rolling gear hash is computed over the bytes, and a chunk starts at each word whose hash is the minimum in a
window of words. Boundaries therefore depend only on local content: a passage is split the same way at any
offset, and an insertion changes only adjacent chunks. Every window contains a boundary, so an oversized chunk
cannot mask a duplicate passage.
"""

import hashlib
from collections.abc import Iterable
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, count, when

from tillbook.llm.texts import (
    NOT_SPACE,
    TextBatch,
    map_text_batches,
    unique_column_name,
    with_text_metrics,
)

# Each step shifts the hash by one bit, so a 16-bit hash depends only on the last 16 bytes.
GEAR_WINDOW = 16
GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(512), "<u2")
# Characters with this UTF-8 lead byte or higher, such as Chinese and Japanese ones, each count as a word.
UNSPACED_SCRIPT_LEAD_BYTE = 0xE3

SPANS_TYPE = "array<struct<start: long, end: long>>"
RESULT_SCHEMA = f"n_chunks long, repeated_chars long, removed_chars long, removed_spans {SPANS_TYPE}, deduplicated_text string"


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at each byte, vectorized by recursive doubling."""
    hashes, span = GEAR_TABLE.take(data), 1
    while span < GEAR_WINDOW:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes


class Chunks(NamedTuple):
    """Byte offsets of the chunks and words in a batch. The chunks of text ``i`` start at index ``firsts[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    word_starts: np.ndarray


class _ChunkRuns(NamedTuple):
    """Ordered chunk runs, each with a two-part 96-bit digest. The runs of text ``i`` start at index ``firsts[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    digests: np.ndarray
    checks: np.ndarray


def split_into_chunks(texts: TextBatch, reach: int) -> Chunks:
    """Split before each word with the minimum gear hash, including ties, in any window of ``4 * reach + 1`` words."""
    in_word = texts.mask(NOT_SPACE)
    word_starts = (
        np.flatnonzero(
            (in_word[1:] > in_word[:-1])
            | (texts.bytes[1:] >= UNSPACED_SCRIPT_LEAD_BYTE)
        )
        + 1
    )
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(word_starts, texts.bounds))
    )
    has_full_window = word_starts >= texts.starts[rows] + GEAR_WINDOW
    candidates = word_starts[has_full_window]
    rows = rows[has_full_window]
    hashes = compute_gear_hashes(texts.bytes)[candidates - 1]
    window_size = 4 * reach + 1
    n_windows = max(len(candidates) - window_size + 1, 0)
    window_minima = np.minimum.reduce(
        [hashes[offset:][:n_windows] for offset in range(window_size)]
    )
    in_same_text = rows[:n_windows] == rows[window_size - 1 :]
    is_minimum = np.zeros(len(candidates), np.bool_)
    for offset in range(window_size):
        is_minimum[offset:][:n_windows] |= in_same_text & (
            hashes[offset:][:n_windows] == window_minima
        )
    boundaries = candidates[is_minimum]
    non_empty = texts.ends > texts.starts
    starts, ends = (
        np.sort(np.concatenate([boundaries, text_offsets[non_empty]]))
        for text_offsets in (texts.starts, texts.ends)
    )
    return Chunks(starts, ends, np.searchsorted(starts, texts.bounds), word_starts)


def _find_span_bounds(
    starts: np.ndarray, ends: np.ndarray, min_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each chunk, return the nearest chunk indices forward and backward that complete a span of ``min_size``."""
    return (
        np.searchsorted(ends, starts + min_size),
        np.searchsorted(starts, ends - min_size, "right") - 1,
    )


def _merged(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


class _Deduplicator(NamedTuple):
    reach: int
    min_bytes: int
    min_words: int

    def runs(self, texts: TextBatch, chunks: Chunks) -> _ChunkRuns:
        """Return the shortest runs starting or ending at each chunk that reach ``min_bytes`` or ``min_words``.

        Runs are hashed whole because a chunk may be a single word, which unrelated texts can share by chance.
        """
        chunk_indices = np.arange(len(chunks.starts))
        rows = np.repeat(np.arange(len(texts)), np.diff(chunks.firsts))
        by_bytes = _find_span_bounds(chunks.starts, chunks.ends, self.min_bytes)
        by_words = _find_span_bounds(
            *np.searchsorted(chunks.word_starts, [chunks.starts, chunks.ends]),
            self.min_words,
        )
        forward = np.minimum(by_bytes[0], by_words[0])
        backward = np.maximum(by_bytes[1], by_words[1])
        first = np.append(chunk_indices, np.minimum(backward, chunk_indices))
        last = np.append(np.maximum(forward, chunk_indices), chunk_indices)
        in_same_text = np.append(
            forward < chunks.firsts[rows + 1], backward >= chunks.firsts[rows]
        )
        encoded_pairs = np.sort((first * len(chunk_indices) + last)[in_same_text])
        first, last = np.divmod(
            encoded_pairs[np.diff(encoded_pairs, prepend=-1) > 0], len(chunk_indices)
        )
        starts = chunks.starts[first]
        ends = chunks.ends[last]
        contents = map(
            texts.raw.__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
        digests, checks = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, contents)), "<i8")
            .reshape(-1, 2)
            .T
        )
        return _ChunkRuns(
            starts,
            ends,
            np.searchsorted(starts, texts.bounds),
            digests.copy(),
            checks.astype("i4"),
        )

    def occurrences(self, texts: TextBatch, doc_ids: pa.Array) -> list:
        runs = self.runs(texts, split_into_chunks(texts, self.reach))
        return [
            runs.digests,
            runs.checks,
            doc_ids.take(np.repeat(np.arange(len(texts)), np.diff(runs.firsts))),
        ]

    def rewrite(
        self,
        texts: TextBatch,
        has_id: pa.Array,
        unique_digests: pa.Array,
        owned_digests: pa.Array,
    ) -> list:
        chunks = split_into_chunks(texts, self.reach)
        runs, results = self.runs(texts, chunks), []
        for row, (first, last) in enumerate(pairwise(runs.firsts.tolist())):
            text = texts.each[row]
            digests = runs.digests[first:last].tolist()
            row_unique_digests = set(
                unique_digests[row].values.to_numpy().tolist()
                if has_id[row].as_py()
                else digests
            )
            starts, ends = (
                (offsets[first:last] - texts.starts[row]).tolist()
                for offsets in (runs.starts, runs.ends)
            )
            run_spans = list(zip(starts, ends, strict=True))
            results.append(
                self._rewrite_one(
                    text,
                    run_spans,
                    digests,
                    row_unique_digests,
                    set(owned_digests[row].as_py()),
                )
            )
        return [np.diff(chunks.firsts), *zip(*results, strict=True)]

    def _rewrite_one(
        self,
        text: bytes,
        run_spans: list[tuple],
        digests: list[int],
        unique_digests: set,
        owned_digests: set,
    ) -> tuple:
        repeated_spans = _merged(
            compress(run_spans, [digest not in unique_digests for digest in digests])
        )
        if not repeated_spans:
            return 0, 0, [], text
        is_duplicate = []
        for digest in digests:
            is_duplicate.append(
                digest not in unique_digests and digest not in owned_digests
            )
            owned_digests.discard(digest)
        retained_parts = []
        removed_spans = []
        byte_offset = 0
        char_offset = 0
        for start, end in _merged(compress(run_spans, is_duplicate)):
            retained_parts.append(text[byte_offset:start])
            char_start = char_offset + len(retained_parts[-1].decode())
            char_offset = char_start + len(text[start:end].decode())
            byte_offset = end
            removed_spans.append((char_start, char_offset))
        repeated_chars = sum(
            len(text[start:end].decode()) for start, end in repeated_spans
        )
        removed_chars = sum(end - start for start, end in removed_spans)
        return (
            repeated_chars,
            removed_chars,
            removed_spans,
            b"".join([*retained_parts, text[byte_offset:]]),
        )


def remove_repeated_passages(
    docs: DataFrame,
    reach: int = 3,
    min_bytes: int = 96,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 18,
) -> DataFrame:
    """Add ``deduplicated_text``, the text with duplicate passages removed.

    Chunks average ``2 * reach + 1`` words. A run of chunks that reaches ``min_bytes`` or ``min_words`` is kept at
    its first occurrence in the document with the smallest id (its owner), and removed elsewhere. A short phrase
    repeated many times in a row duplicates itself, so only the start of the repetition is kept. Also adds
    ``n_chunks``, ``removed_spans`` in code points, ``removed_chars``, and ``repeated_chars``, which includes first
    occurrences. Runs are only aggregated, never joined, so a passage shared by every document causes no skew.

    A verbatim passage of ``min_words + 8 * reach + 9`` words (51 by default) is always detected: the hashes of at
    most 8 words depend on the preceding text, and the first and last windows of the rest each contain a boundary.

    Null or empty text produces an empty string, and long text is not truncated. Rows sharing an id are one
    document and are not deduplicated against each other. Rows with a null id are excluded from deduplication and
    keep their text. Result columns overwrite columns of the same name, and empty input produces empty output.
    """
    if reach < 1:
        raise ValueError("The reach must be a word at least")
    deduplicator = _Deduplicator(reach, min_bytes, min_words)
    doc_id = col(id_column)
    schema = f"digest long, check int, owner {docs.select(id_column).dtypes[0][1]}"
    runs = map_text_batches(
        docs.filter(doc_id.isNotNull()),
        deduplicator.occurrences,
        schema,
        text_column,
        id_column,
    )
    owners = runs.groupBy("digest", "check").agg(
        F.min("owner").alias("owner"), (count("*") > 1).alias("many")
    )
    # These lists are bounded by the number of runs in the owning document.
    digest_lists = [
        collect_list(when(col("many") == is_repeated, col("digest")))
        for is_repeated in (False, True)
    ]
    join_key, *digest_columns = (
        unique_column_name(docs, base_name)
        for base_name in ("owner", "unique", "first_of_many")
    )
    digests_by_owner = (
        owners.drop("check")
        .repartition("owner")
        .groupBy("owner")
        .agg(*digest_lists)
        .toDF(join_key, *digest_columns)
    )
    joined = docs.join(digests_by_owner, doc_id == col(join_key), "left")
    digests = [coalesce(name, array().cast("array<long>")) for name in digest_columns]
    return with_text_metrics(
        joined,
        deduplicator.rewrite,
        RESULT_SCHEMA,
        text_column,
        doc_id.isNotNull(),
        *digests,
    ).drop(join_key, *digest_columns)
