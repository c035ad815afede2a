"""Cluster near-duplicate documents by SimHash fingerprint, using Golay-code blocking keys to find candidates."""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    min_by,
    struct,
)

from tillbook.llm.components import propagate_component_min
from tillbook.llm.golay import GolayKeyGenerator
from tillbook.llm.texts import (
    TextBatch,
    select_one_row_per_key,
    row_key,
    with_text_metrics,
)
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import spill

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_DISTANCE = 4
# Buckets with up to this many fingerprints are compared pairwise.
LARGE_BUCKET_THRESHOLD = 32
# Maximum number of shingles that can be summed without overflowing uint16.
SHINGLES_PER_SUM = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the text's SimHash as a signed integer: the bits set in over half of its word shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_SUM):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_SUM].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _compute_fingerprints(shingle_words: int, texts: TextBatch) -> list:
    return [[fingerprint(text, shingle_words) for text in texts.each]]


def _generate_blocking_keys(nodes: DataFrame, max_distance: int) -> DataFrame:
    key_generator = GolayKeyGenerator(max_distance)

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(key_generator(batch.column(0).to_numpy())), ["key", "node"]
            )

    return nodes.select("node").mapInArrow(generate_keys, "key long, node long")


def _build_midpoint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that give the same connected components as linking all pairs within ``max_distance``.

    Each fingerprint is exploded to every midpoint (a 64-bit value within half that distance) and linked
    to the fingerprint nearest that midpoint. The number of fingerprints per midpoint is bounded, so the
    cost stays linear however dense the bucket is.
    """
    bits = [1 << bit for bit in range(FINGERPRINT_BITS - 1)] + [
        -(1 << (FINGERPRINT_BITS - 1))
    ]
    flip_masks = [
        sum(subset)
        for count in range((max_distance + 1) // 2 + 1)
        for subset in combinations(bits, count)
    ]
    flip = explode(
        expr(f"array({', '.join(f'{mask}L' for mask in flip_masks)})")
    ).alias("flip")
    midpoint_window = Window.partitionBy(col("node").bitwiseXOR(col("flip")))
    nearest = min_by("node", struct(bit_count("flip"), "node")).over(midpoint_window)
    return nodes.select("node", flip).select("node", nearest.alias("other"))


def build_fingerprint_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build enough edges within ``max_distance`` bits to preserve the components of the distinct ``node`` values."""
    keyed = _generate_blocking_keys(nodes, max_distance)
    shared_keys = (
        keyed.groupBy("key")
        .count()
        .filter("count > 1")
        .select("key", (col("count") > LARGE_BUCKET_THRESHOLD).alias("crowded"))
    )
    candidates = spill(lookup_join(keyed, shared_keys, ["key"]), "candidates")
    small_buckets = candidates.filter("NOT crowded").select("key", "node")
    pairs = (
        small_buckets.join(small_buckets.toDF("key", "other"), "key")
        .filter("node > other")
        .drop("key")
    )
    large_bucket_edges = _build_midpoint_edges(
        candidates.filter("crowded").select("node").distinct(), max_distance
    )
    hamming_distance = bit_count(col("node").bitwiseXOR(col("other")))
    return pairs.unionByName(large_bucket_edges).filter(
        hamming_distance.between(1, max_distance)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_column: str, text: str
) -> DataFrame:
    """Return each row's key as ``row``, its fingerprint as ``node`` and its component's minimum key as ``first``."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Shingles need a word at least, and the distance must be from 0 to {MAX_DISTANCE} bits"
        )
    rows = docs.select(row_key(id_column, text).alias("row"), col(text).alias("text"))
    rows = with_text_metrics(
        rows, partial(_compute_fingerprints, shingle_words), "node long", "text"
    )
    rows = spill(rows.drop("text"), "fingerprints")
    nodes = spill(
        rows.groupBy("node").agg(
            F.min("row").alias("first"), F.count("*").alias("copies")
        ),
        "distinct",
    )
    edges = build_fingerprint_edges(nodes, max_distance)
    components = propagate_component_min(
        nodes.withColumn("own", col("first")), edges, "first"
    )
    canonical_keys = components.filter("copies > 1 OR own != first").select(
        "node", "first"
    )
    return lookup_join(rows, canonical_keys, ["node"], "left").withColumn(
        "first", coalesce("first", "row")
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints match at a Hamming distance of at most ``max_distance``, with no false negatives. Text is
    ASCII-lowercased and split on ASCII whitespace; text shorter than a shingle counts as one shingle.

    Null, empty and blank texts have fingerprint 0 and so form one cluster; long text is not truncated.
    Duplicate rows each get a result. Null ids are skipped when choosing ``component_id``, so it is null only
    if every id in the cluster is null. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(
        docs, shingle_words, max_distance, id_column, text
    ).select(
        col("row.id").alias(id_column),
        col("node").alias("fingerprint"),
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per ``simhash_groups`` cluster, preserving all columns.

    Keeps the row with the smallest id, with nulls last and ties broken by a hash of the text.
    """
    canonical_rows = _assign_components(
        docs, shingle_words, max_distance, id_column, text
    ).filter("row = first")
    return select_one_row_per_key(
        docs, row_key(id_column, text), canonical_rows.select("row").distinct()
    )
