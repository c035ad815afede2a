"""Count tokens once per distinct text and cache the counts across runs."""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tillbook.llm.texts import TextBatch, map_text_batches
from tillbook.llm.tokenizing import Tokenizer
from tillbook.operators.joins import lookup_join
from tillbook.sources.scratch import spill
from tillbook.sources.store import Store

CACHE_TABLE = "token_counts"
CACHE_COLUMNS = "digest binary, n_tokens bigint, tokenizer_version string"
DIGEST_BYTES = 16


def _compute_digests(tokenizer: Tokenizer, texts: TextBatch) -> list[bytes]:
    return [
        hashlib.sha256(tokenizer.normalized(text)).digest()[:DIGEST_BYTES]
        for text in texts.each
    ]


def _compute_text_metadata(
    tokenizer: Tokenizer, texts: TextBatch, ids: pa.Array, row_keys: pa.Array
) -> list:
    return [
        ids,
        row_keys,
        _compute_digests(tokenizer, texts),
        texts.ends - texts.starts,
    ]


def _count_batch_tokens(tokenizer: Tokenizer, texts: TextBatch) -> list:
    return [_compute_digests(tokenizer, texts), np.diff(tokenizer.encode(texts)[1])]


def _row_key() -> Column:
    """Build a row lookup key that spreads duplicate texts across tasks. A collision only encodes one extra text."""
    return xxhash64("id", "text").alias("row_key")


def _read_cached_counts(cache: Store, tokenizer: Tokenizer) -> DataFrame:
    counts = cache.read(CACHE_TABLE, CACHE_COLUMNS)
    return counts.filter(col("tokenizer_version") == tokenizer.version).select(
        "digest", "n_tokens"
    )


def _add_to_cache(
    cache: Store, tokenizer: Tokenizer, docs: DataFrame, cache_misses: DataFrame
) -> DataFrame:
    """Tokenize the representative row for each cache miss, then cache and return the counts."""
    uncached_docs = lookup_join(
        docs, cache_misses.select("row_key"), ["row_key"], "semi"
    )
    counts = map_text_batches(
        uncached_docs,
        partial(_count_batch_tokens, tokenizer),
        "digest binary, n_tokens bigint",
        "text",
    )
    counts = counts.dropDuplicates(["digest"]).join(cache_misses, "digest", "left_semi")
    counts = counts.withColumn("tokenizer_version", lit(tokenizer.version))
    draft = cache.draft(CACHE_TABLE, counts, ["tokenizer_version"], append=True)
    cache.publish(draft)
    cache.compact_when_due(CACHE_TABLE)
    return draft.rows.drop("tokenizer_version")


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache: Store,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, UTF-8 size (``n_bytes``) and token count (``n_tokens``).

    Counts are looked up in ``cache`` by normalized text digest and tokenizer version. One row per
    missing digest is tokenized, and the new counts are appended atomically, so an interrupted run
    leaves the cache unchanged. Texts are not shuffled if the cache miss keys are small enough to
    broadcast; otherwise they are shuffled once.

    Null or empty texts have 0 bytes and 0 tokens, and long texts are not truncated. Duplicate rows and
    rows with null ids are preserved. Other columns are ignored, and empty input produces empty output.
    """
    inputs = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    keyed_docs = inputs.select("*", _row_key())
    schema = f"id {inputs.dtypes[0][1]}, row_key bigint, digest binary, n_bytes bigint"
    metadata = spill(
        map_text_batches(
            keyed_docs,
            partial(_compute_text_metadata, tokenizer),
            schema,
            "text",
            "id",
            "row_key",
        ),
        "digests",
    )
    distinct_digests = metadata.groupBy("digest").agg(F.min("row_key").alias("row_key"))
    cache_lookups = spill(
        distinct_digests.join(_read_cached_counts(cache, tokenizer), "digest", "left"),
        "lookups",
    )
    counts = cache_lookups.filter("n_tokens IS NOT NULL").drop("row_key")
    cache_misses = cache_lookups.filter("n_tokens IS NULL").drop("n_tokens")
    if not cache_misses.isEmpty():
        counts = counts.unionByName(
            _add_to_cache(cache, tokenizer, keyed_docs, cache_misses)
        )
    doc_counts = lookup_join(metadata, counts, ["digest"])
    return doc_counts.select(col("id").alias(id_column), "n_bytes", "n_tokens")
