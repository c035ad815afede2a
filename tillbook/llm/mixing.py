"""Sample and interleave corpus sources so that every contiguous range approximates the target weights.

Each source is shuffled, split into blocks with a fixed word count and assigned an interval sized by its
block count. Slot ``i`` goes to the source whose interval contains the ``i``-th van der Corput point, and a
source's ``r``-th slot gets its ``r``-th block. Only native DataFrame operations are used, so processing
stays in the JVM.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.texts import select_one_row_per_key, unique_column_name
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import with_position
from tillbook.sources.scratch import materialize, materialize_with_metrics, spill

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bin size for matching points to source intervals with an equi-join.
POINTS_PER_RANGE = 256


class CorpusMix(NamedTuple):
    """The result of mixing a corpus.

    ``rows`` holds each input row's ``row_no``, ``id``, ``content_hash``, ``source`` and ``size`` in words.
    ``sources`` holds each ``source`` with its ``weight``, ``source_size`` and ``target``.
    ``pieces`` holds the sampled spans: ``n_words`` words of a row starting at ``first_word``, sampled in
    ``epoch`` and placed at ``offset`` within ``slot``.
    """

    rows: DataFrame
    sources: DataFrame
    pieces: DataFrame


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    ranked_df = with_position(materialize(sources), [asc_nulls_last("source")])
    weight_idx = ((col("position") - 1) % len(weights)).cast("int")
    return ranked_df.select(
        *sources.columns,
        lit([float(weight) for weight in weights])[weight_idx].alias("weight"),
    )


def _with_targets(
    sources: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing the excess from sources capped by ``max_epochs``."""
    sources, metrics = materialize_with_metrics(
        sources, words=F.sum("source_size"), weight=F.sum("weight")
    )
    budget = (metrics["words"] or 0) if total_words is None else total_words
    weight = col("weight")
    capacity = col("source_size") * max_epochs
    scale = -1.0
    next_scale = budget / (metrics["weight"] or 1.0)
    while next_scale is not None and next_scale > scale:
        scale = next_scale
        is_capped = capacity <= weight * scale
        scale_expr = try_divide(
            budget - F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        )
        next_scale = sources.agg(scale_expr).first()[0]
    return sources.withColumn("target", least(capacity.cast("double"), weight * scale))


def _reverse_bits(column: str, num_bits: int) -> Column:
    """Reverse the bits of ``column`` to get its van der Corput point in units of ``2 ** -num_bits``."""
    terms = [
        f"shiftleft(shiftright({column}, {bit}) & 1, {num_bits - 1 - bit})"
        for bit in range(num_bits)
    ]
    return expr(" + ".join(["0L", *terms]))


def _count_earlier_points_below(limit: str, num_bits: int) -> Column:
    """Count the sequence indices before ``turn`` whose point is below ``limit``.

    Those indices form one run per set bit of ``turn``, and the points in a run are evenly spaced.
    They can therefore be counted by division, so ranking a source's slots needs no sort or shuffle.
    """
    terms = []
    for bit in range(num_bits):
        stride = 1 << (num_bits - bit)
        count_expr = f"shiftright({limit} - (point & {stride // 2 - 1}L) + {stride - 1}L, {num_bits - bit})"
        terms.append(f"(shiftright(turn, {bit}) & 1) * {count_expr}")
    return expr(" + ".join(["0L", *terms]))


def build_source_schedule(intervals: DataFrame, num_slots: int) -> DataFrame:
    """Return each zero-based ``slot`` with its ``source_no`` and ``block``, its rank among that source's slots.

    Each source owns the interval ``[low, high)``, measured in blocks. The full range is padded to a power
    of two so that the sequence visits every position once, and points in the padding are skipped. Each
    source therefore gets exactly its allocated number of blocks.
    """
    num_bits = max(num_slots - 1, 0).bit_length()
    points = (
        intervals.sparkSession.range(1 << num_bits)
        .toDF("turn")
        .withColumn("point", _reverse_bits("turn", num_bits))
    )
    points = points.withColumn("stretch", expr(f"point DIV {POINTS_PER_RANGE}"))
    bin_ids = expr(
        f"explode(sequence(low DIV {POINTS_PER_RANGE}, (high - 1) DIV {POINTS_PER_RANGE}))"
    )
    binned_intervals = intervals.select(
        "source_no", "low", "high", bin_ids.alias("stretch")
    )
    return (
        points.join(binned_intervals, "stretch")
        .filter("low <= point AND point < high")
        .select(
            _count_earlier_points_below(f"{num_slots}L", num_bits).alias("slot"),
            "source_no",
            (
                _count_earlier_points_below("high", num_bits)
                - _count_earlier_points_below("low", num_bits)
            ).alias("block"),
        )
    )


def _blocks(
    doc_sizes: DataFrame, intervals: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents, reshuffled every epoch, and split them into blocks up to its quota."""
    source_epochs = intervals.select(
        "source",
        "source_no",
        "quota",
        expr("(quota - 1) DIV source_size AS last_epoch"),
    )
    repeated_df = lookup_join(doc_sizes.filter("size > 0"), source_epochs, ["source"])
    repeated_df = repeated_df.withColumn(
        "epoch", expr("explode(sequence(0L, last_epoch))")
    ).drop("source", "last_epoch")
    sort_keys = ["epoch", xxhash64(lit(seed), "epoch", "id", "content_hash"), "row_no"]
    spans = with_position(repeated_df, sort_keys, ["source_no"], amount="size")
    spans = spans.withColumns(
        {"begin": expr("running_total - size"), "end": least("running_total", "quota")}
    )
    block_ids = expr(
        f"explode(sequence(begin DIV {block_words}, (end - 1) DIV {block_words}))"
    )
    block_start = col("block") * block_words
    piece_start = greatest("begin", block_start)
    piece_end = least("end", block_start + block_words)
    return (
        spans.filter("begin < end")
        .withColumn("block", block_ids)
        .select(
            *["source_no", "block", "row_no", "id", "content_hash", "epoch"],
            (piece_start - block_start).alias("offset"),
            (piece_start - col("begin")).alias("first_word"),
            (piece_end - piece_start).alias("n_words"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping | Sequence[float],
    total_words: int | None = None,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> CorpusMix:
    """Build a mix of ``total_words`` words (default: the corpus size), using each source at most ``max_epochs`` times.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a list assigned round-robin
    to the sources in code point order. Each source contributes its target rounded to a whole word, so its
    last document may be truncated. The result is deterministic for the same rows and ``seed``, regardless
    of partitioning.

    Null is treated as a separate source and sorts last. Null or empty texts have size 0 and are never
    sampled, and long texts span multiple blocks. Duplicate rows and rows with a null id are treated as
    ordinary documents, and the order of identical rows does not affect the result. Other columns are
    ignored, and empty input gives empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if min(weight_values, default=-1) < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "Give weights that are not negative, and at least one epoch and one word per block"
        )
    doc_sizes = docs.select(
        monotonically_increasing_id().alias("row_no"),
        col(id_column).alias("id"),
        xxhash64(text_column, source_column).alias("content_hash"),
        col(source_column).alias("source"),
        zeroifnull(regexp_count(text_column, lit(WORD_PATTERN)))
        .cast("long")
        .alias("size"),
    )
    doc_sizes = spill(doc_sizes, "sizes")
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_targets(
        _with_weights(source_sizes, weights), total_words, max_epochs
    )
    quotas = sources.withColumn("quota", F.round("target").cast("long")).filter(
        "quota > 0"
    )
    quotas = quotas.withColumn("blocks", expr(f"(quota - 1) DIV {block_words} + 1"))
    intervals = with_position(quotas, [asc_nulls_last("source")], amount="blocks")
    intervals = intervals.withColumnsRenamed(
        {"position": "source_no", "running_total": "high"}
    )
    intervals, metrics = materialize_with_metrics(
        intervals.withColumn("low", expr("high - blocks")), slots=F.max("high")
    )
    schedule = build_source_schedule(intervals, metrics["slots"] or 0)
    pieces = _blocks(doc_sizes, intervals, block_words, seed).join(
        schedule, ["source_no", "block"]
    )
    return CorpusMix(doc_sizes, sources, pieces.drop("source_no", "block"))


def count_sampled_words(mix: CorpusMix) -> DataFrame:
    """Return each input row's ``id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` is the number of words sampled from the row, summed over all epochs.
    """
    sampled_counts = mix.pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    joined_df = lookup_join(
        mix.rows.join(sampled_counts, "row_no", "left"), mix.sources, ["source"]
    )
    return joined_df.select(
        "id",
        "source",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
    )


def get_mixed_documents(
    docs: DataFrame,
    mix: CorpusMix,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the input documents once per occurrence in ``mix``, ordered by start position.

    Documents are returned in full with all their columns, so a source may exceed its target by part of a document.
    """
    position_column = unique_column_name(docs, "place")
    doc_starts = mix.pieces.filter("first_word = 0")
    doc_starts = doc_starts.select(
        struct("id", "content_hash").alias("row"),
        struct("slot", "offset").alias(position_column),
    )
    join_key = struct(
        col(id_column).alias("id"),
        xxhash64(text_column, source_column).alias("content_hash"),
    )
    return (
        select_one_row_per_key(docs, join_key, doc_starts)
        .orderBy(position_column)
        .drop(position_column)
    )
