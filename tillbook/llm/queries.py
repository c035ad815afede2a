"""Named queries that run the corpus operators on a data directory, each taking ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from tillbook.llm.chunk_dedup import remove_repeated_passages
from tillbook.llm.embedding_dedup import SearchConfig, cluster_embeddings
from tillbook.llm.licence_scan import find_licences
from tillbook.llm.mixing import mix_sources, count_sampled_words
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality import evaluate_quality
from tillbook.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tillbook.llm.simhash import simhash_groups
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.tokenizing import Tokenizer, tokenizer_path
from tillbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tillbook.plans.inputs import output_store

SOURCE_WEIGHTS = (5, 2, 1)
PACKING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _format_secrets(secrets: Column) -> Column:
    return array_join(
        transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern matches."""
    scanned = find_secrets(read_table(spark, data_dir, "documents"))
    pattern_matches = F.filter("secrets", lambda span: span.kind.isin(*SECRET_PATTERNS))
    return scanned.select(
        "doc_id",
        *[
            expr(
                f"bigint(size(filter(secrets, each -> each.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in SECRET_PATTERNS
        ],
        sha2(_format_secrets(pattern_matches), 256).alias("base_sha256"),
        _format_secrets(col("secrets")).alias("spans"),
        array_max("secrets.bits").alias("max_guess_bits"),
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mention positions, mention and notice labels, and highest notice score."""
    return find_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("licence_names").cast("long").alias("n_base"),
        array_min("licence_names.word").alias("first_word"),
        array_max("licence_names.word").alias("last_word"),
        _format_labels(col("licence_names.label")).alias("base_labels"),
        _format_labels(concat("licence_names.label", "licence_notices.label")).alias(
            "labels"
        ),
        zeroifnull(array_max("licence_notices.score")).alias("score"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and cluster within its label, at a cosine similarity of at least 0.98."""
    clusters = cluster_embeddings(
        read_table(spark, data_dir, "embeddings"),
        SearchConfig(min_cosine=0.98),
        within=["label"],
    )
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling 5, 2, 1."""
    sampled = count_sampled_words(
        mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    )
    return sampled.select(
        col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment with its token ids and their checksum."""
    return pack_documents(docs, Tokenizer(tokenizer_path(PACKING_VOCABULARY))).select(
        *["doc_id", "start", "length", crc32("token_ids").alias("ids_crc32")],
        *["doc_tokens", "sequence_id", "offset", "row_no", "token_ids"],
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the training sequences, with a checksum of its token ids."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("token_ids")


def token_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over 2,048 tokens. ``out_dir`` persists the cache."""
    tokenizer = Tokenizer(tokenizer_path(COUNTING_VOCABULARY))
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        output_store(spark, out_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate passages removed, along with the removed spans."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        *["doc_id", "n_chunks", "repeated_chars", "removed_chars", "removed_spans"],
        col("deduplicated_text").alias("text"),
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels table, holding out a third for testing."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and contributing sentences."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted, "toxic_sentences"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its cluster at a Hamming distance of up to 2."""
    clusters = simhash_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    hex_digest = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.withColumns(
        {
            "fingerprint": hex_digest,
            "kept": col("doc_id").eqNullSafe(col("component_id")),
        }
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, reference distances and pass/fail flags."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ],
        *["character_distance", "word_distance"],
    )
