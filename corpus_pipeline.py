"""Turn a directory of documents into training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillbook.llm import queries
from tillbook.llm.mixing import mix_sources, get_mixed_documents
from tillbook.llm.secret_scan import redact_secrets
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.toxicity import drop_toxic
from tillbook.sources.scratch import spill


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Each row is scored independently on its full text. Null and empty texts are treated as non-toxic.
    """
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster of exact and near duplicates.

    Identical rows also count as duplicates, and all texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and interleave the sources.

    A document appears up to three times, always with its original id. Documents with no words are dropped.
    """
    return get_mixed_documents(docs, mix_sources(docs, queries.SOURCE_WEIGHTS))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece in a training sequence. ``row_no`` distinguishes duplicate input rows."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir), name)
    return docs
