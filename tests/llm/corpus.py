"""Synthetic documents and helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Output and intermediate column names used by the operators. Every test table includes them as string columns.
CONFLICTING_COLUMN_NAMES = """
    id row row_key row_no node root first key count size place figures changed score Secrets n_words KEPT digest
    owner unique language reference content group vector start length taken component_id fingerprint n_chunks
""".split()
FUNCTION_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und in den von zu das".split(),
}
SYLLABLES = "ba ne ri so lu ka mi ter on sta gel dor in ul fa pe".split()


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate sentences of pseudo-words, with about a third of the words being real function words."""
    rng, sentences = random.Random(seed), []
    while n_words:
        length = min(n_words, rng.randint(5, 14))
        sentence = [
            (
                rng.choice(FUNCTION_WORDS[lang])
                if rng.random() < 0.33
                else "".join(rng.choices(SYLLABLES, k=3))
            )
            for _ in range(length)
        ]
        sentences.append(
            " ".join(sentence).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        n_words -= length
    return "".join(sentences).strip()


def make_doc(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    """Build one row of the documents table."""
    return dict(
        zip(
            COLUMNS,
            [doc_id, text, lang, source, None if text is None else len(text)],
            strict=True,
        )
    )


LONG_DOC_ID = 909
EDGE_CASE_DOCS = [
    make_doc(None, None, None, None),
    make_doc(901, None),
    make_doc(902, ""),
    make_doc(903, " \n\t\x0b\x0c\r ", source=""),
    make_doc(904, "one"),
    make_doc(
        905,
        "ÉTÉ Straße İstanbul\xa0x \u2003y\x1c\x85 \x00 日本語の文。 😀 e\u0301 <|endoftext|> ",
        source="😀",
    ),
    make_doc(None, generate_text(906), source="Ａ"),
    make_doc(907, generate_text(907), lang=None, source=None),
    make_doc(908, generate_text(908)),
    make_doc(908, generate_text(908)),
    make_doc(-(2**63), generate_text(910)),
    # Exceeds the text batch size.
    make_doc(LONG_DOC_ID, generate_text(909, 175_000), source="books"),
]


def with_conflicting_columns(table: pa.Table) -> pa.Table:
    """Append a string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def _table(docs: Sequence[dict]) -> pa.Table:
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    return with_conflicting_columns(
        pa.Table.from_pylist(list(docs), pa.schema(zip(COLUMNS, types, strict=True)))
    )


def documents(spark: SparkSession, docs: Sequence[dict]) -> DataFrame:
    """Build a documents DataFrame from the given rows."""
    return spark.createDataFrame(_table(docs))


def write_documents(
    data_dir: Path,
    docs: Sequence[dict],
    toxicity_labels: Iterable[tuple[int | None, int | None]] = (),
) -> str:
    """Write the documents and their toxicity labels to ``data_dir`` as Parquet."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(_table(docs), data_dir / "documents.parquet", row_group_size=50)
    label_rows = [
        {"doc_id": doc_id, "toxic": label} for doc_id, label in toxicity_labels
    ]
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.Table.from_pylist(label_rows, schema), data_dir / "labels.parquet"
    )
    return str(data_dir)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[frozenset[int]]:
    """Return the connected component of each node in ``range(n_nodes)``."""
    node_components = [frozenset([node]) for node in range(n_nodes)]
    for left, right in edges:
        if right not in node_components[left]:
            for node in (merged := node_components[left] | node_components[right]):
                node_components[node] = merged
    return node_components
