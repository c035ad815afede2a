"""Evaluate document quality using heuristics and distance from per-language character and word distributions."""

import json
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    sort_array,
    struct,
    to_json,
    when,
)

from tillbook.llm.texts import (
    BATCH_BYTES,
    NOT_SPACE,
    TextBatch,
    WordBatch,
    map_text_batches,
    unique_column_name,
    with_text_metrics,
)
from tillbook.operators.joins import lookup_join, null_safe_join
from tillbook.operators.ranking import top_rows
from tillbook.sources.scratch import spill

SYMBOLS = b"#*$%&|<>"
# UTF-8 leading bytes of each character class. All other characters fall into one additional class.
CHARACTER_CLASSES = {
    "vowel": b"aeiouy",
    "consonant": b"bcdfghjklmnpqrstvwxz",
    "capital": bytes(range(ord("A"), ord("Z") + 1)),
    "letter outside ASCII": bytes([*range(0xC3, 0xE2), *range(0xE3, 0xEE)]),
    "digit": b"0123456789",
    "space": b" \t\n\v\f\r",
    "punctuation": b""".,;:'"()-""",
    "emphasis": b"!?",
    "symbol": SYMBOLS,
}
CLASS_COUNT = len(CHARACTER_CLASSES) + 1
# UTF-8 continuation bytes map to an out-of-range class index so they are not counted.
CLASS_OF_BYTE = bytes(
    next(
        (
            index
            for index, members in enumerate(CHARACTER_CLASSES.values())
            if value in members
        ),
        CLASS_COUNT - 1,
    )
    + (0x80 <= value < 0xC0)
    for value in range(256)
)
SHARE_SCALE = 1000
ANY_WORD = ""

COUNTS_SCHEMA = "language string, word string, class int, share int, count long"
RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "character_distance double, word_distance double, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them are in repeated n-grams of ``repeat_window`` words. It fails the distance
    check if a Jensen-Shannon distance from the reference exceeds its limit, after allowing for sampling
    noise at the document's length. The character distance requires at least ``min_characters`` and the
    word distance at least ``min_words_for_distance``. Both require a language with at least
    ``min_documents`` documents that reach ``min_characters``.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    common_words: int = 16
    max_character_distance: float = 0.2
    max_word_distance: float = 0.35
    min_characters: int = 100
    min_words_for_distance: int = 50
    min_documents: int = 10


def jensen_shannon_distances(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) of each row of counts from the reference, normalizing both."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed, expected = (
        hist / np.maximum(hist.sum(axis=-1, keepdims=True), 1)
        for hist in (counts, reference)
    )
    return np.sqrt(
        np.clip(
            entropy((observed + expected) / 2)
            - (entropy(observed) + entropy(expected)) / 2,
            0,
            1,
        )
    )


def _exceeds_distance_limit(
    distances: np.ndarray, sample_sizes: np.ndarray, n_bins: int, limit: float
) -> np.ndarray:
    # Expected divergence of a sample drawn from the reference distribution itself.
    expected_divergence = (n_bins - 1) / (8 * math.log(2) * np.maximum(sample_sizes, 1))
    return distances**2 > limit**2 + 2 * expected_divergence


def _count_character_classes(texts: TextBatch) -> np.ndarray:
    class_ids = (
        np.frombuffer(text.translate(CLASS_OF_BYTE), np.uint8) for text in texts.each
    )
    return np.array(
        [np.bincount(ids, minlength=CLASS_COUNT)[:CLASS_COUNT] for ids in class_ids]
    )


def _dictionary_encode_words(
    words: WordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased vocabulary, plus the vocabulary index and row index of each word occurrence."""
    encoded = words.strings.dictionary_encode()
    return pc.utf8_lower(encoded.dictionary), encoded.indices.to_numpy(), words.rows()


def _compute_reference_counts(
    rules: QualityRules, texts: TextBatch, languages: pa.Array
) -> list:
    """Return ``COUNTS_SCHEMA`` columns: word frequencies, and document counts per character class and share."""
    words = texts.plain_words()
    languages = languages.dictionary_encode(null_encoding="encode")
    language_ids = languages.indices.to_numpy().astype(np.int64)
    vocab, word_ids, rows = _dictionary_encode_words(words)
    pairs, counts = np.unique(
        word_ids.astype(np.int64) * len(texts) + language_ids[rows], return_counts=True
    )
    class_counts = _count_character_classes(texts)
    eligible = class_counts.sum(axis=1) >= max(rules.min_characters, 1)
    shares = np.rint(
        SHARE_SCALE
        * class_counts[eligible]
        / class_counts[eligible].sum(axis=1, keepdims=True)
    ).astype(np.int32)
    tables = [
        {
            "language": pairs % len(texts),
            "word": vocab.take(pairs // len(texts)),
            "count": counts,
        },
        {
            "language": language_ids,
            "word": [ANY_WORD] * len(texts),
            "count": words.counts(),
        },
        {
            "language": np.repeat(language_ids[eligible], CLASS_COUNT),
            "class": np.tile(np.arange(CLASS_COUNT), len(shares)),
            "share": shares.ravel(),
            "count": np.ones(shares.size, np.int64),
        },
    ]
    table = pa.concat_tables(map(pa.table, tables), promote_options="permissive")
    indices, *columns = (
        table[name].combine_chunks()
        for name in ("language", "word", "class", "share", "count")
    )
    return [languages.dictionary.take(indices), *columns]


def build_language_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Build one reference row per ``language`` that has enough documents, using all of its documents.

    ``classes`` holds the median share of each character class in thousandths, which is robust to a minority
    of low-quality documents. ``words`` holds the most frequent words and their counts out of ``all_words``.
    """
    count_batch = partial(_compute_reference_counts, rules)
    language_col = col(language).cast("string")
    counts = map_text_batches(
        docs,
        count_batch,
        COUNTS_SCHEMA,
        text,
        language_col,
        batch_bytes=2 * BATCH_BYTES,
    )
    counts = spill(
        counts.groupBy("language", "word", "class", "share").agg(
            F.sum("count").alias("count")
        ),
        "counts",
    )
    # Window partitions stay small: each has at most one row per possible share value.
    class_window = Window.partitionBy("language", "class")
    cumulative_counts = counts.where("word IS NULL").withColumns(
        {
            "documents": F.sum("count").over(class_window),
            "up_to": F.sum("count").over(class_window.orderBy("share")),
        }
    )
    medians = cumulative_counts.where(
        "2 * (up_to - count) < documents AND documents <= 2 * up_to"
    )
    medians = medians.where(col("documents") >= rules.min_documents).groupBy("language")
    medians = medians.agg(
        sort_array(collect_list(struct("class", "share")))["share"].alias("classes")
    )
    top_words = top_rows(
        counts.where("word IS NOT NULL"),
        [desc("count"), "word"],
        rules.common_words + 1,
        ["language"],
    )
    word_counts = sort_array(
        collect_list(when(col("word") != ANY_WORD, struct("word", "count")))
    )
    words = top_words.groupBy("language").agg(
        word_counts.alias("words"), F.max("count").alias("all_words")
    )
    return null_safe_join(medians, words, ["language"])


def _count_repeated_words(words: WordBatch, ngram_size: int) -> np.ndarray:
    """Count the words in each text covered by n-grams repeated in that text, comparing n-grams by 64-bit hash."""
    rows = words.rows()
    encoded = words.strings.dictionary_encode()
    ngram_count = max(len(rows) - ngram_size + 1, 0)
    random = np.random.PCG64(0).random_raw
    word_hashes = random(len(encoded.dictionary))[encoded.indices.to_numpy()]
    hashes = random(len(words.firsts))[rows[:ngram_count]]
    for offset, factor in enumerate(random(ngram_size) | np.uint64(1)):
        hashes += word_hashes[offset:][:ngram_count] * factor
    starts = np.flatnonzero(rows[:ngram_count] == rows[ngram_size - 1 :])
    starts = starts[np.argsort(hashes[starts])]
    duplicates = np.flatnonzero(np.diff(hashes[starts]) == 0)
    covered = np.zeros(len(rows), np.bool_)
    for offset in range(ngram_size):
        covered[starts[duplicates] + offset] = covered[
            starts[duplicates + 1] + offset
        ] = True
    return np.bincount(rows[covered], minlength=len(words.firsts) - 1)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_distances(
    class_counts: np.ndarray, words: WordBatch, references: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    char_distances, word_distances = np.full((2, len(class_counts)), np.nan)
    vocab, word_ids, word_rows = _dictionary_encode_words(words)
    references = references.dictionary_encode()
    reference_ids = references.indices.fill_null(-1).to_numpy()
    for reference_id, reference in enumerate(
        map(json.loads, references.dictionary.to_pylist())
    ):
        row_mask = reference_ids == reference_id
        char_distances[row_mask] = jensen_shannon_distances(
            class_counts[row_mask], np.array(reference["classes"])
        )
        if reference.get("language") is None:
            continue
        top_words, n_bins = reference["words"], len(reference["words"]) + 1
        word_bins = pc.index_in(
            vocab, pa.array([entry["word"] for entry in top_words], vocab.type)
        )
        word_mask = row_mask[word_rows]
        flat_idx = (
            word_rows[word_mask] * n_bins
            + word_bins.fill_null(n_bins - 1).to_numpy()[word_ids[word_mask]]
        )
        counts = np.bincount(flat_idx, minlength=len(row_mask) * n_bins).reshape(
            -1, n_bins
        )[row_mask]
        counts[:, -1] = words.counts()[row_mask] - counts[:, :-1].sum(axis=1)
        ref_counts = [entry["count"] for entry in top_words]
        word_distances[row_mask] = jensen_shannon_distances(
            counts, np.array([*ref_counts, reference["all_words"] - sum(ref_counts)])
        )
    return char_distances, word_distances


def _evaluate_batch(
    rules: QualityRules, texts: TextBatch, references: pa.Array
) -> list:
    raw_words = texts.words(texts.mask(NOT_SPACE))
    plain_words = texts.plain_words()
    class_counts = _count_character_classes(texts)
    n_words = raw_words.counts()
    n_chars = class_counts.sum(axis=1)
    n_repeated = _count_repeated_words(raw_words, rules.repeat_window)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    char_distances, word_distances = _compute_distances(
        class_counts, plain_words, references
    )
    char_distances[n_chars < rules.min_characters] = word_distances[
        plain_words.counts() < rules.min_words_for_distance
    ] = np.nan
    is_outlier = _exceeds_distance_limit(
        char_distances, n_chars, CLASS_COUNT, rules.max_character_distance
    )
    is_outlier |= _exceeds_distance_limit(
        word_distances,
        plain_words.counts(),
        rules.common_words + 1,
        rules.max_word_distance,
    )
    by_class = dict(zip(CHARACTER_CLASSES, class_counts.T))
    return [
        *[
            n_words,
            n_chars - by_class["space"],
            by_class["symbol"],
            list(map(_count_duplicate_lines, texts.each)),
        ],
        *[
            n_repeated,
            pa.array(char_distances, from_pandas=True),
            pa.array(word_distances, from_pandas=True),
        ],
        *[base_failed, ~(base_failed | is_outlier)],
    ]


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Add the quality metrics in ``RESULT_SCHEMA``, where ``kept`` marks the documents that pass.

    ``references`` is the output of ``build_language_references``, computed from ``docs`` by default. A
    skipped distance is null and never rejects a document. For a null language, only the character
    distribution is compared.

    Null or empty text has no words and fails the base rules; long text is not truncated. Word frequency
    ties are broken lexicographically. Every row, including duplicates, is evaluated and counts towards the
    references. Result columns overwrite existing columns of the same name, and empty input returns no rows.
    """
    references = (
        build_language_references(docs, rules, text, language)
        if references is None
        else references
    )
    join_key = unique_column_name(docs, "language")
    ref_column = unique_column_name(docs, "reference")
    lookup = references.select(
        col("language").alias(join_key), to_json(struct("*")).alias(ref_column)
    )
    joined = lookup_join(
        docs.withColumn(join_key, col(language).cast("string")),
        lookup,
        [join_key],
        "left",
    )
    return with_text_metrics(
        joined, partial(_evaluate_batch, rules), RESULT_SCHEMA, text, ref_column
    ).drop(join_key, ref_column)
