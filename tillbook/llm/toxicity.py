"""Learn sentence-level toxicity from document-level labels (multiple-instance learning).

A logistic model scores each sentence from its terms (words and their stems). The document score is a
noisy-OR of the sentence probabilities and a leak probability, which covers unexplained toxicity.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    first,
    log,
    size,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.texts import (
    BATCH_BYTES,
    TextBatch,
    WordBatch,
    byte_set,
    map_text_batches,
    unique_column_name,
    with_text_metrics,
)
from tillbook.sources.scratch import spilled

SENTENCE_DELIMITERS = byte_set(b".!?\n")
# Suffix lengths stripped from a word to form stems, which also match its other inflections.
SUFFIX_LENGTHS = (1, 2, 3, 4)
# Minimum stem length in characters. A stem must also be at least as long as the stripped suffix.
MIN_STEM_LENGTH = 3
# Sentence log-odds before term weights are added. A sentence with no matching terms has zero probability.
SENTENCE_BIAS = -7.0
# G-test critical value for term selection (p = 0.001).
MIN_G_STATISTIC = 10.8
STEPS, LEARNING_RATE = 400, 0.1

SENTENCES_SCHEMA = "array<struct<start: long, end: long, score: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits that apply regardless of corpus size.

    Training uses at most ``max_documents`` labelled documents, sampled by hash, and their ``max_cues`` most
    discriminative terms. All occurrences of those terms are collected to the driver, at four bytes each. If
    ``max_occurrences`` is set, only as many whole documents as fit within it are collected. Each term's
    L2 penalty is ``(doubt / G) ** 2``, where ``G`` is its G statistic.
    """

    max_documents: int = 20_000
    max_cues: int = 4096
    max_occurrences: int | None = None
    doubt: float = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted term weights and leak log-odds. A trailing hyphen marks a term as a stem."""

    weights: dict[str, float]
    leak: float


def _softplus(x):
    return np.maximum(x, 0) + np.log1p(np.exp(-np.abs(x)))


def _sigmoid(x):
    return -np.expm1(-_softplus(x))


def _compute_hazards(
    leak: float, doc_indices: np.ndarray, logits: np.ndarray, num_docs: int
) -> np.ndarray:
    """Compute each document's hazard, subtracting the bias contribution so harmless sentences do not inflate it."""
    return _softplus(leak) + np.bincount(
        doc_indices, _softplus(logits) - _softplus(SENTENCE_BIAS), num_docs
    )


def _generate_term_variants(words: pa.Array) -> Iterator[pa.Array]:
    lowercased = pc.utf8_lower(words.cast(pa.string()))
    yield lowercased
    word_lengths = pc.utf8_length(lowercased)
    for suffix_length in SUFFIX_LENGTHS:
        stems = pc.utf8_replace_slice(lowercased, -suffix_length, sys.maxsize, "-")
        yield pc.if_else(
            pc.greater_equal(
                word_lengths, max(MIN_STEM_LENGTH, suffix_length) + suffix_length
            ),
            stems,
            None,
        )


class _TermMatches:
    """Term matches in a batch, as parallel arrays: ``cue`` indexes the terms, ``sentence`` the matched sentences."""

    def __init__(self, texts: TextBatch, cues: pa.Array):
        self._texts = texts
        self._words = texts.plain_words()
        offsets, self.cue = map(
            np.concatenate, zip(*self._find(self._words, cues), strict=True)
        )
        self._marks = np.flatnonzero(texts.mask(SENTENCE_DELIMITERS))
        self._ended_by, self.sentence = np.unique(
            np.searchsorted(self._marks, offsets), return_inverse=True
        )
        self.sentence_rows = texts.row_at(self._marks[self._ended_by])

    @staticmethod
    def _find(
        words: WordBatch, cues: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        encoded_words = words.strings.dictionary_encode()
        word_indices = encoded_words.indices.to_numpy().astype(np.intp)
        for variants in _generate_term_variants(encoded_words.dictionary):
            term_indices = (
                pc.index_in(variants, cues).fill_null(-1).to_numpy()[word_indices]
            )
            yield words.starts[term_indices >= 0], term_indices[term_indices >= 0]

    def spans(self, sentence_indices: np.ndarray) -> list[np.ndarray]:
        """Return the start and end offsets of the sentences within their texts, in code points."""
        delimiter_indices = self._ended_by[sentence_indices]
        word_starts = self._words.starts
        starts = word_starts[
            np.searchsorted(word_starts, self._marks[delimiter_indices - 1])
        ]
        ends = np.minimum(
            self._marks[delimiter_indices] + 1,
            self._texts.ends[self.sentence_rows[sentence_indices]],
        )
        return np.split(
            self._texts.code_points_before(np.concatenate([starts, ends])), 2
        )


def _count_terms(texts: TextBatch, toxic: pa.Array) -> list:
    words = texts.plain_words()
    is_toxic = np.asarray(toxic)
    columns = []
    encoded_words = words.strings.dictionary_encode()
    for variants in _generate_term_variants(encoded_words.dictionary):
        terms = variants.dictionary_encode(null_encoding="encode")
        pairs = np.sort(
            terms.indices.take(encoded_words.indices).to_numpy().astype(np.int64)
            * len(texts)
            + words.rows()
        )
        term_indices, doc_indices = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(texts)
        )
        counts = [
            np.bincount(indices, minlength=len(terms.dictionary))
            for indices in (term_indices, term_indices[is_toxic[doc_indices]])
        ]
        columns.append([terms.dictionary, *map(pa.array, counts)])
    return list(map(pa.concat_arrays, zip(*columns, strict=True)))


def _select_toxic_terms(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the terms most significantly overrepresented in toxic documents, with their G statistics."""
    toxic_rate = sample.agg(avg(col("toxic").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return {}
    schema = "cue string, documents long, toxic long"
    counts = map_text_batches(
        sample, _count_terms, schema, "text", "toxic", batch_bytes=4 * BATCH_BYTES
    )
    counts = (
        counts.filter("cue IS NOT NULL")
        .groupBy("cue")
        .sum()
        .toDF("cue", "documents", "toxic")
    )
    doc_count = col("documents")
    toxic_count = col("toxic")

    def g_contribution(observed: Column, expected_rate: float) -> Column:
        return 2 * observed * zeroifnull(log(observed / (doc_count * expected_rate)))

    g_statistic = g_contribution(toxic_count, toxic_rate) + g_contribution(
        doc_count - toxic_count, 1 - toxic_rate
    )
    significant_terms = counts.filter(
        (toxic_count > doc_count * toxic_rate) & (g_statistic >= MIN_G_STATISTIC)
    )
    return dict(
        significant_terms.orderBy(g_statistic.desc(), "cue")
        .limit(max_terms)
        .select("cue", g_statistic)
        .collect()
    )


def _extract_term_occurrences(
    cues: pa.Array, texts: TextBatch, documents: pa.Array, toxic: pa.Array
) -> list:
    """Return one row per document with the term count of each matched sentence and the term indices in sentence order."""
    matches = _TermMatches(texts, cues)
    order = np.lexsort([matches.cue, matches.sentence])

    def group_by_document(doc_indices: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
            values.astype(np.int32),
        )

    match_counts = group_by_document(
        matches.sentence_rows, np.bincount(matches.sentence)
    )
    return [
        documents,
        toxic,
        match_counts,
        group_by_document(
            matches.sentence_rows[matches.sentence[order]], matches.cue[order]
        ),
    ]


def fit_noisy_or(
    toxic: np.ndarray,
    doc_indices: np.ndarray,
    sentence_indices: np.ndarray,
    term_indices: np.ndarray,
    l2_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit non-negative term weights and the leak by penalized maximum likelihood, using projected Adam.

    ``toxic`` holds the document labels and ``doc_indices`` maps sentences to documents. Occurrence ``i`` is
    term ``term_indices[i]`` in sentence ``sentence_indices[i]``. ``l2_penalties`` holds one penalty per term.
    """
    num_terms = len(l2_penalties)
    precision = np.bincount(
        term_indices, toxic[doc_indices[sentence_indices]], num_terms
    ) / (np.bincount(term_indices, minlength=num_terms) + 2)
    params = np.append(
        -SENTENCE_BIAS * precision / 2,
        np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 1.5)),
    )
    lower_bounds = np.append(np.zeros(num_terms), 2 * SENTENCE_BIAS)
    first_moment = second_moment = np.zeros(num_terms + 1)
    for step in range(1, STEPS + 1):
        logits = SENTENCE_BIAS + np.bincount(
            sentence_indices, params[term_indices], len(doc_indices)
        )
        hazard = _compute_hazards(params[-1], doc_indices, logits, len(toxic))
        # The loss is the hazard for a non-toxic document and -log(1 - exp(-hazard)) for a toxic one.
        hazard_grad = np.where(toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        weight_grad = np.bincount(
            term_indices,
            (hazard_grad[doc_indices] * _sigmoid(logits))[sentence_indices],
            num_terms,
        )
        gradient = np.append(
            weight_grad + l2_penalties * params[:-1],
            hazard_grad.sum() * _sigmoid(params[-1]),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        params = np.maximum(
            params - LEARNING_RATE * (1 - step / STEPS) * update, lower_bounds
        )
    return params[:-1], float(params[-1])


def _sample_training_docs(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("boolean").alias("toxic")
    ).dropna()
    valid_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("id").distinct(), "id")
    )
    sample = texts.join(
        broadcast(valid_labels.orderBy(xxhash64("id"), "id").limit(sample_size)), "id"
    )
    dedup_aggregates = [F.max("toxic").alias("toxic"), first("text").alias("text")]
    return sample.groupBy(xxhash64("text").alias("document")).agg(*dedup_aggregates)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the documents whose id has a label.

    Null labels and ids are dropped. Texts are deduplicated and labelled toxic if any duplicate is. Unless both
    classes are present, the model has no terms and returns a constant score (0.25 if there are no labels).
    """
    with spilled(
        _sample_training_docs(
            docs, labels, config.max_documents, id_column, text_column, label_column
        ),
        "labelled",
    ) as sample:
        term_stats = _select_toxic_terms(sample, config.max_cues)
        schema = "document long, toxic boolean, sizes array<int>, cues array<int>"
        batch_fn = partial(
            _extract_term_occurrences, pa.array(list(term_stats), pa.string())
        )
        occurrences = map_text_batches(
            sample, batch_fn, schema, "text", "document", "toxic"
        )
        if config.max_occurrences is not None:
            running_total = F.sum(size("cues") + 1).over(Window.orderBy("document"))
            occurrences = occurrences.withColumn(
                "fits", running_total <= config.max_occurrences
            ).filter("fits")
        table = occurrences.toArrow().sort_by("document")
    match_counts, term_indices = (
        pc.list_flatten(table[name]).to_numpy().astype(np.intp)
        for name in ("sizes", "cues")
    )
    doc_indices = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["sizes"]).to_numpy()
    )
    sentence_indices = np.repeat(np.arange(len(match_counts)), match_counts)
    l2_penalties = (config.doubt / np.array([*term_stats.values()])) ** 2
    weights, leak = fit_noisy_or(
        table["toxic"].to_numpy(),
        doc_indices,
        sentence_indices,
        term_indices,
        l2_penalties,
    )
    return ToxicityModel(
        {
            term: weight
            for term, weight in zip(term_stats, weights.tolist(), strict=True)
            if weight
        },
        leak,
    )


def _score_batch(
    model: ToxicityModel, sentence_threshold: float, texts: TextBatch
) -> list:
    matches = _TermMatches(texts, pa.array(model.weights.keys(), pa.string()))
    weights = np.array([*model.weights.values()])
    logits = SENTENCE_BIAS + np.bincount(matches.sentence, weights[matches.cue])
    hazard = _compute_hazards(model.leak, matches.sentence_rows, logits, len(texts))
    toxic_indices = np.flatnonzero(_sigmoid(logits) >= sentence_threshold)
    toxic_sentences = pa.StructArray.from_arrays(
        [*matches.spans(toxic_indices), _sigmoid(logits[toxic_indices])],
        ["start", "end", "score"],
    )
    offsets = np.searchsorted(
        matches.sentence_rows[toxic_indices], np.arange(len(texts) + 1)
    )
    return [-np.expm1(-hazard), pa.ListArray.from_arrays(offsets, toxic_sentences)]


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = 0.25,
    text_column: str = "text",
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, and ``toxic_sentences`` with their code point spans and scores.

    Scores depend only on the text. Null or empty texts get the leak probability. Long texts are not truncated,
    and length alone does not raise the score. Every row is scored, and identical texts get identical scores.
    Output columns overwrite existing columns of the same name, and empty input produces empty output.
    """
    schema = f"score double, toxic_sentences {SENTENCES_SCHEMA}"
    return with_text_metrics(
        docs, partial(_score_batch, model, sentence_threshold), schema, text_column
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Keep only rows with a toxicity score below ``threshold``, leaving their columns unchanged."""
    score_column = unique_column_name(docs, "score")
    scored = with_text_metrics(
        docs,
        lambda texts: _score_batch(model, np.inf, texts)[:1],
        f"{score_column} double",
        text_column,
    )
    return scored.filter(col(score_column) < threshold).drop(score_column)
