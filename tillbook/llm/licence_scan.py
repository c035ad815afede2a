"""Detect licence notices using a positional inverted index of their rarest words."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillbook.llm.licence_notices import LICENCE_NAMES, TEMPLATES, NoticeTemplate
from tillbook.llm.texts import (
    ALPHANUMERIC,
    TextBatch,
    WordBatch,
    map_text_batches,
    with_text_metrics,
)

UNKNOWN_WORD_ID = -1
START_BATCH_SIZE = 4096
RESULT_SCHEMA = (
    "n_words long, licence_names array<struct<word: long, label: string>>, "
    "licence_notices array<struct<first_word: long, last_word: long, label: string, score: double>>"
)


class NoticeMatch(NamedTuple):
    """The word span of a template match, scored by the fraction of the template's weight that matched."""

    first_word: int
    last_word: int
    label: str
    score: float


def _tokenize(text: str) -> list[str]:
    batch = TextBatch(pa.array([text]))
    return pc.ascii_lower(batch.words(batch.mask(ALPHANUMERIC)).strings).to_pylist()


def _find_phrase_starts(word_ids: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        word_ids[: max(len(word_ids) - len(phrase) + 1, 0)] == phrase[0]
    )
    for offset in range(1, len(phrase)):
        starts = starts[word_ids[starts + offset] == phrase[offset]]
    return starts


class _Vocabulary:
    """Maps the words in licence texts to integer ids."""

    def __init__(self, texts: Iterable[str]):
        self.words = pa.array(
            sorted(set(_tokenize(" ".join(texts)))), pa.large_string()
        )

    def ids_of(self, text: str) -> np.ndarray:
        return self.read(TextBatch(pa.array([text])))[1]

    def read(self, batch: TextBatch) -> tuple[WordBatch, np.ndarray]:
        words = batch.words(batch.mask(ALPHANUMERIC))
        return (
            words,
            pc.index_in(pc.ascii_lower(words.strings), self.words)
            .fill_null(UNKNOWN_WORD_ID)
            .to_numpy(),
        )

    def _document_counts(self, batch: TextBatch) -> list:
        words, word_ids = self.read(batch)
        is_present = np.zeros((len(batch), len(self.words) + 1), np.bool_)
        # The last column is set for every document, so its sum is the total document count.
        is_present[words.rows(), word_ids] = is_present[:, UNKNOWN_WORD_ID] = True
        return [np.arange(is_present.shape[1]), is_present.sum(axis=0)]

    def inverse_document_frequencies(
        self, docs: DataFrame, text_column: str
    ) -> np.ndarray:
        counts = np.zeros(len(self.words) + 1)
        batch_counts = map_text_batches(
            docs, self._document_counts, "word long, documents long", text_column
        )
        for word_id, doc_count in (
            batch_counts.groupBy("word").sum("documents").collect()
        ):
            counts[word_id] = doc_count
        return 1 + np.log(
            (counts[UNKNOWN_WORD_ID] + 1) / (counts[:UNKNOWN_WORD_ID] + 1)
        )


class _CompiledTemplate:
    """A template encoded as word ids with IDF weights."""

    def __init__(
        self, template: NoticeTemplate, vocabulary: _Vocabulary, idf: np.ndarray
    ):
        self.label = template.label
        self.ids = vocabulary.ids_of(template.text)
        self.weights = idf[self.ids]
        self.key_phrases = [
            vocabulary.ids_of(phrase) for phrase in template.key_phrases
        ]

    def rarest_places(self, min_score: float) -> np.ndarray:
        """Return the positions of the rarest words, at least one of which must match to reach ``min_score``."""
        order = np.argsort(-self.weights, kind="stable")
        cutoff = np.searchsorted(
            np.cumsum(self.weights[order]),
            (1 - min_score) * self.weights.sum(),
            "right",
        )
        return order[: cutoff + 1]

    def with_key_phrases(
        self, word_ids: np.ndarray, starts: np.ndarray, slack: int
    ) -> np.ndarray:
        """Filter ``starts`` to those whose template span, padded by ``slack``, contains every key phrase."""
        for phrase in self.key_phrases:
            phrase_starts = _find_phrase_starts(word_ids, phrase)
            max_starts = starts + len(self.ids) + slack - len(phrase)
            starts = starts[
                np.searchsorted(phrase_starts, starts - slack)
                < np.searchsorted(phrase_starts, max_starts, "right")
            ]
        return starts

    def matches(
        self, word_ids: np.ndarray, starts: np.ndarray, slack: int, min_score: float
    ) -> Iterator[NoticeMatch]:
        """Return matches at ``starts`` that reach ``min_score``, allowing words to shift by up to ``slack`` positions."""
        expected = starts[:, None] + np.arange(len(self.ids))
        matched = np.full(expected.shape, -1)
        # Apply the smallest shift last so that the nearest match overwrites the others.
        for shift in sorted(range(-slack, slack + 1), key=abs, reverse=True):
            positions = expected + shift
            is_match = (
                (word_ids.take(positions, mode="clip") == self.ids)
                & (positions >= 0)
                & (positions < len(word_ids))
            )
            matched[is_match] = positions[is_match]
        scores = 1 - ((matched < 0) * self.weights).sum(axis=1) / self.weights.sum()
        matched = matched[scores >= min_score]
        scores = scores[scores >= min_score]
        first_words = np.where(matched < 0, len(word_ids), matched).min(axis=1)
        last_words = matched.max(axis=1)
        return map(
            NoticeMatch,
            first_words.tolist(),
            last_words.tolist(),
            repeat(self.label),
            scores.tolist(),
        )


class _InvertedIndex:
    """Maps each rare word to its (template index, word offset) postings."""

    def __init__(
        self, templates: list[_CompiledTemplate], min_score: float, slack: int
    ):
        self._patterns = templates
        self._min_score = min_score
        self._slack = slack
        self.postings = defaultdict(list)
        for template_idx, template in enumerate(templates):
            for offset in template.rarest_places(min_score).tolist():
                self.postings[int(template.ids[offset])].append((template_idx, offset))

    def _matches(
        self, word_ids: np.ndarray, rare_positions: np.ndarray
    ) -> Iterator[tuple[float, NoticeMatch]]:
        candidates = defaultdict(list)
        for word_id in set(word_ids[rare_positions].tolist()):
            positions = rare_positions[word_ids[rare_positions] == word_id]
            for template_idx, offset in self.postings[word_id]:
                candidates[template_idx].append(positions - offset)
        for template_idx, candidate_starts in candidates.items():
            template = self._patterns[template_idx]
            # Deduplicate candidate start positions so that each is verified only once.
            starts = template.with_key_phrases(
                word_ids, np.unique(np.concatenate(candidate_starts)), self._slack
            )
            total_weight = float(template.weights.sum())
            for batch_offset in range(0, len(starts), START_BATCH_SIZE):
                for notice in template.matches(
                    word_ids,
                    starts[batch_offset:][:START_BATCH_SIZE],
                    self._slack,
                    self._min_score,
                ):
                    yield -notice.score * total_weight, notice

    def notices(
        self, word_ids: np.ndarray, rare_positions: np.ndarray
    ) -> list[NoticeMatch]:
        """Return the notices around ``rare_positions``. Where they mostly overlap, keep the highest matched weight."""
        covered = np.zeros(len(word_ids), np.bool_)
        selected = []
        for _, notice in sorted(self._matches(word_ids, rare_positions)):
            span = covered[notice.first_word : notice.last_word + 1]
            if 2 * np.count_nonzero(span) <= len(span):
                span[:] = True
                selected.append(notice)
        return sorted(selected)


def find_licences(
    docs: DataFrame,
    templates: Sequence[NoticeTemplate] = TEMPLATES,
    names: Mapping[str, str] = LICENCE_NAMES,
    min_score: float = 0.7,
    slack: int = 4,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``licence_names`` (the positions and labels of ``names``) and ``licence_notices``.

    The first pass over all documents weights the template words by inverse document frequency. The
    second looks up each document's rare licence words in the index. A notice matches where words with at
    least ``min_score`` of a template's weight occur within ``slack`` of their expected positions and all
    its key phrases are present. Words are alphanumeric runs, zero-indexed, with ASCII letters lowercased.

    Null or empty texts have no words, and long texts are not truncated. Ties between overlapping notices
    are broken by position, then label. Every row, including duplicates, gets a result and counts towards
    the frequencies. Result columns overwrite those of the same name, and empty input gives empty output.
    """
    vocabulary = _Vocabulary(
        [
            *names,
            *(
                " ".join([template.text, *template.key_phrases])
                for template in templates
            ),
        ]
    )
    idf = vocabulary.inverse_document_frequencies(docs, text_column)
    index = _InvertedIndex(
        [_CompiledTemplate(template, vocabulary, idf) for template in templates],
        min_score,
        slack,
    )
    phrases = [(vocabulary.ids_of(name), label) for name, label in names.items()]
    is_rare = np.isin(np.arange(len(idf) + 1), list(index.postings))

    def scan_batch(batch: TextBatch) -> list:
        words, word_ids = vocabulary.read(batch)
        name_matches = [[] for _ in batch.each]
        notices = [[] for _ in batch.each]
        for phrase, label in phrases:
            starts = _find_phrase_starts(word_ids, phrase)
            for start, row in zip(
                starts, batch.row_at(words.starts[starts]), strict=True
            ):
                if start + len(phrase) <= words.firsts[row + 1]:
                    name_matches[row].append((start - words.firsts[row], label))
        rare_mask = is_rare[word_ids]
        for row in np.unique(batch.row_at(words.starts[rare_mask])):
            doc_slice = slice(*words.firsts[row : row + 2])
            notices[row] = index.notices(
                word_ids[doc_slice], np.flatnonzero(rare_mask[doc_slice])
            )
        return [words.counts(), list(map(sorted, name_matches)), notices]

    return with_text_metrics(docs, scan_batch, RESULT_SCHEMA, text_column)
