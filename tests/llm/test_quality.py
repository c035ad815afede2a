"""Base quality metrics are exact, and distribution distances separate prose from deliberately corrupted text."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import (
    LONG_DOC_ID,
    EDGE_CASE_DOCS,
    make_doc,
    documents,
    generate_text,
    split_on_whitespace,
    write_documents,
)
from tests.support import assert_same_rows
from tillbook.llm.quality import (
    jensen_shannon_distances,
    evaluate_quality,
    build_language_references,
)
from tillbook.llm.queries import quality_verdicts

PROSE_DOCS = [
    make_doc(i, generate_text(i, 20 + 3 * i, lang), lang)
    for i, lang in enumerate(["en", "de"] * 50)
]
LOW_QUALITY_DOCS = [
    make_doc(200, generate_text(200, 200).upper()),
    make_doc(201, generate_text(201, 200).replace(" ", "### ")),
    make_doc(
        202, " ".join(word for word in generate_text(202, 600).split() if len(word) > 5)
    ),
    make_doc(203, " ".join(map(str, random.Random(0).sample(range(10**6), 200)))),
    make_doc(204, generate_text(204, 400, "de"), lang="en"),
]
REPETITIVE_DOCS = [
    make_doc(
        300,
        f"{generate_text(300, 15)} {generate_text(301, 70)} {generate_text(300, 15)}",
    ),
    make_doc(
        301,
        f"{generate_text(300, 15)} {generate_text(301, 69)} {generate_text(300, 15)}",
    ),
    make_doc(302, "a " * 9),
    make_doc(303, "x <y>\n\n \nx <y>\n\n \nx <y>\r\nx <y>"),
]
UNKNOWN_LANGUAGE_DOC = make_doc(400, generate_text(400).upper(), lang="xx")
DOCS = [
    *PROSE_DOCS,
    *LOW_QUALITY_DOCS,
    *REPETITIVE_DOCS,
    UNKNOWN_LANGUAGE_DOC,
    *EDGE_CASE_DOCS,
]


def expected_base_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory) -> list:
    return quality_verdicts(
        spark, write_documents(tmp_path_factory.mktemp("quality"), DOCS)
    ).collect()


def test_base_metrics_match_reference_implementation(found):
    assert_same_rows(
        [row[:7] for row in found],
        [(doc["doc_id"], *expected_base_metrics(doc["text"])) for doc in DOCS],
    )
    assert not any(row.kept for row in found if row.base_failed)


def test_keeps_prose_and_drops_low_quality_docs_that_pass_base_rules(found):
    by_id = {row.doc_id: row for row in found}
    assert (
        all(by_id[doc["doc_id"]].kept for doc in PROSE_DOCS) and by_id[LONG_DOC_ID].kept
    )
    assert not any(
        by_id[doc["doc_id"]].kept or by_id[doc["doc_id"]].base_failed
        for doc in LOW_QUALITY_DOCS
    )


def test_distance_is_null_for_short_text_or_too_few_documents(found):
    by_id = {row.doc_id: row for row in found}
    assert by_id[0].word_distance is None and by_id[0].character_distance is not None
    assert by_id[400][-3:] == by_id[907][-3:] == (True, None, None)


def test_language_reference_uses_most_frequent_words_regardless_of_length(spark):
    # A synthetic language in which document 0 contains none of the common words.
    common_words = [
        f"{stem}{suffix}"
        for stem in ("kawe", "mivu", "sozi", "peha")
        for suffix in ("ter", "sta", "gel", "dorin")
    ]

    def make_text(seed: int, extra_words: list[str]) -> str:
        words = [
            word for word in generate_text(seed, 150).split() if len(word) > 5
        ] + extra_words
        return " ".join(random.Random(seed).sample(words, len(words)))

    docs_df = documents(
        spark,
        [
            make_doc(i, make_text(i, common_words * 6 if i else []), "xx")
            for i in range(30)
        ],
    )
    assert {
        entry.word: entry["count"]
        for entry in build_language_references(docs_df).first().words
    } == dict.fromkeys(common_words, 174)
    assert [
        row.doc_id for row in evaluate_quality(docs_df).where("NOT kept").collect()
    ] == [0]


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distances(
        np.array([[4, 0], [1, 1], [0, 9]]), np.array([2, 0])
    )
    assert distances == pytest.approx([0, (1.5 - 0.75 * np.log2(3)) ** 0.5, 1])


def test_quality_verdicts_agree_with_sample_labels(spark, sample_data):
    verdicts_pdf = (
        quality_verdicts(spark, str(sample_data / "sf0.01"))
        .where("NOT base_failed")
        .toPandas()
    )
    keep_rate = (
        verdicts_pdf.merge(pd.read_parquet(sample_data / "sf0.01" / "labels.parquet"))
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.2
