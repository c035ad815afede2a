"""Tests for the output of each pipeline stage, and for empty input handling in every query and stage."""

from collections import Counter

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    COLUMNS,
    EDGE_CASE_DOCS,
    make_doc,
    generate_text,
    write_documents,
)
from tests.llm.test_toxicity import generate_labelled_corpus
from tests.support import assert_same_rows
from tillbook.llm import queries
from tillbook.llm.tokenizing import tokenizer_path
from tillbook.sources.scratch import spill

# The credential is fake.
DOC_WITH_SECRET = make_doc(
    500, f"{generate_text(500)} token = 'q8Zr2LmX90vTk4Bw'", source="code"
)
DUPLICATE_DOCS = [
    make_doc(501, generate_text(501, 3_000)),
    make_doc(502, generate_text(501, 3_000).upper()),
    make_doc(503, generate_text(501, 3_000) + " end"),
]


def ids(docs: list) -> Counter:
    return Counter(row["doc_id"] for row in docs)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    """Run the pipeline and return its input rows and each stage's output rows, keyed by stage name."""
    docs, labels = generate_labelled_corpus(300)
    rows_by_stage = {
        "input": [*docs, DOC_WITH_SECRET, *DUPLICATE_DOCS, *EDGE_CASE_DOCS]
    }

    def spill_and_capture(df, name):
        spilled_df = spill(df, name)
        rows_by_stage[name] = spilled_df.collect()
        return spilled_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "spill", spill_and_capture)
        corpus_pipeline.run(
            spark,
            write_documents(
                tmp_path_factory.mktemp("corpus"), rows_by_stage["input"], labels
            ),
        )
    return rows_by_stage


def test_all_stages_except_last_preserve_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(stages[name][0].asDict()) == COLUMNS + CONFLICTING_COLUMN_NAMES
        assert {value for row in stages[name] for value in row[len(COLUMNS) :]} == {
            "extra"
        }


def test_toxicity_stage_drops_only_toxic_documents(stages):
    assert ids(stages["input"]) - ids(stages["toxicity"]) == Counter(range(0, 300, 5))


def test_deduplication_keeps_one_row_per_cluster(stages):
    assert ids(stages["toxicity"]) - ids(stages["near_duplicates"]) == Counter(
        [502, 503, None, 902, 903, 908]
    )


def test_redacts_secret(stages):
    text = DOC_WITH_SECRET["text"].replace("q8Zr2LmX90vTk4Bw", "[SECRET]")
    redacted_row = (500, text, "en", "code", len(text))
    expected = [
        redacted_row if row.doc_id == 500 else row[:5]
        for row in stages["near_duplicates"]
    ]
    assert_same_rows([row[:5] for row in stages["secrets"]], expected)


def test_small_sources_are_upsampled_at_most_three_times(stages):
    counts = ids(stages["mixing"])
    assert (
        counts[500] == counts[907] == counts[None] == max(counts.values()) == 3
        and counts[901] == 0
    )
    assert set(stages["mixing"]) <= set(stages["secrets"])


def test_packed_sequences_decode_to_mixed_documents(stages):
    tokenizer = tokenizers.Tokenizer.from_file(
        tokenizer_path(queries.PACKING_VOCABULARY)
    )
    tokens_by_row = {}
    for piece in sorted(stages["packing"], key=lambda piece: piece.start):
        tokens_by_row.setdefault((piece.row_no, piece.doc_id), []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    decoded = [
        (doc_id, tokenizer.decode(tokens[:-1], skip_special_tokens=False))
        for (_, doc_id), tokens in tokens_by_row.items()
    ]
    assert_same_rows(decoded, [row[:2] for row in stages["mixing"]])


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.secret_spans,
        queries.licence_labels,
        queries.source_mix,
        queries.packed_sequences,
        queries.token_counts,
        queries.repeated_passages,
        queries.toxicity_scores,
        queries.simhash_duplicates,
        queries.quality_verdicts,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    result_df = query(spark, write_documents(tmp_path, []))
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []
