"""Document-level labels are sufficient to locate toxic sentences. The insults in this file are synthetic."""

import random
import zlib

import pandas as pd
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_doc,
    documents,
    generate_text,
    write_documents,
)
from tillbook.llm import queries
from tillbook.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    train_toxicity,
)

INSULTS = ["grobnik", "Zwölfling", "snarfhead"]


def generate_toxic_sentence(seed: int) -> str:
    return f"Ça {generate_text(seed, 4)[:-1]} “{random.Random(seed).choice(INSULTS)}” {generate_text(seed + 1, 3)}"


def generate_labelled_corpus(num_docs: int = 400) -> tuple[list[dict], list[tuple]]:
    """Return documents and their labels. Every fifth document contains one toxic sentence."""
    middle_sentences = [
        generate_toxic_sentence(i) if i % 5 == 0 else f"Ça {generate_text(i, 8)}"
        for i in range(num_docs)
    ]
    docs = [
        make_doc(i, f"{generate_text(2_000 + i)} {sentence} {generate_text(3_000 + i)}")
        for i, sentence in enumerate(middle_sentences)
    ]
    return docs, [(i, int(i % 5 == 0)) for i in range(num_docs)]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_locates_toxic_sentences_without_leaking_held_out_labels(spark, tmp_path):
    docs, labels = generate_labelled_corpus()
    labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in labels
    ]
    labels += [(None, 1), (901, 0), (902, None), (908, 0), (908, 0), (12_345, 1)]
    actual = queries.toxicity_scores(
        spark, write_documents(tmp_path, docs + EDGE_CASE_DOCS, labels)
    ).collect()
    assert len(actual) == len(docs + EDGE_CASE_DOCS)
    for row in actual:
        expected = (
            [generate_toxic_sentence(row.doc_id)]
            if row.doc_id in range(0, len(docs), 5)
            else []
        )
        assert [
            docs[row.doc_id]["text"][start:end] for start, end, _ in row.toxic_sentences
        ] == expected
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            len(expected),
        ) and 0 <= row.score <= 1


def test_held_out_sample_meets_recall_and_precision_thresholds(spark, sample_data):
    scores_pdf = (
        queries.toxicity_scores(spark, str(sample_data / "sf0.1"))
        .where("held_out")
        .toPandas()
    )
    scores_pdf = scores_pdf.merge(
        pd.read_parquet(sample_data / "sf0.1" / "labels.parquet")
    )
    true_positives = (scores_pdf.predicted & scores_pdf.toxic).sum()
    assert (
        true_positives >= 0.85 * scores_pdf.toxic.sum()
        and true_positives >= 0.93 * scores_pdf.predicted.sum()
    )


def test_detects_insult_by_stem_with_long_unseen_suffix(spark):
    variants = [
        f"grobnik{''.join(random.Random(i).choices('abcdefgh', k=4))}"
        for i in range(300)
    ]
    docs = [
        make_doc(i, f"{generate_text(i)} {variant if i % 5 == 0 else ''}")
        for i, variant in enumerate(variants)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int"
    )
    model = train_toxicity(documents(spark, docs), labels_df)
    unseen_df = documents(
        spark,
        [
            make_doc(1, f"{generate_text(1_001)} grobniktion"),
            make_doc(2, generate_text(1_002)),
        ],
    )
    assert [
        row.doc_id
        for row in drop_toxic(unseen_df, model, queries.TOXICITY_THRESHOLD).collect()
    ] == [2]


def test_learns_toxic_bigram_of_benign_words(spark):
    # A synthetic two-word insult. For each word, three in four documents containing it are non-toxic.
    endings = ["Wet blanket.", *["Wet.", "Blanket.", ""] * 3]
    docs = [
        make_doc(i, f"{generate_text(i, 30)} {endings[i % 10]}") for i in range(1_100)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i % 10 == 0)) for i in range(1_000)], "doc_id long, toxic int"
    )
    model = train_toxicity(documents(spark, docs), labels_df)
    non_toxic_df = drop_toxic(
        documents(spark, docs[1_000:]), model, queries.TOXICITY_THRESHOLD
    )
    assert {row.doc_id for row in non_toxic_df.collect()} == {
        i for i in range(1_000, 1_100) if i % 10
    }


def test_low_weight_feature_does_not_flag_long_document(spark):
    model = ToxicityModel({"the": 0.001}, leak=-5.0)
    assert (
        drop_toxic(
            documents(spark, [make_doc(1, generate_text(1, 50_000))]),
            model,
            queries.TOXICITY_THRESHOLD,
        ).count()
        == 1
    )


def test_training_with_tight_limits_still_learns_insults(spark):
    docs, labels = generate_labelled_corpus()
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = train_toxicity(
        documents(spark, docs),
        labels,
        TrainingConfig(200, max_cues=12, max_occurrences=250),
    )
    assert {feature[:4] for feature in model.weights} == {
        insult.lower()[:4] for insult in INSULTS
    }


@pytest.mark.parametrize("labels", [[], [(904, 0), (908, 0)]], ids=["none", "one kind"])
def test_model_flags_nothing_without_both_label_classes(spark, labels):
    model = train_toxicity(
        documents(spark, EDGE_CASE_DOCS),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    assert model.weights == {} and model.leak < 0
