"""Token IDs and counts match the tokenizer libraries, and the cache avoids re-encoding repeated text."""

from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_doc,
    documents,
    generate_text,
    write_documents,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows
from tillbook import session
from tillbook.llm import queries
from tillbook.llm.texts import TextBatch
from tillbook.llm.token_counts import CACHE_TABLE, count_tokens
from tillbook.llm.tokenizing import Tokenizer, tokenizer_path

SPACES = [
    " ",
    " ",
    " ",
    "\n",
    "\n",
    "\t",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "\u1680",
    "\u2003",
    "\u205f",
    "\u3000",
]
WORDS = [*"aJWéß×Σİ7.,'語😀", "'s", "'S", "\x00", "\u0301", "\u030c"]
SPECIAL_TOKENS = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<s>"]


@cache
def both(name: str):
    """Return our tokenizer and the reference library's function for encoding text to token IDs."""
    path = tokenizer_path(name)
    if name.endswith(".model"):
        return (
            Tokenizer(path),
            sentencepiece.SentencePieceProcessor(model_file=path).encode,
        )
    hf_tokenizer = tokenizers.Tokenizer.from_file(path)
    return (
        Tokenizer(path),
        lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids,
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(SPACES + WORDS + SPECIAL_TOKENS), max_size=14).map(
            "".join
        ),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_and_normalization_preserve_token_ids(name, texts):
    tokenizer, reference_encode = both(name)
    ids, offsets = tokenizer.encode(TextBatch(pa.array(texts)))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(reference_encode, texts))
    assert [
        reference_encode(tokenizer.normalized(text.encode()).decode()) for text in texts
    ] == list(map(reference_encode, texts))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batched_bpe_merges_match_reference_tokenizer(name, sample_data):
    tokenizer, reference_encode = both(name)
    texts = pq.read_table(sample_data / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts += [
        " ".join(tokenizer.vocabulary()[::7]),
        *(" ".join(char * n for n in range(70)) for char in "aЯ"),
    ]
    ids, offsets = tokenizer.encode(TextBatch(pa.array(texts)))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(reference_encode, texts))


@pytest.mark.parametrize("sizes", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"])
def test_token_counts_match_reference_tokenizer(spark, tmp_path, sizes):
    _, reference_encode = both(queries.COUNTING_VOCABULARY)
    docs = [*EDGE_CASE_DOCS, make_doc(1, "a " * 2048), make_doc(2, "A\n" * 2049)]
    counts = [
        (
            doc["doc_id"],
            len((doc["text"] or "").encode()),
            len(reference_encode(doc["text"] or "")),
        )
        for doc in docs
    ]
    expected = [(*row, row[2] > 2048) for row in counts]
    with session.settings(spark, sizes):
        assert_same_rows(
            queries.token_counts(spark, write_documents(tmp_path, docs)), expected
        )


def test_encodes_only_distinct_cache_misses_and_caches_per_tokenizer(spark, store):
    def count_and_get_cache_size(name: str, *texts: str) -> int:
        docs_df = documents(spark, [make_doc(*pair) for pair in enumerate(texts)])
        counts_df = count_tokens(docs_df, Tokenizer(tokenizer_path(name)), store).drop(
            "n_bytes"
        )
        assert_same_rows(
            counts_df,
            [(doc_id, len(both(name)[1](text))) for doc_id, text in enumerate(texts)],
        )
        return store.read(CACHE_TABLE).count()

    assert (
        count_and_get_cache_size(
            "word_bpe_49k.json", "Two words", "two \n WORDS ", "Two words", "other"
        )
        == 2
    )
    release = store.release_no
    assert (
        count_and_get_cache_size("word_bpe_49k.json", "OTHER") == 2
        and store.release_no == release
    )
    assert count_and_get_cache_size("word_bpe_49k.json", "other", "a new one") == 3
    assert count_and_get_cache_size("piece_bpe_32k.model", "other", "OTHER") == 5
