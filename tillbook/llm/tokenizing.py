"""Tokenize texts on executors with a ``tokenizers`` (.json) or ``sentencepiece`` (.model) vocabulary."""

import hashlib
import json
import os
import re
import string
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tillbook.llm.pair_merges import MAX_WORD_LENGTH, BpeMergeTable
from tillbook.llm.texts import TextBatch, byte_set, lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")

# Normalizer and pre-tokenizer steps in a .json vocabulary that process each word independently of its context.
NFC_NORMALIZER = {"type": "NFC"}
LOWERCASE_NORMALIZER = {"type": "Lowercase"}
WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
SPLIT_KEEPING_SPACES = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
SPLIT_DROPPING_SPACES = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
BYTE_LEVEL_NO_SPLIT = SPLIT_KEEPING_SPACES | {"use_regex": False}

WORD_DELIMITERS = byte_set(b" \n.,;:!?'\"()*#$%&-")
ASCII_LETTERS = np.frombuffer(byte_set(string.ascii_letters.encode()), np.bool_)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
# Characters with lead byte C3 are letters, except the multiplication (C3 97) and division (C3 B7) signs.
ACCENTED, TIMES, DIVIDED_BY = 0xC3, 0x97, 0xB7
# Matches words that no pipeline step splits or modifies, apart from case and a leading space.
PLAIN_WORD_PATTERN = f"^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]{{1,{MAX_WORD_LENGTH // 2 - 1}}}$"
SPECIAL_TOKEN_PATTERN = re.compile(r"<[\w|/]+>|\[\w+\]", re.ASCII)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def _get_pipeline_steps(section: dict | None, key: str) -> list[dict]:
    return section.get(key, [section]) if section else []


def _find_safe_split_offsets(texts: TextBatch) -> np.ndarray:
    """Return the text boundaries and the offsets where both pre-tokenizers split regardless of wider context.

    Splits are safe at the start of a whitespace run, between a letter and a punctuation mark, and between
    a single newline and a letter.
    """
    data = texts.bytes
    offsets = np.flatnonzero(texts.mask(WORD_DELIMITERS)[1:-1]) + 1
    prev_bytes = data[offsets - 1]
    after_word = prev_bytes > ord(" ")
    after_letter = ASCII_LETTERS.take(prev_bytes)
    multibyte_indices = np.flatnonzero(prev_bytes > 127)
    penultimate_bytes = data[offsets[multibyte_indices] - 2]
    after_word[multibyte_indices] = ~np.isin(penultimate_bytes, UNICODE_SPACE_BYTES)
    after_letter[multibyte_indices] = (penultimate_bytes == ACCENTED) & ~np.isin(
        prev_bytes[multibyte_indices], [TIMES, DIVIDED_BY]
    )
    offsets = offsets[after_letter | (after_word & (data[offsets] <= ord(" ")))]
    line_starts = offsets[data[offsets] == ord("\n")] + 1
    is_split = np.zeros(len(data), np.bool_)
    is_split[offsets] = is_split[line_starts[ASCII_LETTERS[data[line_starts]]]] = (
        is_split[texts.starts]
    ) = is_split[texts.ends] = True
    return np.flatnonzero(is_split)


def ids_as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the token ids between each pair of consecutive ``offsets`` into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * ID_TYPE.itemsize),
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _unpack_values_and_offsets(
    values: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1) // dtype.itemsize
    return np.frombuffer(data_buffer, dtype, offsets[-1]), offsets


class Tokenizer:
    """A tokenizer whose vocabulary is read on the driver and serialized with the tasks.

    Produces the same ids as the underlying library, without adding special tokens, truncating or padding.
    If the config guarantees that no token crosses a word boundary, each distinct word in a batch is
    encoded once, and plain words are encoded in bulk. This fast path is several times faster.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self._kind = {".json": "tokenizers", ".model": "sentencepiece"}.get(
            Path(path).suffix
        )
        if self._kind is None:
            raise ValueError(f"{path} is neither a .json nor a .model vocabulary")
        self.version = hashlib.sha256(
            self._content + version(self._kind).encode()
        ).hexdigest()[:32]
        self._merges: BpeMergeTable | None = None
        self._drops_spaces = self._folds_case = False
        self._special: list[bytes] = []
        if self._kind == "tokenizers":
            self._study(json.loads(self._content))

    def _study(self, config: dict) -> None:
        normalizers = _get_pipeline_steps(config.get("normalizer"), "normalizers")
        pre_tokenizers = _get_pipeline_steps(
            config.get("pre_tokenizer"), "pretokenizers"
        )
        added_tokens = config.get("added_tokens", [])
        drops_spaces = pre_tokenizers == [SPLIT_DROPPING_SPACES, BYTE_LEVEL_NO_SPLIT]
        supported_normalizers = (
            [NFC_NORMALIZER, LOWERCASE_NORMALIZER, WHITESPACE_NORMALIZER]
            if drops_spaces
            else [NFC_NORMALIZER, LOWERCASE_NORMALIZER]
        )
        if (
            (drops_spaces or pre_tokenizers == [SPLIT_KEEPING_SPACES])
            and all(step in supported_normalizers for step in normalizers)
            and all(
                SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
                for token in added_tokens
            )
            and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
            and BpeMergeTable.can_apply(config["model"])
        ):
            self._merges = BpeMergeTable(config["model"])
            self._drops_spaces, self._folds_case = (
                drops_spaces,
                LOWERCASE_NORMALIZER in normalizers,
            )
            self._special = [
                token["content"].encode().lower() for token in added_tokens
            ]

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_library"}

    @cached_property
    def _library(self):
        if self._kind == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        # Disable the library's parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        backend = tokenizers.Tokenizer.from_buffer(self._content)
        backend.no_truncation()
        backend.no_padding()
        return backend

    def vocabulary(self) -> list[str]:
        """Return the decoded text of every token, indexed by token id."""
        if self._kind == "sentencepiece":
            pieces = self._library.id_to_piece(list(range(len(self._library))))
            return [piece.replace("▁", " ").replace("<0x0A>", "\n") for piece in pieces]
        all_ids = [[token_id] for token_id in range(self._library.get_vocab_size())]
        return self._library.decode_batch(all_ids, skip_special_tokens=False)

    def normalized(self, text: bytes) -> bytes:
        """Normalize whitespace and case where doing so cannot change the token ids."""
        if self._drops_spaces:
            text = b" ".join(text.split())
        # Special tokens are matched before lowercasing, and a combining mark may compose with only one case of a letter.
        if self._folds_case and b"\xcc" not in text and b"\xcd" not in text:
            lowercased = text.lower()
            return (
                text
                if any(special_token in lowercased for special_token in self._special)
                else lowercased
            )
        return text

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and its offsets: the start of each text, then the end of the last."""
        if self._merges is None:
            return self._by_library(texts.strings)
        split_offsets = _find_safe_split_offsets(texts)
        word_indices = np.delete(
            np.arange(len(split_offsets)), np.searchsorted(split_offsets, texts.ends)
        )
        words = texts.between(split_offsets).take(word_indices).dictionary_encode()
        ids, token_offsets = _unpack_values_and_offsets(
            self._word_ids(words.dictionary).take(words.indices), ID_TYPE
        )
        return (
            ids,
            token_offsets[np.searchsorted(split_offsets[word_indices], texts.bounds)],
        )

    def _by_library(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        def encode_text(text: str) -> list[int]:
            if self._kind == "sentencepiece":
                return self._library.encode(text)
            return self._library.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids

        ids_per_text = [
            np.array(encode_text(text), ID_TYPE) for text in strings.to_pylist()
        ]
        return np.concatenate(
            [np.empty(0, ID_TYPE), *ids_per_text]
        ), lengths_to_offsets([len(ids) for ids in ids_per_text])

    def _word_ids(self, words: pa.Array) -> pa.Array:
        is_plain = np.asarray(pc.match_substring_regex(words, PLAIN_WORD_PATTERN))
        plain_words = words.filter(is_plain)
        plain_words = (
            pc.ascii_ltrim(plain_words, " ") if self._drops_spaces else plain_words
        )
        plain_words = pc.utf8_lower(plain_words) if self._folds_case else plain_words
        encodings = [
            self._by_library(words.filter(~is_plain)),
            self._merges.encode(
                *_unpack_values_and_offsets(plain_words, np.dtype(np.uint8))
            ),
        ]
        original_order = (
            np.where(
                is_plain, (~is_plain).sum() + is_plain.cumsum(), (~is_plain).cumsum()
            )
            - 1
        )
        return pa.concat_arrays(
            [ids_as_binary(*encoding) for encoding in encodings]
        ).take(original_order)
