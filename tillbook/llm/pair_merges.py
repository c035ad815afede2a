"""Vectorized byte-level BPE merges for batches of short words."""

import numpy as np

from tillbook.llm.texts import lengths_to_offsets

POSITION_BITS = 6
MAX_WORD_LENGTH = 2**POSITION_BITS
# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Fibonacci hashing: 2 ** 64 divided by the golden ratio, which spreads keys evenly over slots.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bytes_to_unicode() -> list[str]:
    """Return the Unicode character that represents each byte value."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in PRINTABLE_BYTES else next(fallback_code_points))
        for byte in range(256)
    ]


class BpeMergeTable:
    """The ``model`` section of a JSON vocabulary as arrays, with a hash table from id pairs to merge ranks."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._inner, self._last = (
            np.int32([vocab[byte + end] for byte in bytes_to_unicode()])
            for end in ("", suffix)
        )
        self._merged = np.int32([vocab[left + right] for left, right in merges])
        self._pairs = np.int64(
            [*(vocab[left] << 32 | vocab[right] for left, right in merges), -1]
        )
        self._never = len(merges)
        self._slot_bits = (4 * len(merges) + 1).bit_length()
        table = [self._never] * (2**self._slot_bits + len(merges) + 1)
        # The last merge of a duplicated pair takes precedence, so insert in reverse for probing to find it first.
        for rank, slot in reversed(
            list(enumerate(self._slots(self._pairs[:-1]).tolist()))
        ):
            table[table.index(self._never, slot)] = rank
        self._table = np.int32(table)

    @staticmethod
    def can_apply(model: dict) -> bool:
        """Return whether the model is plain BPE with a token for every single byte."""
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        suffixes = {"", model.get("end_of_word_suffix") or ""}
        is_plain_bpe = model.get("type") == "BPE" and not any(
            map(model.get, unsupported_options)
        )
        return is_plain_bpe and all(
            byte + end in model["vocab"]
            for byte in bytes_to_unicode()
            for end in suffixes
        )

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (
            pairs.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(pairs)
        ranks = self._table[slots]
        collisions = np.flatnonzero(
            (self._pairs.take(ranks) != pairs) & (ranks != self._never)
        )
        while len(collisions):
            slots[collisions] += 1
            ranks[collisions] = probed_ranks = self._table[slots[collisions]]
            collisions = collisions[
                (self._pairs[probed_ranks] != pairs[collisions])
                & (probed_ranks != self._never)
            ]
        return ranks.reshape(left.shape)

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray, best: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the ``best`` pair in each column and look up the ranks of the newly adjacent pairs."""
        position = best & (MAX_WORD_LENGTH - 1)
        columns = np.arange(len(best))
        shift_mask = np.arange(len(ranks), dtype=np.int32)[:, None] >= position
        ids, ranks = (
            rows[:-1] + np.diff(rows, axis=0) * shift_mask[: len(rows) - 1]
            for rows in (ids, ranks)
        )
        ids[position, columns] = self._merged.take(best >> POSITION_BITS)
        for row in (position - 1, position):
            in_bounds = np.flatnonzero((row >= 0) & (row < len(ranks)))
            flat_idx = row[in_bounds] * len(best) + in_bounds
            ranks.put(
                flat_idx,
                self._ranks(ids.take(flat_idx), ids.take(flat_idx + len(best))),
            )
        return ids, ranks

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and token offsets of the words delimited by ``offsets`` in ``data``.

        Words must be 1 to ``MAX_WORD_LENGTH`` bytes long. Words with the same token count form the columns
        of one matrix. Each merge shortens them all by one token, after which the words of that byte
        length are appended.
        """
        sizes, finished = np.diff(offsets), []
        max_size = int(sizes.max(initial=1))
        words = np.arange(0)
        ids = np.zeros((max_size, 0), np.int32)
        ranks = np.zeros((max_size - 1, 0), np.int32)
        for size in range(max_size, 0, -1):
            new_words = np.flatnonzero(sizes == size)
            word_bytes = data[offsets[new_words] + np.arange(size)[:, None]]
            new_ids = np.vstack(
                [self._inner.take(word_bytes[:-1]), self._last.take(word_bytes[-1:])]
            )
            words = np.append(words, new_words)
            ids = np.hstack([ids, new_ids])
            ranks = np.hstack([ranks, self._ranks(new_ids[:-1], new_ids[1:])])
            merge_keys = (
                ranks << POSITION_BITS | np.arange(size - 1, dtype=np.int32)[:, None]
            )
            best = merge_keys.min(axis=0, initial=self._never << POSITION_BITS)
            done, active = (
                np.flatnonzero((best >> POSITION_BITS == self._never) == is_done)
                for is_done in (True, False)
            )
            finished.append((words[done], ids.take(done, axis=1)))
            sizes[words[done]], words = size, words[active]
            if size > 1:
                ids, ranks = self._merge_once(
                    ids.take(active, axis=1), ranks.take(active, axis=1), best[active]
                )
        offsets = lengths_to_offsets(sizes)
        encoded = np.empty(offsets[-1], np.int32)
        for words, ids in finished:
            encoded[offsets[words] + np.arange(len(ids))[:, None]] = ids
        return encoded, offsets
