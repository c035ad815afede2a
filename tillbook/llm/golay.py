"""Generate fuzzy join keys for 64-bit fingerprints using the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Flipping one bit
leaves that nearest codeword unchanged or, for a word at distance 3, may give one of five alternates.
Two fingerprints within distance 2 are each at most one bit flip from a common midpoint, so the nearest
codewords of the midpoint's segments form a key that both share.
"""

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the code.
GENERATOR_POLYNOMIAL = 0b110001110101
# (bit offset, width) of each fingerprint segment. Segments are zero-padded to WORD_BITS.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
ERRORS_PER_KEY = 2
NUM_ALTERNATE_CODEWORDS = 5
NO_KEY = -1


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (
            GENERATOR_POLYNOMIAL << (bit - CHECK_BITS)
        )
    return words


def segments_per_key(max_distance: int) -> int:
    """Return the largest k such that some k segments are guaranteed to have at most two bit errors in total.

    By the pigeonhole principle, the k of the three segments with the fewest errors hold at most k/3 of them.
    """
    valid_counts = [
        k
        for k in range(1, len(SEGMENTS) + 1)
        if k * max_distance // len(SEGMENTS) <= ERRORS_PER_KEY
    ]
    if max_distance < 0 or not valid_counts:
        raise ValueError(
            f"Three segments cannot cover a distance of {max_distance} bits"
        )
    return max(valid_counts)


class GolayKeyGenerator:
    """Generates keys such that any two fingerprints within Hamming distance ``max_distance`` share at least one."""

    def __init__(self, max_distance: int):
        self._choices = list(
            combinations(range(len(SEGMENTS)), segments_per_key(max_distance))
        )
        bit_masks = 1 << np.arange(WORD_BITS)
        error_patterns = np.array(
            [
                sum(bits)
                for weight in range(4)
                for bits in combinations(bit_masks.tolist(), weight)
            ]
        )
        error_table = np.zeros(1 << CHECK_BITS, np.int64)
        error_table[_compute_syndromes(error_patterns)] = error_patterns
        # XOR masks, indexed by syndrome, that map a word to its nearest codeword and to each alternate.
        self._ways = np.full((len(error_table), 1 + NUM_ALTERNATE_CODEWORDS), NO_KEY)
        self._ways[:, 0] = error_table
        neighbour_masks = (
            bit_masks
            ^ error_table[
                np.arange(len(error_table))[:, None] ^ _compute_syndromes(bit_masks)
            ]
        )
        for syndrome in np.flatnonzero(np.bitwise_count(error_table) == 3):
            self._ways[syndrome, 1:] = sorted(
                set(neighbour_masks[syndrome].tolist()) - {error_table[syndrome]}
            )

    def nearby_codewords(self, words: np.ndarray) -> np.ndarray:
        """Return the indices of each word's nearest codeword and five alternates (``NO_KEY`` if it has none)."""
        xor_masks = self._ways[_compute_syndromes(words)]
        return np.where(
            xor_masks == NO_KEY, NO_KEY, (words[:, None] ^ xor_masks) >> CHECK_BITS
        )

    def __call__(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of keys and their fingerprints. Each key uses at most one alternate codeword."""
        codewords = [
            self.nearby_codewords((fingerprints >> offset) & ((1 << width) - 1))
            for offset, width in SEGMENTS
        ]
        keys = []
        for subset_idx, subset in enumerate(self._choices):
            base_keys = sum(
                codewords[segment][:, :1] << (INDEX_BITS * segment)
                for segment in subset
            )
            keys.append(
                base_keys := base_keys | subset_idx << (INDEX_BITS * len(SEGMENTS))
            )
            for segment in subset:
                nearest = codewords[segment][:, :1]
                alternates = codewords[segment][:, 1:]
                keys.append(
                    np.where(
                        alternates == NO_KEY,
                        NO_KEY,
                        base_keys ^ ((nearest ^ alternates) << (INDEX_BITS * segment)),
                    )
                )
        key_matrix = np.hstack(keys)
        rows, columns = np.nonzero(key_matrix != NO_KEY)
        return key_matrix[rows, columns], fingerprints[rows]
