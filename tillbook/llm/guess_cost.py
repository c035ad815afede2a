"""Estimate the cost of guessing a password.

Following Wheeler (2016), the estimate is the minimum-cost segmentation into dictionary words, dates,
repeats, keyboard walks and random characters. Costs are in bits (log2 of the number of guesses), so
segment costs are additive. Time and memory are linear in the password length.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from math import inf, log2
from typing import NamedTuple

# Common passwords, placeholders and base words, most likely first.
COMMON_WORDS = """
    password admin secret test none null true false changeme example default sample dummy placeholder todo
    your here my the key token pass user root guest login welcome letmein iloveyou hello love master access
    dragon monkey shadow sunshine princess football baseball soccer hockey superman batman starwars freedom
    whatever trustno hunter ranger killer secure private public super server system database computer internet
    company office service manager backup oracle mysql postgres prod dev local temp demo new old qwerty
    spring summer autumn winter january february march april may june july august september october november
    december monday friday sunday red blue green black white orange purple yellow silver gold apple banana
    cookie cheese coffee pepper flower tiger horse eagle dog cat angel star moon sun fire water money magic
    happy lucky family friend michael jordan jennifer jessica daniel thomas robert charlie andrew ashley
""".split()
# Digits and symbols commonly substituted for letters.
LEET_SUBSTITUTIONS = {
    "4": "a",
    "@": "a",
    "8": "b",
    "3": "e",
    "1": "i",
    "!": "i",
    "0": "o",
    "5": "s",
    "$": "s",
    "7": "t",
}
# US keyboard layout, unshifted and shifted. Each row is offset by half a key from the one above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_KEYBOARD_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
KEY_POSITIONS = {
    key: (row, 2 * column + row)
    for rows in (KEYBOARD_ROWS, SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

DAY = r"(?:0[1-9]|[12]\d|3[01])"
MONTH = r"(?:0[1-9]|1[0-2])"
YEAR = r"(?:19|20)\d\d"
DATE_ORDERS = (
    (DAY, MONTH, YEAR),
    (MONTH, DAY, YEAR),
    (YEAR, MONTH, DAY),
    (DAY, MONTH, r"\d\d"),
    (MONTH, DAY, r"\d\d"),
)
DATE_SEPARATORS = ("", "-", "/", r"\.")
DATE_PATTERNS = [
    separator.join(order) for order in DATE_ORDERS for separator in DATE_SEPARATORS
]
NUM_YEARS = 200
DATE_BITS = {YEAR: log2(NUM_YEARS)} | dict.fromkeys(
    DATE_PATTERNS, log2(NUM_YEARS * 366 * len(DATE_SEPARATORS))
)

# Per-segment cost of guessing the pattern type.
MATCH_PENALTY_BITS = 2.0
MAX_UNIT_LENGTH = 24
SHORTEST_WALK, LONGEST_WALK = 3, 32


class PatternMatch(NamedTuple):
    """A span of a password with its pattern type and guess cost in bits."""

    pattern: str
    start: int
    end: int
    bits: float


def bits_per_character(value: str) -> float:
    """Return the entropy of one random character from the smallest standard alphabet that covers ``value``."""
    if (
        re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value)
        and not value.isalpha()
        and not value.isdigit()
    ):
        return 4.0
    class_sizes = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 33}
    return log2(
        sum(
            size
            for char_class, size in class_sizes.items()
            if re.search(char_class, value)
        )
        or 1
    )


def _match_dates(value: str) -> Iterator[PatternMatch]:
    for candidate in re.finditer(r"\d[-/.\d]{3,}", value, re.ASCII):
        for pattern, bits in DATE_BITS.items():
            for date in re.compile(f"(?=({pattern}))", re.ASCII).finditer(
                value, *candidate.span()
            ):
                yield PatternMatch("date", *date.span(1), bits)


def _get_key_offset(before: str, after: str) -> tuple[int, int] | None:
    if before in KEY_POSITIONS and after in KEY_POSITIONS:
        offset = tuple(
            end - start
            for start, end in zip(
                KEY_POSITIONS[before], KEY_POSITIONS[after], strict=True
            )
        )
        return offset if offset in ADJACENT_KEY_OFFSETS else None
    return None


def _match_keyboard_walks(value: str) -> Iterator[PatternMatch]:
    """Yield keyboard walks, scored by starting key, length, initial direction, turns and Shift changes."""
    offsets = list(map(_get_key_offset, value, value[1:]))
    shifted_keys = set("".join(SHIFTED_KEYBOARD_ROWS))
    for start in range(len(offsets)):
        bits, direction = log2(len(KEY_POSITIONS)), None
        for length, offset in enumerate(offsets[start : start + LONGEST_WALK - 1], 2):
            if offset is None:
                break
            end = start + length
            bits += (offset != direction) * log2(len(ADJACENT_KEY_OFFSETS))
            bits += (value[end - 1] in shifted_keys) != (value[end - 2] in shifted_keys)
            direction = offset
            if length >= SHORTEST_WALK:
                yield PatternMatch("walk", start, end, bits + log2(length))


class GuessCostEstimator:
    """Estimates guess cost using ``words`` as a ranked dictionary, most likely first."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        self._ranks = {
            word.lower(): rank for rank, word in reversed(list(enumerate(words, 1)))
        }
        self._prefixes = {
            word[:length] for word in self._ranks for length in range(1, len(word) + 1)
        }

    def _words(self, value: str) -> Iterator[PatternMatch]:
        """Yield dictionary matches, scored by rank plus one bit per leet substitution and capital (one for all caps)."""
        for start in range(len(value)):
            normalized = ""
            for end in range(start + 1, len(value) + 1):
                normalized += LEET_SUBSTITUTIONS.get(
                    value[end - 1], value[end - 1].lower()
                )
                if normalized not in self._prefixes:
                    break
                if normalized in self._ranks:
                    token = value[start:end]
                    case_bits = 1 if token.isupper() else sum(map(str.isupper, token))
                    leet_bits = sum(char in LEET_SUBSTITUTIONS for char in token)
                    yield PatternMatch(
                        "word",
                        start,
                        end,
                        log2(self._ranks[normalized]) + case_bits + leet_bits,
                    )

    def _repeats(self, value: str) -> Iterator[PatternMatch]:
        """Yield repeat matches, scored by the cost of the repeated unit and the repeat count."""
        for period in range(1, min(MAX_UNIT_LENGTH, len(value) // 2) + 1):
            start = 0
            for is_equal, run in groupby(map(str.__eq__, value, value[period:])):
                run_length = sum(1 for _ in run)
                unit = value[start : start + period]
                if (
                    is_equal
                    and run_length >= period
                    and unit not in (unit + unit)[1:-1]
                ):
                    unit_bits = self.bits(unit) - MATCH_PENALTY_BITS
                    for count in range(2, run_length // period + 2):
                        yield PatternMatch(
                            "repeat",
                            start,
                            start + count * period,
                            unit_bits + log2(count),
                        )
                start += run_length

    def patterns(self, value: str) -> Iterator[PatternMatch]:
        """Return all dictionary, date, repeat and keyboard walk matches in ``value``."""
        return chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
        )

    def cheapest_reading(self, value: str) -> list[PatternMatch]:
        """Return the minimum-cost segmentation of ``value`` as an ordered list of contiguous matches."""
        matches_by_end = defaultdict(list)
        for match in self.patterns(value):
            matches_by_end[match.end].append(match)
        char_bits = bits_per_character(value)
        min_costs, backpointers = [0.0], [None]
        random_cost, random_start = inf, 0
        for end in range(1, len(value) + 1):
            if min_costs[-1] < random_cost:
                random_cost, random_start = min_costs[-1], end - 1
            random_cost += char_bits
            random_match = PatternMatch(
                "random", random_start, end, (end - random_start) * char_bits
            )
            best = min(
                [*matches_by_end.pop(end, []), random_match],
                key=lambda match: min_costs[match.start] + match.bits,
            )
            min_costs.append(min_costs[best.start] + best.bits + MATCH_PENALTY_BITS)
            backpointers.append(best)
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = segments[-1].start
        return segments[::-1]

    def bits(self, value: str) -> float:
        """Return the total cost in bits of the minimum-cost segmentation."""
        return sum(
            match.bits + MATCH_PENALTY_BITS for match in self.cheapest_reading(value)
        )
