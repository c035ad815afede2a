"""Detect and redact credentials by pattern matching and by scoring the guess cost of candidate values."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillbook.llm.guess_cost import MATCH_PENALTY_BITS, GuessCostEstimator
from tillbook.llm.texts import TextBatch, unique_column_name, with_text_metrics

# Secret kinds recognized by format: (regex whose last group captures the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
SECRET_KINDS = [*SECRET_PATTERNS, "strong", "weak"]

NAME = r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret|private|auth)[-_]?key)"
VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]*[^\s"',;.]))"""
# Contexts that indicate a credential: a config setting, a command-line option and URL userinfo.
CONFIG_PATTERNS = [
    rf"""{NAME}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{VALUE_PATTERN}""",
    rf"--{NAME}[ \t]+{VALUE_PATTERN}",
    r"://[^\s:/@]*:([^\s/@]+)@",
]
# Contexts that may contain a credential but more often match an ordinary word.
PHRASE_PATTERNS = [
    rf"{NAME} (?:is|was):? {VALUE_PATTERN}",
    rf"\b[Bb]earer {VALUE_PATTERN}",
]
# Values that only reference a credential, such as ${KEY}, <your key> or getenv(...).
REFERENCE_PATTERN = re.compile(
    r"\$\{.*|\$[A-Z_]+|%.*[%s]|[<\[{(].*|[A-Za-z_.]+[(\[](?:.*[)\]])?"
)
ORDINARY_WORD_PATTERN = re.compile(r"\W*(?:[^\W\d_]+\W*)?")

SECRETS_SCHEMA = "array<struct<kind: string, start: long, end: long, value_start: long, bits: double>>"


class Secret(NamedTuple):
    """The span of a detected secret, in code points. The value to redact begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    bits: float | None = None


@dataclass(frozen=True)
class SecretScanner:
    """Matches ``SECRET_PATTERNS`` and scores the values found in credential contexts.

    A value is ``strong`` at ``strong_bits`` or more (typical of generated keys), and otherwise ``weak`` at
    ``weak_bits`` or more (typical of user-chosen passwords). Values that score lower or are a simple
    repetition are treated as placeholders, such as ``changeme`` or ``xxxxxxxx``.
    """

    guesser: GuessCostEstimator = field(default_factory=GuessCostEstimator)
    weak_bits: float = 8.0
    strong_bits: float = 60.0

    def _rated_values(self, text: str) -> Iterator[Secret]:
        for pattern in CONFIG_PATTERNS + PHRASE_PATTERNS:
            for match in re.finditer(pattern, text, re.ASCII):
                value, (start, end) = match[match.lastindex], match.span(
                    match.lastindex
                )
                if REFERENCE_PATTERN.fullmatch(value) or (
                    pattern in PHRASE_PATTERNS
                    and ORDINARY_WORD_PATTERN.fullmatch(value)
                ):
                    continue
                parts = self.guesser.cheapest_reading(value)
                bits = sum(part.bits + MATCH_PENALTY_BITS for part in parts)
                if bits >= self.weak_bits and [part.pattern for part in parts] != [
                    "repeat"
                ]:
                    yield Secret(
                        "strong" if bits >= self.strong_bits else "weak",
                        start,
                        end,
                        start,
                        bits,
                    )

    def find(self, text: str) -> list[Secret]:
        """Return all secrets in the text, sorted by start offset and then in ``SECRET_KINDS`` order."""
        pattern_matches = [
            Secret(kind, *match.span(), match.start(1))
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        secrets = {*pattern_matches, *self._rated_values(text)}
        return sorted(
            secrets,
            key=lambda secret: (
                secret.start,
                SECRET_KINDS.index(secret.kind),
                secret.end,
            ),
        )

    def find_all(self, texts: TextBatch) -> list[list[Secret]]:
        """Run ``find`` on each text, using a fast prefilter to skip texts that match no pattern."""
        prefilter = "|".join(
            [
                *(pattern for pattern, _ in SECRET_PATTERNS.values()),
                *CONFIG_PATTERNS,
                *PHRASE_PATTERNS,
            ]
        )
        results = [[]] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts.strings, prefilter)):
            results[row] = self.find(texts.each[row].decode())
        return results


def redact_text(text: str, secrets: list[Secret], replacement: str) -> str:
    """Replace each secret value with ``replacement``, merging overlapping or adjacent values."""
    segments, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` array of ``kind``, ``start``, ``end``, ``value_start`` and, for scored values, ``bits``.

    Spans are in code points and may overlap; ties on start are ordered by kind. Null or empty text has no
    secrets, and long text is not truncated. Every row is scanned, including duplicates, regardless of its
    other columns. An existing ``secrets`` column is overwritten, and empty input returns no rows.
    """
    return with_text_metrics(
        docs, lambda texts: [scanner.find_all(texts)], f"secrets {SECRETS_SCHEMA}", text
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    replacement: str = "[SECRET]",
    text: str = "text",
) -> DataFrame:
    """Replace the values ``find_secrets`` detects with ``replacement``, preserving nulls and all other data."""

    def redact_batch(texts: TextBatch) -> list:
        pairs = zip(texts.each, scanner.find_all(texts), strict=True)
        return [
            [
                redact_text(raw.decode(), secrets, replacement) if secrets else None
                for raw, secrets in pairs
            ]
        ]

    redacted_column = unique_column_name(docs, "changed")
    redacted_docs = with_text_metrics(
        docs, redact_batch, f"{redacted_column} string", text
    )
    return redacted_docs.withColumn(text, coalesce(redacted_column, text)).drop(
        redacted_column
    )
