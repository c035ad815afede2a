"""Secrets are detected by pattern and rated by estimated guess cost. All credentials in this file are fake."""

import hashlib
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_doc,
    documents,
    generate_text,
    write_documents,
)
from tests.support import assert_same_rows
from tillbook.llm.guess_cost import (
    MATCH_PENALTY_BITS,
    GuessCostEstimator,
    bits_per_character,
)
from tillbook.llm.queries import secret_spans
from tillbook.llm.secret_scan import SecretScanner, redact_secrets

HEX = "9f3c07be41d6a85e2c7b90f4e1a6d3b8"
TEXTS = [
    f'é😀 token = "{HEX}" and AKIA{"Q7" * 8} but not AKIA{"Q" * 15} or {HEX[:23]}',
    "PassWord: hunter22, api_key='short' APIKEY=abc/def+1 secret = token=abcdefg",
    "toKen = abcdefgh, ſecret = abcdefgh, token\t= abcdefgh, secret=token = abcdefgh",
    generate_text(1, 30_000) + " passwd=at-the-very-end",
]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def expected_regex_spans(text: str) -> list[str]:
    matches = {
        "assign": [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    spans = [(kind, *match.span()) for kind in matches for match in matches[kind]]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


def test_known_secret_formats_match_reference_regexes(spark, tmp_path):
    docs = EDGE_CASE_DOCS + [make_doc(*pair) for pair in enumerate(TEXTS)]
    expected = []
    for doc in docs:
        spans = expected_regex_spans(doc["text"] or "")
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
            )
        )
    actual = secret_spans(spark, write_documents(tmp_path, docs)).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    assert {row.doc_id: row.spans for row in actual}[
        0
    ] == "assign:3:44,hex:12:44,strong:12:44,access:50:70"


@pytest.mark.parametrize(
    ("password", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("Summer2019", ["word", "date"]),
        ("dragon24.12.1987", ["word", "date"]),
        ("zxcvbnm,./", ["walk"]),
        ("k9#k9#k9#k9#monkey", ["repeat", "word"]),
        ("Xq7vLp2mZ9wasdfgh", ["random", "walk"]),
        ("", []),
    ],
)
def test_password_is_segmented_into_expected_patterns(password, patterns):
    assert [
        match.pattern for match in GuessCostEstimator().cheapest_reading(password)
    ] == patterns


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["pass", "word", "19", "99", "qwe", "r", "7", "Z", "!", "aa", "é"]
        ),
        max_size=7,
    )
)
def test_segmentation_minimizes_guess_cost(fragments):
    estimator = GuessCostEstimator()
    password = "".join(fragments)
    matches = list(estimator.patterns(password))

    @cache
    def min_bits_from(start: int) -> float:
        candidates = [
            (match.bits, match.end) for match in matches if match.start == start
        ]
        candidates += [
            ((end - start) * bits_per_character(password), end)
            for end in range(start + 1, len(password) + 1)
        ]
        return min(
            (
                bits + MATCH_PENALTY_BITS + min_bits_from(end)
                for bits, end in candidates
            ),
            default=0,
        )

    assert estimator.bits(password) == pytest.approx(min_bits_from(0))
    assert (
        "".join(
            password[match.start : match.end]
            for match in estimator.cheapest_reading(password)
        )
        == password
    )


@pytest.mark.parametrize(
    ("text", "rated"),
    [
        ("DB_PWD=Summer2019!", [("weak", "Summer2019!")]),
        (
            "postgres://shop:x8#Lq2&vTz91!mWp@db.invalid/shop",
            [("strong", "x8#Lq2&vTz91!mWp")],
        ),
        ("the password is tiger1987.", [("weak", "tiger1987")]),
        ('run --passphrase "green cat"', [("weak", "green cat")]),
        ("A password is required. The bearer pays.", []),
        (
            "pwd: ${DB_PASSWORD}, pwd: <yours>, pwd = getenv('PWD'), pwd: changeme, pwd: ********, pwd=None",
            [],
        ),
    ],
)
def test_scanner_rates_credentials_and_ignores_placeholders(text, rated):
    assert [
        (secret.kind, text[secret.start : secret.end])
        for secret in SecretScanner().find(text)
    ] == rated


def test_redaction_masks_only_secret_values(spark):
    docs = [*EDGE_CASE_DOCS, make_doc(1, f'é token = "{HEX}", pwd=Summer2019! end')]
    expected = [
        *EDGE_CASE_DOCS,
        {**docs[-1], "text": 'é token = "[SECRET]", pwd=[SECRET] end'},
    ]
    assert_same_rows(redact_secrets(documents(spark, docs)), documents(spark, expected))
    assert SecretScanner().find(expected[-1]["text"]) == []
