"""Tests for secret scanning. All keys, tokens and passwords are fake."""

import random

import pytest

from starmart.llm import randomness
from starmart.llm.secret_scan import find_secrets
from tests.llm.corpus import create_documents_df, filter_rows_with_id, edge_case_rows


def random_token(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def scan_texts(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = sorted(
        find_secrets(create_documents_df(spark, list(enumerate(texts)))).collect()
    )
    return [
        [(kind, texts[doc_id][start:end]) for kind, start, end in spans]
        for doc_id, spans in rows
    ]


def test_detects_known_patterns_with_code_point_offsets(spark):
    cases = {
        "😀 PassWord = 'sesame' api_key:open.up": [
            ("assign", "sesame"),
            ("assign", "open.up"),
        ],
        f"token={'a' * 24}": [("assign", "a" * 24), ("hex", "a" * 24)],
        f"{'word ' * 50_000}AKIA{'Z' * 16}": [("access", "AKIA" + "Z" * 16)],
        f"secret=short AKIA{'Z' * 15} {'a' * 23}": [],
        "token=token = swallowed": [],
        "ſecret=sesame toKen=sesame token\t=sesame": [],
    }

    assert scan_texts(spark, list(cases)) == list(cases.values())


def test_detects_random_tokens_and_ignores_identifiers(spark):
    rng = random.Random(6)
    encodings = ("hex_upper", "base32", "base36_lower", "base62", "base64")
    keys = [
        random_token(rng, encoding, length)
        for encoding in encodings
        for length in (24, 40, 90) * 40
    ]
    identifier_parts = "get set user account manager order total value request handler factory buffer".split()
    naming_styles = (("", str.title), ("_", str), ("", str))
    identifiers = [
        separator.join(map(case_fn, rng.sample(identifier_parts, 6)))
        for separator, case_fn in naming_styles * 200
    ]

    findings = scan_texts(spark, [f"see {token}." for token in keys + identifiers])

    assert sum(
        spans == [("random", key)] for key, spans in zip(keys, findings)
    ) >= 0.95 * len(keys)
    assert sum(map(bool, findings[len(keys) :])) <= 0.03 * len(identifiers)


def test_p_value_threshold_increases_when_borderline_tokens_are_overrepresented(spark):
    rng = random.Random(7)

    def sample_tokens(
        length: int, min_p_value: float, max_p_value: float, count: int
    ) -> list[str]:
        candidates = (random_token(rng, "hex_upper", length) for _ in range(20_000))
        return [
            token
            for token in candidates
            if min_p_value
            < randomness.randomness_p_value(token, "hex_upper")
            < max_p_value
        ][:count]

    borderline_tokens = sample_tokens(32, 0.003, 0.01, 1) + sample_tokens(
        64, 0.003, 0.01, 40
    )
    findings = scan_texts(
        spark,
        borderline_tokens
        + sample_tokens(32, 0.1, 1, 50)
        + sample_tokens(64, 0.1, 1, 50),
    )

    assert ["random" in dict(spans) for spans in findings] == [True] + [False] * 40 + [
        True
    ] * 100


def test_edge_case_rows_have_no_secrets(spark):
    findings = find_secrets(create_documents_df(spark, edge_case_rows())).collect()

    assert sorted(findings) == sorted(
        (doc_id, []) for doc_id, _ in filter_rows_with_id(edge_case_rows())
    )


def test_randomness_tests_detect_non_random_sequences():
    assert randomness.symbol_uniformity_p_value([0, 1, 2] * 10, 16) < 1e-6
    assert randomness.runs_p_value([True] * 15 + [False] * 15) < 1e-6
    assert randomness.serial_correlation_p_value(list(range(40))) < 1e-6
    for statistic, degrees_of_freedom in (
        (3.841, 1),
        (5.991, 2),
        (24.996, 15),
        (82.529, 63),
    ):
        assert randomness.chi_squared_tail(
            statistic, degrees_of_freedom
        ) == pytest.approx(0.05, abs=1e-4)
