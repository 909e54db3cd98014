"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

from bookwright.llm import plans
from bookwright.llm.pii import find_personal_data, redact_personal_data
from tests.compare import get_executed_plan
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    assert_same_rows,
    make_df,
    keeps_clashing_columns,
    read_rows,
    with_clashing_columns,
    write_tables,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    checksum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_matches_reference_patterns(spark, data_dir: str) -> None:
    expected = []
    for doc_id, text in read_rows(data_dir, "documents"):
        spans_by_kind = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        ]
        expected.append(
            (doc_id, *map(len, spans_by_kind), sha256(",".join(sum(spans_by_kind, []))))
        )
    assert_same_rows(plans.personal_data(spark, data_dir).drop("spans"), expected)


def collect_pii_spans(spark, *texts: str) -> list[list[tuple]]:
    rows = sorted(find_personal_data(make_df(spark, list(enumerate(texts)))).collect())
    return [
        [
            (span.kind, row.text[span.start : span.end], span.score)
            for span in row.personal_data
        ]
        for row in rows
    ]


def test_plan_matches_reference_patterns(spark, corpus_dir):
    assert_matches_reference_patterns(spark, corpus_dir)


def test_random_texts_match_reference_patterns(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"0159..-  +@(a_😀\n",
        "255.",
        "256",
        "000",
        "1.2.",
        "a@b.c",
        "+1 555",
        "4111111111111111",
        " example ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([5, 40, 200]))) for _ in range(600)
    ]
    texts.append("é a@b.cd 10.0.0.1, " * 700)
    assert_matches_reference_patterns(
        spark, write_tables(tmp_path, documents=list(enumerate(texts)))
    )


def test_very_long_tokens_do_not_hang_or_overflow(spark):
    email = "a@b" + ".c" * 100_000
    spans = collect_pii_spans(
        spark,
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "+1" + "(" * 300_000,
        email,
    )
    assert spans == [[], [], [], [], [("email", email, 0.9)]]


def test_validates_checksums_and_scores_by_context(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32 TO PAY": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.9)
        ],
        "IBAN GB83WEST12345698765431": [],
        "Visa 4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 1.0)],
        "order 4111111111111111": [("card", "4111111111111111", 0.6)],
        "Visa 4111111111111112": [],
        "4111111111111111 2030": [("adjacent_card", "4111111111111111", 0.6)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "SSN: 123-45-6789": [("ssn", "123-45-6789", 0.7)],
        "part 123-45-6789": [],
        "SSN: 000-45-6789": [],
        "routing 123456780": [("routing_number", "123456780", 0.6)],
        "routing 123456789": [],
        "call (212) 555-0100": [("local_phone", "(212) 555-0100", 0.7)],
    }
    assert collect_pii_spans(spark, *cases) == list(cases.values())


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        (1, "😀 a@1.2.3.4.org,\n+1 212 555 0100."),
        (2, None),
        (3, ""),
        (4, "plain 12"),
        (5, "1.2.3.4"),
    ]
    redacted_df = redact_personal_data(with_clashing_columns(make_df(spark, rows)))
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(1, "😀 [EMAIL],\n[PHONE]."), *rows[1:4], (5, "[IP]")],
    )
    assert keeps_clashing_columns(redacted_df)


def test_fully_redacts_lists_and_ibans_of_any_length(spark):
    ssns = [f"{area}-45-6789" for area in range(101, 131)]
    filler = "é😀 " * 99
    cases = {
        f"SSN: {', '.join(ssns)}. {filler}{ssns[0]}": f"SSN: {', '.join(['[SSN]'] * 30)}. {filler}{ssns[0]}",
        f"{filler}{ssns[0]} {ssns[1]} (ssn)": f"{filler}[SSN] [SSN] (ssn)",
        "call 212-555-0100 or 212-555-0101": "call [LOCAL_PHONE] or [LOCAL_PHONE]",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "[IBAN]",
        "ES91 2100 0418 4502 0005 1332 BANK": "[IBAN] BANK",
        f"{filler * 10}a@b.test " * 1900: f"{filler * 10}[EMAIL] " * 1900,
    }
    assert_same_rows(
        redact_personal_data(make_df(spark, list(enumerate(cases)))),
        list(enumerate(cases.values())),
    )


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(plans.personal_data(spark, sample_dir)),
    )
