"""Detect and redact personal data (PII) using only built-in functions, without a shuffle.

For each PII type, a regular expression finds leftmost, non-overlapping candidate spans. A validator accepts or rejects
each candidate; substrings of a rejected span are not retried. Context words then raise or lower the score. Types with
ambiguous patterns, such as nine digits, have such a low base score that they are reported only near a context keyword,
or later in a list introduced by one. Each text is held in memory in full, in a few copies.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.llm.batches import with_temp_column
from bookwright.llm.matches import (
    find_matches,
    let,
    contains_any_word,
    redact,
    exclusive_scan,
)

MIN_SCORE = 0.5

# Scores are computed as integer percentages so that comparisons are exact.
_CONTEXT_BOOST = 30
_CONTEXT_PENALTY = -20
_NEGATIVE_CONTEXT_WORDS = "example sample dummy version order invoice serial isbn sku"
# Maximum gap between spans of the same type for them to be treated as a list.
_LIST_GAP = 8

# Country codes from the IBAN registry, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBAN_FORMS = [
    *(
        f"(?:{codes.replace(' ', '|')})..(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    ),
    "....(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)",
]


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type: its pattern, validator, base score in percent and context keywords.

    Every match must contain a digit or an at sign.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    percent: int
    cues: str


def passes_luhn(value: Column) -> Column:
    """Validate a card's Luhn checksum: with every second digit from the right doubled, the digit sum is 0 mod 10."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        _array_sum(F.transform(F.reverse(_extract_digits(value)), luhn_term)) % 10 == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Validate an IBAN checksum: with the first four characters moved to the end and A-Z as 10-35, it is 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def passes_routing_check(value: Column) -> Column:
    """Validate a US bank routing number checksum: with repeating digit weights 3, 7 and 1, the sum is 0 mod 10."""
    return (
        _array_sum(
            F.transform(
                _extract_digits(value), lambda digit, i: digit * F.lit([3, 7, 1])[i % 3]
            )
        )
        % 10
        == 0
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


# Lookbehinds anchor each match to the start of a run of its characters, and possessive quantifiers prevent
# backtracking. Together they keep matching linear and avoid stack overflows on very long words or numbers.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        90,
        "email mail contact write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(
            r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$"
        ),
        70,
        "ip address host client server login",
    ),
    Recognizer(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        passes_luhn,
        80,
        "card credit debit visa mastercard amex payment",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15),
        70,
        "phone tel telephone mobile call fax",
    ),
    # Catches a card number adjacent to another number, where the main card pattern would merge the two.
    Recognizer(
        "adjacent_card",
        r"(?<=[0-9][ -])[0-9]{13,19}+(?![0-9])|(?<![0-9])[0-9]{13,19}+(?=[ -][0-9])",
        passes_luhn,
        60,
        "card credit debit visa mastercard amex payment",
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z][A-Z][0-9][0-9])(?<![A-Za-z0-9])(?:{'|'.join(_IBAN_FORMS)})(?![A-Za-z0-9])",
        passes_mod_97,
        90,
        "iban account bank transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        40,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "routing_number",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        passes_routing_check,
        30,
        "routing aba transit",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        lambda value: value.rlike(r"^\(?[2-9]"),
        40,
        "phone tel telephone mobile call fax",
    ),
)


def find_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``personal_data``: the ``kind``, ``start``, ``end`` and ``score`` of spans scoring at least ``min_score``.

    Offsets are zero-based code points with an exclusive end. Spans are ordered by recognizer and then by start, and
    spans of different types may overlap. Null or empty text yields no spans. At the default threshold, validated email
    addresses, IP addresses, card numbers, international phone numbers and IBANs are reported regardless of context.
    """
    with_spans, temp_col = with_temp_column(
        documents, _find_spans(F.col("text"), min_score, recognizers)
    )
    return with_spans.withColumn("personal_data", F.col(temp_col)).drop(temp_col)


def redact_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``. Null text stays null."""
    return documents.withColumn(
        "text",
        redact(F.col("text"), _find_spans(F.col("text"), min_score, recognizers)),
    )


def _find_spans(
    text: Column, min_score: float, recognizers: Sequence[Recognizer]
) -> Column:
    scored = F.concat(*(_recognize(text, recognizer) for recognizer in recognizers))
    return F.when(
        text.rlike("[0-9@]"), F.filter(scored, lambda span: span["score"] >= min_score)
    ).otherwise(F.array())


def _recognize(text: Column, recognizer: Recognizer) -> Column:
    def has_context(match: Column, keywords: str) -> Column:
        return contains_any_word(
            F.concat_ws(" ", match["before"], match["after"]), keywords
        )

    def encode_marker(match: Column, index: Column) -> Column:
        """Encode a keyword hit as odd and a list start as even, so the running maximum shows which came last."""
        return F.when(has_context(match, recognizer.cues), 2 * index + 1).when(
            match["gap"] > _LIST_GAP, 2 * index
        )

    def score_match(match: Column, last_marker: Column) -> Column:
        is_boosted = has_context(match, recognizer.cues) | (
            (match["gap"] <= _LIST_GAP) & (last_marker % 2 == 1)
        )
        adjustment = _CONTEXT_BOOST * is_boosted.cast(
            "int"
        ) + _CONTEXT_PENALTY * has_context(match, _NEGATIVE_CONTEXT_WORDS).cast("int")
        span = F.struct(
            F.lit(recognizer.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            (F.least(recognizer.percent + adjustment, F.lit(100)) / 100).alias("score"),
        )
        return F.when(recognizer.confirms(match["value"]), span)

    def validate_and_score(candidates: Column) -> Column:
        spans = F.zip_with(
            candidates,
            exclusive_scan(F.transform(candidates, encode_marker), F.greatest),
            score_match,
        )
        return F.when(F.size(candidates) > 0, F.array_compact(spans)).otherwise(
            F.array()
        )

    return let(find_matches(text, recognizer.pattern), validate_and_score)
