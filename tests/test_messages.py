"""Tests for strict JSON syntax and type validation in message decoding. The malformed payloads are synthetic."""

import json
from decimal import Decimal
from random import Random

import pytest

from bookwright.feeds import funding, messages, tables
from bookwright.sources.tables import read_message_lines
from tests.rows import timestamp_at, create_input_df, message, epoch_millis, values

TRADE = (
    '{"stream":"a@trade","data":{"E":1730613000000,"t":7,"p":"1.50","q":"2","m":true}}'
)
DEPTH_PAYLOAD_TEMPLATE = (
    '{"stream":"a@depth","data":{"E":1730613000000,"u":7,"b":%s,"a":[]}}'
)

REJECTION_CASES = [
    (TRADE, None),
    (f" \n{TRADE}\t", None),
    (json.dumps(json.loads(TRADE), indent=2, sort_keys=True), None),
    (TRADE.replace("trade", r"\u0074rade").replace('"p"', r'"\u0070"'), None),
    (
        TRADE.replace('"t":7', '"t":7,"t":7,"T":"x","k":5,"o":"x","b":{"deep":[1,{}]}'),
        None,
    ),
    (TRADE.replace('"m"', r'"note":"say \"hi\" \\","m"'), None),
    (TRADE.replace("a@trade", "a@TRADE").replace("1.50", "bad"), None),
    (None, "bad_json"),
    ("", "bad_json"),
    ("null", "bad_json"),
    ("7", "bad_json"),
    (f"[{TRADE}]", "bad_json"),
    (TRADE + "}", "bad_json"),
    (TRADE + "]}", "bad_json"),
    (TRADE + TRADE, "bad_json"),
    (f"{TRADE},{TRADE}", "bad_json"),
    (TRADE + ',{"seal":true}', "bad_json"),
    (f'{TRADE}],"items":[{TRADE}', "bad_json"),
    (TRADE.replace('"', "'"), "bad_json"),
    (TRADE.replace("true", "true,"), "bad_json"),
    (TRADE.replace(":7", ":07"), "bad_json"),
    (TRADE.replace('"m"', '"z":NaN,"m"'), "bad_json"),
    (TRADE.replace('"m"', '"z":"a\tb","m"'), "bad_json"),
    ("{}", "bad_stream"),
    (TRADE.replace('"a@trade"', '["a@trade"]'), "bad_stream"),
    (TRADE.replace("stream", "Stream"), "bad_stream"),
    ('{"stream":"a@trade","data":"x"}', "missing_field"),
    ('{"data":[1],"stream":"a@trade"}', "missing_field"),
    (TRADE.replace('"t"', '"T"'), "missing_field"),
    (TRADE.replace("true", "null").replace("1.50", "bad"), "missing_field"),
    (TRADE.replace('"1.50"', "1.50"), "bad_value"),
    (TRADE.replace('"1.50"', '" 1.50"'), "bad_value"),
    (TRADE.replace('"1.50"', r'"1.50\n"'), "bad_value"),
    (TRADE.replace(":7", ':"7"'), "bad_value"),
    (TRADE.replace(":7", ":7.0"), "bad_value"),
    (TRADE.replace(":7", ":7e0"), "bad_value"),
    (TRADE.replace(":7", f":{2**63}"), "bad_value"),
    (TRADE.replace("true", '"true"'), "bad_value"),
    (TRADE.replace("1730613000000", "4000000000000"), "bad_value"),
    (DEPTH_PAYLOAD_TEMPLATE % '[ [ "1" , "\\u0032" ] ]', None),
    (DEPTH_PAYLOAD_TEMPLATE % json.dumps([["1.5", "2"]] * 20_000), None),
    (DEPTH_PAYLOAD_TEMPLATE % "[[]]", "bad_value"),
    (DEPTH_PAYLOAD_TEMPLATE % '[["1",2]]', "bad_value"),
    (DEPTH_PAYLOAD_TEMPLATE % '[["1","2"],null]', "bad_value"),
    (DEPTH_PAYLOAD_TEMPLATE % '[["1","2","3"]]', "bad_value"),
    (DEPTH_PAYLOAD_TEMPLATE % '"[]"', "bad_value"),
    (TRADE.replace("trade", "aggTrade").replace('"t"', '"a"'), "no_threshold"),
]


def _get_rejection_reasons(spark, payloads) -> list[str | None]:
    messages_df = create_input_df(
        spark,
        "feed_messages",
        [(seq, "A", timestamp_at(0), payload) for seq, payload in enumerate(payloads)],
    )
    rejected_rows = messages.rejected(
        messages.validate_messages(
            messages_df, create_input_df(spark, "thresholds", [])
        )
    ).collect()
    assert all(row.payload == payloads[row.seq] for row in rejected_rows)
    reason_by_seq = {row.seq: row.reason for row in rejected_rows}
    return [reason_by_seq.get(seq) for seq in range(len(payloads))]


def test_assigns_expected_rejection_reasons(spark):
    payloads = [payload for payload, _ in REJECTION_CASES]
    assert (
        list(zip(payloads, _get_rejection_reasons(spark, payloads))) == REJECTION_CASES
    )


def test_single_feed_decoding_matches_full_decoding(spark):
    messages_df = create_input_df(
        spark,
        "feed_messages",
        [
            (seq, "A", timestamp_at(0), payload)
            for seq, (payload, _) in enumerate(REJECTION_CASES)
        ],
    )
    assert values(tables.parse_trades(messages_df), "seq") == [
        (seq,) for seq in range(6)
    ]
    assert values(tables.parse_trades(messages_df)) == values(
        tables.parse_trades(messages.decode(messages_df))
    )


def test_json_validation_matches_strict_parser_on_fuzzed_payloads(spark):
    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    rng, payloads = Random(1), []
    for _ in range(4_000):
        characters = list(
            rng.choice([TRADE, DEPTH_PAYLOAD_TEMPLATE % '[["1","2"],["3","4"]]'])
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randint(0, 1)] = rng.choices(
                '{}[]",:\\ 0-.e', k=rng.randint(0, 2)
            )
        payloads.append("".join(characters))
    mismatches = [
        p
        for p, reason in zip(payloads, _get_rejection_reasons(spark, payloads))
        if (reason == "bad_json") == is_json_object(p)
    ]
    assert mismatches == []


def test_notional_threshold_is_inclusive_for_trades_and_exclusive_for_liquidations(
    spark,
):
    order = {"S": "SELL", "p": "0.1", "q": "9000", "z": "3000", "T": epoch_millis(1)}
    rows = [
        message(1, "aggTrade", 0, a=1, p="0.1", q="3000", m=False),
        message(2, "aggTrade", 0, a=2, p="0.1", q="2999.99999999", m=False),
        message(3, "forceOrder", 0, o=order),
        message(4, "forceOrder", 0, o=order | {"z": "3000.00000001"}),
    ]
    inputs = create_input_df(spark, "feed_messages", rows), create_input_df(
        spark, "thresholds", [("A", 300)]
    )
    assert values(tables.large_trades(*inputs), "seq", "side") == [(1, "BUY")]
    assert values(
        tables.get_large_liquidations(*inputs), "seq", "liq_type", "ts_e"
    ) == [(4, "S_LIQ", timestamp_at(1))]


@pytest.mark.parametrize(
    ("data", "source"),
    [
        ({"E": 5, "T": 6}, "E"),
        ({"T": 6}, "T"),
        ({"E": 0, "T": 6}, "receipt"),
        ({"E": None, "T": 6}, "receipt"),
    ],
)
def test_invalid_event_time_falls_back_to_receipt_time_not_transaction_time(
    spark, data, source
):
    messages_df = create_input_df(
        spark, "feed_messages", [(1, "A", timestamp_at(0), json.dumps({"data": data}))]
    )
    assert values(tables.event_times(messages_df), "time_source") == [(source,)]


def test_ambiguous_dst_hour_has_same_local_time_but_distinct_timestamps(spark):
    rows = [
        message(seq, "trade", seq * 3_600, t=seq, p="1", q="1", m=True)
        for seq in (0, 1)
    ]
    event_times = values(
        tables.parse_trades(create_input_df(spark, "feed_messages", rows)),
        "ts_e",
        "ts_e_est",
    )
    assert event_times == [
        (timestamp_at(0), "2024-11-03 01:50:00.000000"),
        (timestamp_at(3_600), "2024-11-03 01:50:00.000000"),
    ]


def test_strings_round_trip_regardless_of_quote_escaping(spark):
    stream_names = [" a@b ", 'a@"b" c', 'a@b" ', "a@\\é"]
    payloads = [json.dumps({"stream": name}) for name in stream_names]
    payloads += [payload.replace(r"\"", r"\u0022") for payload in payloads]
    messages_df = create_input_df(
        spark,
        "feed_messages",
        [(seq, "A", timestamp_at(0), payload) for seq, payload in enumerate(payloads)],
    )
    assert values(messages.route_messages(messages_df), "seq", "stream_name") == list(
        enumerate(stream_names * 2)
    )


def test_funding_keys_are_configurable(spark):
    messages_df = create_input_df(
        spark,
        "funding_messages",
        [(1, "A", timestamp_at(0), '{"p":"2","P":"3","r":"-0.5"}')],
    )
    rates_df = funding.parse_decimal_funding(
        messages_df, funding.FundingKeys("p", "P", "r")
    )
    assert values(rates_df, *funding.FundingKeys._fields) == [(2, 3, Decimal("-0.5"))]


def test_read_message_lines_preserves_raw_payload(spark, tmp_path):
    envelope = {"ticker": "A", "ts_p": "2024-11-03T01:50:00.000001-04:00"}
    payloads = ['{"a":\t1}', '{"cut', None]
    lines = [
        {"seq": seq, **envelope} | ({"payload": payload} if payload else {})
        for seq, payload in enumerate(payloads, 1)
    ]
    (tmp_path / "landed.txt").write_text(
        "".join(f"{json.dumps(line)}\n" for line in lines)
    )
    expected = [
        (seq, "A", timestamp_at(1e-6), payload, None)
        for seq, payload in enumerate(payloads, 1)
    ]
    assert (
        values(read_message_lines(spark, str(tmp_path)).drop("stream", "data"))
        == expected
    )
