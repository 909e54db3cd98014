"""Small synthetic test tables that are dense in edge cases.

Low-cardinality prices and quantities make ties, restatements and crossed books common. The data includes conflicting
duplicates, late files, out-of-order timestamps, ids that cross zero and span many blocks, and corrupted payloads.
"""

import json
from random import Random

from tests.rows import (
    timestamp_at,
    message,
    epoch_millis,
    format_receipt_time,
    snapshot_row,
)

TICKERS = ["HOT", "HOT", "HOT", "007", "a/b=c [x]", "hot", ' É,"q"%41 ']
PRICES = [
    "0",
    "9.5",
    "9.50",
    "10",
    "10",
    "10",
    "10.00000001",
    "99",
    "100.0",
    "101",
    "250000",
]
QUANTITIES = ["0", "0.0", "1", "1.000", "2", "10", "0.00000001", "999999.5"]
INVALID_AMOUNTS = [
    None,
    "",
    " 1",
    "1\n",
    "-1",
    "1e3",
    "1.",
    ".5",
    "0.123456789",
    "12345678901",
    "１",
]
SIDES = ["BID", "ASK", "BID", "ASK", "bid", "Ask"]

# Start offsets of the two sessions, in seconds. The second session spans midnight.
SESSIONS = (0, 64_800)


def tables(seed: int = 5) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "l2_updates": _generate_updates(rng),
        "l2_snapshots": _generate_snapshots(rng),
        "feed_messages": _generate_messages(rng),
        "book_responses": _generate_responses(rng),
        "funding_messages": _generate_funding(rng),
        "run_logs": _generate_logs(rng),
        "thresholds": [("HOT", 100), ("007", 20), ("hot", 0), ("IDLE", 5)],
        "watch_levels": [
            ("HOT", None, "10.0"),
            ("HOT", "bid", "10"),
            ("007", "ASK", "9.5"),
            ("007", "ASK", "77"),
            ("hot", "BUY", "10"),
            ("hot", "BID", "ten"),
            (None, "BID", "10"),
        ],
    }


def _step_time(step: int) -> float:
    """Return the offset in seconds of one of the 300 steps. Many fall exactly on a minute, mark or hour boundary."""
    return SESSIONS[step // 150] + step % 150 * 7.5


def _update_id(step: int) -> int:
    return (step - 40) * 400_000


def _corrupt_row(rng: Random, row: tuple, invalid_values: dict[int, list]) -> tuple:
    if rng.random() > 0.08:
        return row
    column_index = rng.choice(list(invalid_values))
    return (
        *row[:column_index],
        rng.choice(invalid_values[column_index]),
        *row[column_index + 1 :],
    )


def _generate_updates(rng: Random) -> list[tuple]:
    invalid_times = [
        None,
        "",
        "2024-02-30 01:00:00.000000|EST-0500",
        "2024-11-03 01:00:00.000000",
        "2024-11-03 25:00:00",
    ]
    invalid_values = {
        1: [None],
        2: [None, " BID", "BUY"],
        3: INVALID_AMOUNTS,
        4: INVALID_AMOUNTS + [None] * 30,
        5: invalid_times,
        6: [None],
        7: [None, 0, -1, 4_000_000_000_000, 2**63 - 1],
    }
    rows = []
    for _ in range(1_500):
        step = rng.randrange(300)
        ticker = rng.choice(TICKERS)
        price = rng.choice(PRICES)
        side = rng.choice(SIDES)
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            source_file = f"l2_{step // 20 + rng.choice([0, 0, 0, 0, 1, 3]):02}.feather"
            timezone = rng.choice(
                ["America/New_York", "America/St_Johns", "Asia/Kolkata"]
            )
            receipt_time = format_receipt_time(
                _step_time(step) + rng.choice([0, 0.25, 1]), timezone
            )
            event_time = epoch_millis(
                _step_time(step) - rng.choice([0, 0, 0, 0, 7.5, 400])
            )
            row = (
                source_file,
                ticker,
                side,
                price,
                rng.choice(QUANTITIES),
                receipt_time,
                _update_id(step),
                event_time,
            )
            rows += [_corrupt_row(rng, row, invalid_values)] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_snapshots(rng: Random) -> list[tuple]:
    invalid_values = {
        1: [None],
        2: [None, "x"],
        3: INVALID_AMOUNTS,
        4: INVALID_AMOUNTS,
        5: [None],
        6: [None],
    }
    rows = []
    for ticker in ("HOT", "007", TICKERS[-1], "IDLE"):
        for step in (30, 90, 170, 260):
            for _ in range(9):
                price, quantity, side = (
                    rng.choice(choices) for choices in (PRICES, QUANTITIES, SIDES)
                )
                row = snapshot_row(
                    _update_id(step),
                    price,
                    quantity,
                    _step_time(step) + rng.choice([0, 1e-6]),
                    ticker,
                    side,
                )
                rows.append(_corrupt_row(rng, row, invalid_values))
    return rows


def _generate_ladder(rng: Random) -> list[list[str]]:
    return [
        [rng.choice(PRICES), rng.choice(QUANTITIES)] for _ in range(rng.randrange(4))
    ]


def _generate_event(rng: Random, step: int) -> tuple[str, dict]:
    price = rng.choice(PRICES)
    quantity = rng.choice(QUANTITIES)
    trade = {"p": price, "q": quantity, "m": rng.random() < 0.5}
    trade_id = 2**17 - 50 + step
    open_time = epoch_millis(_step_time(step) // 60 * 60)
    candle = {
        "t": open_time,
        "T": open_time + 59_999,
        "i": rng.choice(["1m", "1m", "1M"]),
        "L": 1,
        "V": "7",
    }
    candle |= dict.fromkeys("ohlc", price) | {
        "v": quantity,
        "x": rng.choice([True, False, None, "true"]),
    }
    order = {
        "S": rng.choice(["SELL", "BUY", "sell"]),
        "s": "x",
        "p": price,
        "q": "3",
        "z": quantity,
    }
    order |= {
        "T": epoch_millis(_step_time(step)),
        "o": rng.choice(["LIMIT", 5, 'a "b" c']),
        "ap": 1.5,
    }
    prev_update_id = rng.choice([_update_id(step - 1), _update_id(step - 3), None, "7"])
    last_trade_id = rng.choice(
        [trade_id, trade_id, trade_id + 1, trade_id + 90, trade_id - 1, None]
    )
    return rng.choice(
        [
            (
                "depth@100ms",
                {
                    "u": _update_id(step),
                    "U": 1,
                    "pu": prev_update_id,
                    "b": _generate_ladder(rng),
                    "a": _generate_ladder(rng),
                },
            ),
            (
                "trade",
                {
                    "t": trade_id,
                    "T": 5,
                    "a": rng.choice([3, None, "3"]),
                    "M": True,
                    **trade,
                },
            ),
            ("aggtrade", {"t": trade_id, **trade}),
            ("aggTrade", {"a": step, "f": trade_id, "l": last_trade_id, **trade}),
            ("kline_1m", {"k": candle}),
            ("forceOrder", {"o": order}),
        ]
    )


def _generate_messages(rng: Random) -> list[tuple]:
    rows = []
    for seq in rng.sample(range(0, 30_000_000, 1_000), 3_000):
        step = rng.randrange(300)
        feed, data = _generate_event(rng, step)
        if rng.random() < 0.06:
            data[rng.choice([*data, "E", "k", "o"])] = rng.choice(
                [None, 0, 1.5, "x", [], {}, [["1", 2]], 2**63]
            )
        feed = feed.upper() if rng.random() < 0.02 else feed
        delay = rng.choice([0, 0, 0.25, -1, 300, 2_400])
        *envelope, payload = message(
            seq, feed, _step_time(step), rng.choice(TICKERS), delay, **data
        )
        invalid_payloads = [
            None,
            payload[:-1],
            f"{payload}x",
            f"[{payload}]",
            payload.replace("@", ""),
            '{"data":{"T":9}}',
        ]
        rows.append(
            (
                *envelope,
                rng.choice(invalid_payloads) if rng.random() < 0.03 else payload,
            )
        )
    return rows


def _generate_responses(rng: Random) -> list[tuple]:
    rows = []
    for response_id in rng.sample(range(10_000), 400):
        step = rng.randrange(20, 300)
        endpoint = rng.choice(["rest", *["depth20"] * 9])
        book = {
            "lastUpdateId": _update_id(step // 10 * 10),
            "bids": _generate_ladder(rng),
            "asks": _generate_ladder(rng),
        }
        status = rng.choice([200, 200, 200, None, 429]) if endpoint == "rest" else None
        row = (
            response_id,
            rng.choice(TICKERS),
            timestamp_at(_step_time(step) + 0.123999),
            endpoint,
            status,
            json.dumps(book),
        )
        invalid_payloads = [
            None,
            "{",
            '{"code":-1}',
            json.dumps(book | {"asks": [["1"]]}),
            json.dumps(book | {"lastUpdateId": "1"}),
        ]
        rows.append(_corrupt_row(rng, row, {5: invalid_payloads}))
    return rows


def _generate_funding(rng: Random) -> list[tuple]:
    rows = []
    for seq in rng.sample(range(10_000), 400):
        prices = {key: rng.choice(PRICES) for key in ("Mark Price", "Index Price")}
        rate = rng.choice(
            ["0.0001", "-0.0002", "-0", "0.0003", "-0.0001", "0", "+1", 0.1]
        )
        payload = json.dumps({**prices, "Funding Rate": rate})
        row = (
            seq,
            rng.choice(TICKERS),
            timestamp_at(_step_time(rng.randrange(300))),
            payload,
        )
        rows.append(_corrupt_row(rng, row, {3: [None, payload[:-2], payload.lower()]}))
    return rows


def _generate_logs(rng: Random) -> list[tuple]:
    progress_message = "Processed lastupdateid 7: 3 rows inserted, 12 rows updated"
    messages = [
        "run started",
        "run finished",
        "READING-IN: l2_A",
        "READING-IN: l2s_A",
        "Run started",
        None,
    ]
    messages += [
        progress_message,
        progress_message,
        f"{progress_message}\n",
        f"x\n{progress_message}",
        progress_message.replace("3", "1234567890"),
    ]
    levels = ["INFO", "INFO", "ERROR", "error", None]
    stores = ["one", "one", "two", None]
    return [
        (
            log_id,
            timestamp_at(rng.randrange(100)),
            rng.choice(levels),
            rng.choice(stores),
            rng.choice(messages),
        )
        for log_id in rng.sample(range(200_000_000), 300)
    ]
