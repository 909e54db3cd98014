"""Message schemas for each feed."""

from collections.abc import Callable
from typing import NamedTuple

from bookwright.functions.json_values import (
    amount,
    boolean,
    instant,
    integer,
    ladder,
    text,
)


class FieldSpec(NamedTuple):
    """A field's JSON path under the message's ``data``, its parser, and whether it is required."""

    path: str
    read: Callable[[str], str]
    needed: bool = True


# The exchange's feed names and JSON keys. A stream is routed to the first feed whose name appears in its token.
FEED_SCHEMAS: dict[str, dict[str, FieldSpec]] = {
    "depth": {
        "ts_e": FieldSpec("E", instant),
        "lastupdateid": FieldSpec("u", integer),
        "bids": FieldSpec("b", ladder),
        "asks": FieldSpec("a", ladder),
        "follows_id": FieldSpec("pu", integer, needed=False),
    },
    "trade": {
        "ts_e": FieldSpec("E", instant),
        "trade_id": FieldSpec("t", integer),
        "price": FieldSpec("p", amount),
        "quantity": FieldSpec("q", amount),
        "buyer_is_maker": FieldSpec("m", boolean),
        "aggr_trade_id": FieldSpec("a", integer, needed=False),
    },
    "aggTrade": {
        "ts_e": FieldSpec("E", instant),
        "aggr_trade_id": FieldSpec("a", integer),
        "price": FieldSpec("p", amount),
        "quantity": FieldSpec("q", amount),
        "buyer_is_maker": FieldSpec("m", boolean),
        "first_trade_id": FieldSpec("f", integer, needed=False),
        "last_trade_id": FieldSpec("l", integer, needed=False),
    },
    "kline": {
        "ts_e": FieldSpec("E", instant),
        "ts_open": FieldSpec("k.t", instant),
        "ts_close": FieldSpec("k.T", instant),
        "bar_interval": FieldSpec("k.i", text),
        "open_px": FieldSpec("k.o", amount),
        "high_px": FieldSpec("k.h", amount),
        "low_px": FieldSpec("k.l", amount),
        "close_px": FieldSpec("k.c", amount),
        "volume": FieldSpec("k.v", amount),
        "is_closed": FieldSpec("k.x", boolean, needed=False),
    },
    "forceOrder": {
        "ts_e": FieldSpec("E", instant),
        "side": FieldSpec("o.S", text),
        "price": FieldSpec("o.p", amount),
        "quantity": FieldSpec("o.q", amount),
        "filled": FieldSpec("o.z", amount),
        "ts_order": FieldSpec("o.T", instant),
        "order_type": FieldSpec("o.o", text, needed=False),
        "time_in_force": FieldSpec("o.f", text, needed=False),
        "avg_price": FieldSpec("o.ap", text, needed=False),
        "order_status": FieldSpec("o.X", text, needed=False),
        "last_filled": FieldSpec("o.l", text, needed=False),
    },
}

FEEDS = tuple(FEED_SCHEMAS)
