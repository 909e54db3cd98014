"""Parse and aggregate mark-price messages: mark price, index price and funding rate."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.feeds.tables import deduplicate_by_arrival
from bookwright.functions import json_values
from bookwright.functions.amounts import BASIS_POINTS, parse_amount, relative_change
from bookwright.functions.checks import all_not_null
from bookwright.functions.times import HOUR, window_start
from bookwright.operators.frames import add_pushdown_barrier


class FundingKeys(NamedTuple):
    """JSON keys for the mark price, index price and funding rate."""

    mark_price: str = "Mark Price"
    index_price: str = "Index Price"
    funding_rate: str = "Funding Rate"


LANDED_KEYS = FundingKeys()


def parse_decimal_funding(
    messages: DataFrame, keys: FundingKeys = LANDED_KEYS
) -> DataFrame:
    """Parse funding values as decimals, dropping invalid messages. Only the funding rate may be negative."""
    value_cols = {
        name: parse_amount(
            F.expr(json_values.amount(key, signed=name == "funding_rate"))
        )
        for name, key in keys._asdict().items()
    }
    parsed = (
        json_values.parse_payloads(messages, keys)
        .withColumns(value_cols)
        .select("seq", "ticker", *value_cols, "ts_p")
    )
    return add_pushdown_barrier(parsed, *value_cols).filter(all_not_null(value_cols))


def parse_funding_rates(
    messages: DataFrame, keys: FundingKeys = LANDED_KEYS
) -> DataFrame:
    """Parse funding values as doubles, dropping invalid messages."""
    return parse_decimal_funding(messages, keys).withColumns(
        {name: F.col(name).cast("double") for name in keys._fields}
    )


def compute_hourly_basis(messages: DataFrame) -> DataFrame:
    """Compute hourly statistics per ticker for the basis (mark vs. index price, in bps) and the funding rate."""
    quotes = deduplicate_by_arrival(
        parse_decimal_funding(messages), ("ticker", "ts_p")
    ).filter(F.col("index_price") != 0)
    basis_bps = BASIS_POINTS * relative_change(
        F.col("mark_price"), F.col("index_price")
    )
    return quotes.groupBy("ticker", window_start("ts_p", HOUR).alias("hour_start")).agg(
        F.count("*").alias("n_messages"),
        F.avg(basis_bps).alias("avg_basis_bps"),
        F.min(basis_bps).alias("min_basis_bps"),
        F.max(basis_bps).alias("max_basis_bps"),
        F.max_by("funding_rate", "ts_p").alias("last_rate"),
        F.count_if(F.col("funding_rate") < 0).alias("n_negative"),
    )
