"""Flatten the ``bids`` and ``asks`` ladders of depth messages and order-book responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.amounts import parse_amount

ENTRY_COLUMNS = ("price", "quantity", "px_00", "qx_00")


def ladder_size() -> Column:
    """Return the total number of bid and ask entries in a row."""
    return (F.size("bids") + F.size("asks")).cast("bigint")


def explode_ladders(books: DataFrame) -> DataFrame:
    """Explode to one row per entry, bids first, with its ``side``, ladder index ``pos`` and ``ENTRY_COLUMNS``."""
    passthrough_cols = [name for name in books.columns if name not in ("bids", "asks")]
    is_bid = F.col("place") < F.col("n_bids")
    price = F.substring_index("entry", ":", 1)
    quantity = F.substring_index("entry", ":", -1)
    return (
        books.withColumn("n_bids", F.size("bids"))
        .select(
            *passthrough_cols,
            "n_bids",
            F.posexplode(F.concat("bids", "asks")).alias("place", "entry"),
        )
        .select(
            *passthrough_cols,
            F.when(is_bid, "BID").otherwise("ASK").alias("side"),
            (F.col("place") - F.when(is_bid, 0).otherwise(F.col("n_bids"))).alias(
                "pos"
            ),
            price.alias("price"),
            quantity.alias("quantity"),
            parse_amount(price).alias("px_00"),
            parse_amount(quantity).alias("qx_00"),
        )
    )
