"""Parse the exchange's order book snapshots: full downloads (``rest``) and streamed partial books (``depth20``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.feeds.ladders import ENTRY_COLUMNS, explode_ladders
from bookwright.functions import json_values
from bookwright.functions.checks import first_failure_reason, all_not_null
from bookwright.functions.times import EASTERN, format_timestamp
from bookwright.operators.frames import add_pushdown_barrier

DOWNLOADED, PUSHED = "rest", "depth20"

_ENVELOPE_COLUMNS = ("response_id", "ticker", "endpoint", "ts_p")

# Maps each output column to the exchange's JSON key and its parser.
_FIELDS = {
    "lastupdateid": ("lastUpdateId", json_values.integer),
    "bids": ("bids", json_values.ladder),
    "asks": ("asks", json_values.ladder),
}


def filter_by_endpoint(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the responses from the given endpoint."""
    return responses.filter(F.col("endpoint") == endpoint)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse each response's update ID and price ladders, reporting ``defect`` and ``payload`` if it is invalid.

    Already decoded input is returned unchanged.
    """
    if "defect" in responses.columns:
        return responses
    json_keys = [key for key, _ in _FIELDS.values()]
    field_exprs = {name: F.expr(parser(key)) for name, (key, parser) in _FIELDS.items()}
    typed = json_values.parse_payloads(responses, json_keys).withColumns(field_exprs)
    checks = {
        "failed_call": F.isnull("http_status") | (F.col("http_status") == 200),
        "bad_json": F.isnotnull("document"),
        "missing_field": all_not_null(json_values.raw_value(key) for key in json_keys),
        "bad_value": all_not_null(_FIELDS),
    }
    validated = typed.select(
        *_ENVELOPE_COLUMNS,
        "http_status",
        *_FIELDS,
        first_failure_reason(checks).alias("defect"),
        "payload"
    )
    return add_pushdown_barrier(validated, *_FIELDS, "defect").withColumn(
        "payload", F.expr("if(defect IS NULL, NULL, payload)")
    )


def parse_order_books(responses: DataFrame) -> DataFrame:
    """Return valid responses with their ``lastupdateid``, ``bids`` and ``asks``."""
    return (
        decode_responses(responses)
        .filter(F.isnull("defect"))
        .select(*_ENVELOPE_COLUMNS, *_FIELDS)
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return failed and malformed responses with their payload and rejection ``reason``."""
    invalid = decode_responses(responses).filter(F.isnotnull("defect"))
    return invalid.select(
        *_ENVELOPE_COLUMNS, "http_status", F.col("defect").alias("reason"), "payload"
    )


def snapshot_levels(responses: DataFrame) -> DataFrame:
    """Explode each valid response into one row per price level."""
    snapshots = parse_order_books(responses).withColumn(
        "ts_p_est", format_timestamp("ts_p", EASTERN, "yyyy-MM-dd HH:mm:ss,SSS")
    )
    return explode_ladders(snapshots).select(
        "response_id",
        "side",
        "pos",
        "ticker",
        "endpoint",
        *ENTRY_COLUMNS,
        "lastupdateid",
        "ts_p",
        "ts_p_est"
    )
