"""Route and decode messages from the combined stream.

Each payload is parsed once in the JVM with no shuffle, so these functions also support streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookwright.feeds.layouts import FEED_SCHEMAS, FEEDS
from bookwright.functions.json_values import parse_payloads, raw_value, text
from bookwright.operators.frames import add_pushdown_barrier

ENVELOPE_COLUMNS = ("seq", "ticker", "ts_p")


def route_messages(messages: DataFrame) -> DataFrame:
    """Extract the stream name, token and feed from each message with a valid stream name. Unknown feeds are null."""
    routing_columns = ("stream_name", "token", "feed", "has_data")
    routed = _with_feed(messages, ["data.E"]).withColumn(
        "has_data", F.isnotnull(raw_value("data"))
    )
    return add_pushdown_barrier(
        routed.select(*ENVELOPE_COLUMNS, *routing_columns), *routing_columns
    ).filter("token IS NOT NULL")


def decode(
    messages: DataFrame, feeds: Sequence[str] = FEEDS, keep_broken: bool = False
) -> DataFrame:
    """Decode the given feeds in a single pass, filtering out messages from other feeds.

    The result contains the envelope columns, ``feed``, and one struct of typed fields per feed. Malformed messages
    have a non-null ``defect``, and ``payload`` is retained for messages that `validate_messages` might reject.
    Malformed messages with no identifiable feed are only guaranteed to be included when ``keep_broken`` is set or
    all feeds are decoded.

    Already decoded input is returned unchanged, so a job that builds several tables can decode once, materialize
    the result and pass it to any function that accepts messages.
    """
    if "defect" in messages.columns:
        return messages
    if set(feeds) != set(FEEDS) and not keep_broken:
        # A substring prefilter is far cheaper than parsing. A feed name must appear literally or use a Unicode escape.
        messages = messages.filter(
            " OR ".join(
                f"contains(payload, r'{substring}')" for substring in (*feeds, r"\u")
            )
        )
    paths = [
        f"data.{field.path}" for feed in feeds for field in FEED_SCHEMAS[feed].values()
    ]
    typed = _with_feed(messages, paths).withColumns(
        {feed: F.expr(_typed_fields_sql(feed)) for feed in feeds}
    )
    defect_sql = f"""
        CASE WHEN document IS NULL THEN 'bad_json'
             WHEN token IS NULL THEN 'bad_stream'
             {" ".join(_field_error_sql(feed) for feed in feeds)} END
    """
    validated = typed.selectExpr(
        *ENVELOPE_COLUMNS, "feed", *feeds, f"{defect_sql} AS defect", "payload"
    )
    return (
        add_pushdown_barrier(validated, "feed", *feeds, "defect")
        .filter(F.coalesce(F.col("feed").isin(*feeds), F.isnotnull("defect")))
        .withColumn(
            "payload",
            F.expr("if(defect IS NULL AND feed != 'aggTrade', NULL, payload)"),
        )
    )


def parse_valid_messages(messages: DataFrame, feed: str) -> DataFrame:
    """Return the envelope columns and typed schema fields of one feed's valid messages."""
    return (
        decode(messages, [feed])
        .filter(f"feed = '{feed}' AND defect IS NULL")
        .select(*ENVELOPE_COLUMNS, f"{feed}.*")
    )


def parse_all_valid_messages(messages: DataFrame) -> DataFrame:
    """Return the envelope columns, ``feed`` and event time of valid messages across all feeds."""
    event_time = F.coalesce(*(f"{feed}.ts_e" for feed in FEEDS)).alias("ts_e")
    return (
        decode(messages)
        .filter("defect IS NULL")
        .select(*ENVELOPE_COLUMNS, "feed", event_time)
    )


def validate_messages(messages: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Decode all feeds and add the collector's rejection ``reason``, which is null for accepted messages.

    The collector rejects malformed messages, as well as aggregate trades that cannot be classified by size because
    their ticker has no threshold. Only rejected messages retain their payload.
    """
    missing_threshold_sql = "feed = 'aggTrade' AND threshold_usd IS NULL"
    return (
        decode(messages)
        .join(thresholds, "ticker", "left")
        .withColumn(
            "reason",
            F.expr(
                f"coalesce(defect, if({missing_threshold_sql}, 'no_threshold', NULL))"
            ),
        )
        .withColumn("payload", F.expr("if(reason IS NULL, NULL, payload)"))
        .drop("threshold_usd")
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the messages rejected by `validate_messages`, with their raw payloads for inspection and replay."""
    return validated.filter("reason IS NOT NULL").select(
        *ENVELOPE_COLUMNS, "reason", "payload"
    )


def _with_feed(messages: DataFrame, paths: Sequence[str]) -> DataFrame:
    parsed = parse_payloads(messages, ["stream", *paths]).withColumn(
        "stream_name", F.expr(text("stream"))
    )
    with_token = parsed.withColumn("token", F.expr("get(split(stream_name, '@'), 1)"))
    when_clauses = " ".join(
        f"WHEN contains(token, '{feed}') THEN '{feed}'" for feed in FEEDS
    )
    return with_token.withColumn("feed", F.expr(f"CASE {when_clauses} END"))


def _typed_fields_sql(feed: str) -> str:
    field_exprs = [
        f"{field.read(f'data.{field.path}')} AS {name}"
        for name, field in FEED_SCHEMAS[feed].items()
    ]
    return f"CASE WHEN feed = '{feed}' THEN struct({', '.join(field_exprs)}) END"


def _field_error_sql(feed: str) -> str:
    required_fields = {
        name: raw_value(f"data.{field.path}")
        for name, field in FEED_SCHEMAS[feed].items()
        if field.needed
    }
    invalid_field_sql = " OR ".join(
        f"{feed}.{name} IS NULL" for name in required_fields
    )
    missing_field_sql = " OR ".join(
        f"{value} IS NULL" for value in required_fields.values()
    )
    return f"WHEN feed = '{feed}' AND ({invalid_field_sql}) THEN if({missing_field_sql}, 'missing_field', 'bad_value')"
