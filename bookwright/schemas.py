"""Input table schemas and the key columns shared by the order book tables."""

LEVEL_KEY = ("ticker", "side", "px_00")
VERSION_KEY = (*LEVEL_KEY, "lastupdateid")
SIDES = ("BID", "ASK")

INPUT_TABLES = {
    "feed_messages": "seq bigint, ticker string, ts_p timestamp, payload string",
    "funding_messages": "seq bigint, ticker string, ts_p timestamp, payload string",
    "book_responses": (
        "response_id bigint, ticker string, ts_p timestamp, endpoint string, http_status int, payload string"
    ),
    "l2_snapshots": (
        "source_file string, ticker string, side string, price string, quantity string, "
        "ts_p timestamp_ntz, lastupdateid bigint"
    ),
    "l2_updates": (
        "source_file string, ticker string, side string, price string, quantity string, "
        "ts_p_text string, lastupdateid bigint, timestampevent bigint"
    ),
    "landed_files": "file_name string, modified_at timestamp, file_bytes binary",
    "run_logs": "log_id bigint, log_time timestamp, log_level string, p_db_ver string, message string",
    "thresholds": "ticker string, threshold_usd bigint",
    "watch_levels": "ticker string, side string, price string",
}
