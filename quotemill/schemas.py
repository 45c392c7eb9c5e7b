"""Explicit schema definitions. The package never uses schema inference."""

INSTRUMENTS = "instrument string, kind string, product string, grade string, label string, tracked boolean"
QUOTES = "seq bigint, instrument string, ts timestamp, buy double, sell double"
QUOTE_TEXT = "instrument string, buy string, sell string, stamp string"
RAW_QUOTES = f"{QUOTE_TEXT}, logged_at timestamp"
LEGACY_QUOTES = (
    "legacy_id bigint, instrument string, ts timestamp, sell_price int, buy_price int"
)
FEEDS = "feed_id bigint, url string"
FEED_REQUESTS = f"poll_id bigint, {FEEDS}, captured_at timestamp"
FEED_POLLS = f"{FEED_REQUESTS}, status int, body string"
BOARDS = "url string, instrument string"
PAGE_REQUESTS = f"fetch_id bigint, {BOARDS}, fetched_at timestamp"
PAGE_FETCHES = f"{PAGE_REQUESTS}, statuses array<int>, html string"
CSV_FILES = (
    "file_id bigint, path string, layout string, instrument string, modified_at timestamp, "
    "content string"
)
PRICE_STATISTICS = "median_price double, avg_sell double, min_price double, max_price double, volatility double"
DAILY_MART = (
    f"mart_id bigint, instrument string, quote_date date, {PRICE_STATISTICS}, "
    "price_change double, created_at timestamp"
)
SUBSCRIPTIONS = (
    "subscriber_id bigint, instrument string, channel_kind string, channel string, "
    "configured boolean"
)
ALERT_OUTBOX = (
    "alert_id bigint, instrument string, ts timestamp, channel string, queued_at timestamp, "
    "message string"
)
DELIVERY_LOG = "attempt_id bigint, alert_id bigint, attempted_at timestamp, status int, error string"
HISTORY_REQUESTS = (
    "request_id bigint, instrument string, quote_date date, requested_at timestamp"
)
# Columns that identify rows or define their arrival order. Required for streaming.
ARRIVAL_COLUMNS = ("seq", "poll_id", "logged_at", "alert_id", "attempt_id")

INPUT_TABLES = {
    "instruments": INSTRUMENTS,
    "stored_quotes": QUOTES,
    "raw_quotes": RAW_QUOTES,
    "feed_polls": FEED_POLLS,
    "page_fetches": PAGE_FETCHES,
    "csv_files": CSV_FILES,
    "legacy_quotes": LEGACY_QUOTES,
    "stored_mart": DAILY_MART,
    "subscriptions": SUBSCRIPTIONS,
    "alert_outbox": ALERT_OUTBOX,
    "delivery_log": DELIVERY_LOG,
    "history_requests": HISTORY_REQUESTS,
}
