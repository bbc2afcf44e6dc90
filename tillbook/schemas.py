"""Explicit schemas for the inputs and the main tables. Schemas are never inferred from files."""

# Order line columns, in table order.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_email",
    "order_ts",
    "status",
    "channel",
    "sku",
    "product_name",
    "category",
    "qty",
    "unit_price",
    "currency",
    "country",
    "fx_reference_date",
)

# The key of an order line, and the columns that order its versions in the feed.
LINE_KEY = ("order_id", "sku")
VERSION_ORDER = ("arrived_at", "feed_id")

# Clean order line columns required by the spend and revenue aggregations.
AGGREGATION_COLUMNS = (
    "customer_id",
    "country",
    "category",
    "status",
    "line_total",
    "currency",
    "fx_reference_date",
)

# Primary key of the FX rate table.
RATE_KEY = ("fx_date", "currency")

ORDERS_RAW = ", ".join(f"{name} string" for name in ORDER_COLUMNS)
ORDER_FEED = f"feed_id bigint, arrived_at timestamp_ntz, {ORDERS_RAW}"
ORDER_PAGES = (
    "page_id bigint, pull_id bigint, range_start bigint, fetched_at timestamp_ntz, "
    "http_status int, source_total bigint, payload string"
)
FX_QUOTES = "quote_id bigint, quote_date date, currency string, rate double, published_at timestamp_ntz"
FX_RESPONSES = (
    "response_id bigint, requested_date date, fetched_at timestamp_ntz, http_status int, "
    "payload string"
)
REFRESH_STEPS = (
    "log_id bigint, workspace_id bigint, run_id bigint, step_name string, attempt int, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, outcome string, exit_value string"
)
RULE_PROPOSALS = (
    "rule_id bigint, proposal_id bigint, column_name string, test_kind string, operand string, "
    "decision string"
)

ORDERS_CLEAN = (
    "order_id string, customer_id bigint, customer_email string, order_ts timestamp_ntz, "
    "status string, channel string, sku string, product_name string, category string, qty int, "
    "unit_price double, line_total double, currency string, country string, "
    "fx_reference_date date"
)
ORDERS_QUARANTINE = f"{ORDERS_RAW}, reject_reason string"
FX_RATES = "fx_date date, currency string, rate_to_eur double"
CUSTOMER_SPEND = "customer_id bigint, total_spend_eur double"
COUNTRY_REVENUE = "country string, revenue_eur double"
