"""Extract prices from HTML pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.html import (
    has_nested_span,
    extract_number_text,
    extract_span_content,
)
from quotemill.functions.prices import parse_decimal, truncate_price
from quotemill.operators.rows import with_columns_evaluated_once

# IDs of the span elements that hold the sell and buy prices on price boards.
SELL_SPAN = "lblBLSell"
BUY_SPAN = "lblBLBuy"


def extract_html_quotes(
    pages_df: DataFrame, sell_span_id: str = SELL_SPAN, buy_span_id: str = BUY_SPAN
) -> DataFrame:
    """Return each page's integer prices, or a `reject_reason`: missing, nested or not_a_number."""
    sell_span = F.col("sell_span")
    buy_span = F.col("buy_span")
    html = F.col("html")
    spans_df = with_columns_evaluated_once(
        pages_df,
        sell_span=extract_span_content(html, sell_span_id),
        buy_span=extract_span_content(html, buy_span_id),
    )
    price_text_df = with_columns_evaluated_once(
        spans_df, sell=extract_number_text(sell_span), buy=extract_number_text(buy_span)
    )
    price_columns = {
        f"{side}_price": truncate_price(parse_decimal(F.col(side)))
        for side in ("sell", "buy")
    }
    reject_reason = (
        F.when(sell_span.isNull() | buy_span.isNull(), "missing")
        .when(has_nested_span(sell_span) | has_nested_span(buy_span), "nested")
        .when(F.isnull("sell_price") | F.isnull("buy_price"), "not_a_number")
    )
    return (
        price_text_df.withColumns(price_columns)
        .withColumn("reject_reason", reject_reason)
        .select(
            "fetch_id",
            "instrument",
            F.col("fetched_at").alias("ts"),
            *[
                F.when(F.isnull("reject_reason"), F.col(name)).alias(name)
                for name in price_columns
            ],
            "reject_reason",
        )
    )
