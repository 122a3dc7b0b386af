"""Extract and compare the prices that channels advertise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmart.functions.text import first_price, first_term
from channelmart.operators.ordering import OrderedGroups, agg_with_median, top_per_group
from channelmart.session import materialize

MAX_PRICE = 999_999_999

_OFFER_KEY = ["channel_name", "product"]


def price_quotes(posts: DataFrame) -> DataFrame:
    """Extract a quote from each line with an ETB price, using its first term as ``product``."""
    text = F.lower("message_text")
    lines = posts.select(
        "raw_id",
        "channel_name",
        "message_date",
        F.posexplode(F.split(text, "\n")).alias("line_number", "line"),
    ).filter(F.col("line").contains("etb"))
    parsed_cols = {
        "product": first_term(F.col("line")),
        "price": first_price(F.col("line")),
    }
    # Materialize here: quotes are much smaller than the text, and consumers scan them repeatedly.
    quotes = materialize(lines.withColumns(parsed_cols).drop("line"))
    price = F.col("price")
    return quotes.filter(
        F.col("product").isNotNull() & (price > 0) & (price <= MAX_PRICE)
    )


def price_comparison(quotes: DataFrame, min_channels: int = 2) -> DataFrame:
    """Summarize each product's latest prices across channels and identify the cheapest channel."""
    latest_first = [F.desc("message_date"), F.desc("raw_id"), F.desc("line_number")]
    latest_prices = materialize(
        top_per_group(quotes, _OFFER_KEY, latest_first, 1).select(*_OFFER_KEY, "price")
    )
    product_stats = agg_with_median(
        latest_prices,
        ["product"],
        "price",
        "median_price",
        F.count("*").alias("channels"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min(F.struct("price", "channel_name"))["channel_name"].alias(
            "cheapest_channel"
        ),
    )
    return product_stats.filter(F.col("channels") >= min_channels).select(
        "product",
        "channels",
        "min_price",
        "median_price",
        "max_price",
        "cheapest_channel",
    )


def price_changes(quotes: DataFrame) -> DataFrame:
    """Return price changes by channel and product, using the product's first quote in each post."""
    offer_groups = OrderedGroups(quotes, _OFFER_KEY, ["message_date", "raw_id"])
    by_post = quotes.groupBy(*_OFFER_KEY, "message_date", "raw_id")
    first_quotes = by_post.agg(F.min_by("price", "line_number").alias("new_price"))
    with_previous = offer_groups.annotate(
        first_quotes, lambda window: {"old_price": F.lag("new_price").over(window)}
    )
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    return with_previous.filter(old_price != new_price).select(
        "raw_id",
        "product",
        "channel_name",
        F.col("message_date").alias("changed_at"),
        old_price,
        new_price,
        (
            (100 * (new_price - old_price)).cast("double") / old_price.cast("double")
        ).alias("change_pct"),
    )
