"""Queries for advertised prices and competitor analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelmart.analytics import competitors, prices
from channelmart.defaults import STOPWORDS
from channelmart.queries.snapshot import POSTS_SQL, Source, read_texts, sql_list

QUOTES_SQL = f"""
SELECT * FROM (
    SELECT raw_id, channel_name, message_date, line_number,
           [word for word in regexp_extract_all(line, '[a-z]{{3,}}')
            if word NOT IN ({sql_list(STOPWORDS)})][1] AS product,
           try_cast(regexp_extract(line, '([0-9][0-9,]*([.][0-9][0-9]?)?) ?etb', 1).replace(',', '')
                    AS DECIMAL(12, 2)) AS price
    FROM (
        SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM (SELECT *, split(lower(message_text), chr(10)) AS lines FROM ({POSTS_SQL}))
    )
) WHERE product IS NOT NULL AND price > 0 AND price <= 999999999
"""


def price_comparison(
    spark: SparkSession, source: Source, min_channels: int = 2
) -> DataFrame:
    """Compare each product's latest advertised price across channels."""
    return prices.price_comparison(
        prices.price_quotes(read_texts(spark, source)), min_channels
    )


PRICE_COMPARISON_SQL = f"""
SELECT product, count(*) AS channels, min(price) AS min_price,
       median(price::DOUBLE) AS median_price, max(price) AS max_price,
       first(channel_name ORDER BY price, channel_name) AS cheapest_channel
FROM (
    FROM ({QUOTES_SQL}) QUALIFY row_number() OVER (
        PARTITION BY channel_name, product ORDER BY message_date DESC, raw_id DESC, line_number DESC
    ) = 1
) GROUP BY product HAVING channels >= 2
"""


def price_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return every price change for each channel and product."""
    return prices.price_changes(prices.price_quotes(read_texts(spark, source)))


PRICE_CHANGES_SQL = f"""
SELECT raw_id, product, channel_name, message_date AS changed_at,
       lag(price) OVER (PARTITION BY channel_name, product ORDER BY message_date, raw_id)
           AS old_price,
       price AS new_price, 100 * (price - old_price)::DOUBLE / old_price::DOUBLE AS change_pct
FROM (
    FROM ({QUOTES_SQL})
    QUALIFY row_number() OVER (PARTITION BY raw_id, product ORDER BY line_number) = 1
) QUALIFY old_price <> new_price
"""


def similar_channels(spark: SparkSession, source: Source, limit: int = 5) -> DataFrame:
    """Return each channel's top ``limit`` competitors by overlap in priced products."""
    return competitors.similar_channels(
        prices.price_quotes(read_texts(spark, source)), limit
    )
