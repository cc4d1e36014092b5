"""SQL statements of the feed jobs' results, for checking them in DuckDB.

Each constant is a complete query over views named after the raw tables. The
streaming jobs must end with the same rows as these one-pass batch queries,
however the feed was cut into micro-batches or restarted.
"""

from __future__ import annotations

from strata.plans.star_sql import SILVER_CTES

# Parsing and validity of feed messages.
FEED_CTES = r"""
msgs AS (
    SELECT feed_partition, feed_offset, published_at, message_key, message_value,
           string_split(message_value, ',') AS parts
    FROM sales_feed
),
fields AS (
    SELECT *, COALESCE(message_value IS NOT NULL AND len(parts) = 8, false) AS width_ok,
           parts[1] AS f1, parts[2] AS f2, parts[3] AS f3, parts[4] AS f4,
           parts[5] AS f5, parts[6] AS f6, parts[7] AS f7, parts[8] AS f8
    FROM msgs
),
typed AS (
    SELECT *,
        CASE WHEN width_ok AND f1 <> '' AND regexp_matches(f1, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(f1, '%Y-%m-%d') AS DATE) END AS OrderDate,
        CASE WHEN width_ok AND f2 <> '' AND regexp_matches(f2, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(f2, '%Y-%m-%d') AS DATE) END AS StockDate,
        CASE WHEN width_ok AND f3 <> '' THEN f3 END AS OrderNumber,
        CASE WHEN width_ok AND regexp_matches(f4, '^[+-]?[0-9]+$') THEN TRY_CAST(f4 AS BIGINT) END AS ProductKey,
        CASE WHEN width_ok AND regexp_matches(f5, '^[+-]?[0-9]+$') THEN TRY_CAST(f5 AS BIGINT) END AS CustomerKey,
        CASE WHEN width_ok AND regexp_matches(f6, '^[+-]?[0-9]+$') THEN TRY_CAST(f6 AS INTEGER) END AS TerritoryKey,
        CASE WHEN width_ok AND regexp_matches(f7, '^[+-]?[0-9]+$') THEN TRY_CAST(f7 AS INTEGER) END AS OrderLineItem,
        CASE WHEN width_ok AND regexp_matches(f8, '^[+-]?[0-9]+$') THEN TRY_CAST(f8 AS INTEGER) END AS OrderQuantity
    FROM fields
),
feed AS (
    SELECT * FROM typed
    WHERE width_ok
      AND (f1 = '' OR OrderDate IS NOT NULL) AND (f2 = '' OR StockDate IS NOT NULL)
      AND (f4 = '' OR ProductKey IS NOT NULL) AND (f5 = '' OR CustomerKey IS NOT NULL)
      AND (f6 = '' OR TerritoryKey IS NOT NULL) AND (f7 = '' OR OrderLineItem IS NOT NULL)
      AND (f8 = '' OR OrderQuantity IS NOT NULL)
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY message_key, message_value ORDER BY published_at, feed_partition, feed_offset) AS rn
        FROM feed
    ) WHERE rn = 1
)
"""

_FEED = "WITH " + FEED_CTES
_BOTH = "WITH " + SILVER_CTES + "," + FEED_CTES

STREAM_INGEST_FEED_ROWS_SQL = _FEED + """
SELECT feed_partition, feed_offset, published_at, OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey,
       TerritoryKey, OrderLineItem, OrderQuantity
FROM feed
"""

STREAM_FEED_DEDUP_SQL = """
SELECT message_key, message_value, feed_partition, feed_offset, published_at, CAST(deliveries AS BIGINT) AS deliveries FROM (
    SELECT *, row_number() OVER w AS rn, COUNT(*) OVER (PARTITION BY message_key, message_value) AS deliveries
    FROM sales_feed WHERE message_value IS NOT NULL
    WINDOW w AS (PARTITION BY message_key, message_value ORDER BY published_at, feed_partition, feed_offset)
) WHERE rn = 1
"""

FEED_SALES_UPSERT_SQL = _FEED + """
SELECT OrderNumber, OrderLineItem, OrderDate, StockDate, ProductKey, CustomerKey, TerritoryKey, OrderQuantity,
       published_at AS updated_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY OrderNumber, OrderLineItem
                                 ORDER BY published_at DESC, feed_partition DESC, feed_offset DESC) AS rk
    FROM feed WHERE OrderNumber IS NOT NULL AND OrderLineItem IS NOT NULL
) WHERE rk = 1
"""

LIVE_PRODUCT_PERFORMANCE_SQL = _BOTH + """
, latest AS (
    SELECT * FROM feed WHERE OrderNumber IS NOT NULL AND OrderLineItem IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY OrderNumber, OrderLineItem
                               ORDER BY published_at DESC, feed_partition DESC, feed_offset DESC) = 1
), cancel_fields AS (
    SELECT string_split(message_value, ',') AS p FROM sales_feed_cancellations WHERE message_value IS NOT NULL
), cancels AS (
    SELECT DISTINCT p[1] AS OrderNumber, TRY_CAST(NULLIF(p[2], '') AS INTEGER) AS OrderLineItem
    FROM cancel_fields
    WHERE len(p) = 2 AND p[1] <> ''
      AND (p[2] = '' OR (regexp_full_match(p[2], '[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL))
), live AS (
    SELECT * FROM latest f WHERE NOT EXISTS (
        SELECT 1 FROM cancels c
        WHERE c.OrderNumber = f.OrderNumber AND (c.OrderLineItem IS NULL OR c.OrderLineItem = f.OrderLineItem))
)
SELECT l.ProductKey, l.ProductName, l.ProductCategory,
       CAST(SUM(b.OrderQuantity * CAST(l.UnitPrice AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue,
       CAST(SUM(b.OrderQuantity) AS BIGINT) AS Units_Sold,
       CAST(COUNT(b.OrderNumber) AS BIGINT) AS Total_Orders
FROM live b JOIN lookup l ON b.ProductKey = l.ProductKey
GROUP BY 1, 2, 3
HAVING SUM(b.OrderQuantity * CAST(l.UnitPrice AS DECIMAL(18,4))) > 0
"""

FEED_LATE_MESSAGES_SQL = _FEED + """
SELECT feed_partition, feed_offset, message_key, OrderDate, published_at,
       (epoch_us(published_at) - epoch_us(CAST(OrderDate AS TIMESTAMP))) / 3600000000.0 AS delay_hours
FROM feed
WHERE OrderDate IS NOT NULL
  AND epoch_us(published_at) > epoch_us(CAST(OrderDate AS TIMESTAMP)) + 96 * 3600000000
"""

STREAM_TERRITORY_REVENUE_SQL = _BOTH + """
SELECT t.Region, t.Country, t.Continent,
       CAST(SUM(f.OrderQuantity * CAST(l.UnitPrice AS DECIMAL(18,4))) AS DOUBLE) AS Feed_Revenue,
       CAST(SUM(f.OrderQuantity) AS BIGINT) AS Feed_Units,
       CAST(COUNT(f.OrderNumber) AS BIGINT) AS Feed_Lines
FROM firsts f JOIN lookup l ON f.ProductKey = l.ProductKey JOIN territory t ON f.TerritoryKey = t.SalesTerritoryKey
GROUP BY 1, 2, 3
"""

STREAM_DAILY_REVENUE_LATE_BOUND_SQL = _BOTH + """
SELECT f.OrderDate,
       CAST(SUM(f.OrderQuantity * CAST(l.UnitPrice AS DECIMAL(18,4))) AS DOUBLE) AS Daily_Revenue,
       CAST(COUNT(*) AS BIGINT) AS Daily_Lines
FROM firsts f JOIN lookup l ON f.ProductKey = l.ProductKey
WHERE f.OrderDate IS NOT NULL
  AND epoch_us(f.published_at) <= epoch_us(CAST(f.OrderDate AS TIMESTAMP)) + 96 * 3600000000
GROUP BY 1
"""

PRODUCT_PERFORMANCE_WITH_FEED_SQL = _BOTH + """
, both_lines AS (
    SELECT ProductKey, OrderNumber, OrderQuantity FROM silver_sales
    UNION ALL
    SELECT ProductKey, OrderNumber, OrderQuantity FROM firsts
)
SELECT l.ProductKey, l.ProductName, l.ProductCategory,
       CAST(SUM(b.OrderQuantity * CAST(l.UnitPrice AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue,
       CAST(SUM(b.OrderQuantity) AS BIGINT) AS Units_Sold,
       CAST(COUNT(b.OrderNumber) AS BIGINT) AS Total_Orders
FROM both_lines b JOIN lookup l ON b.ProductKey = l.ProductKey
GROUP BY 1, 2, 3
HAVING SUM(b.OrderQuantity * CAST(l.UnitPrice AS DECIMAL(18,4))) > 0
"""

FEED_QUARANTINE_REPORT_SQL = "WITH " + FEED_CTES + """
, reasons AS (
    SELECT published_at, CASE
        WHEN message_value IS NULL THEN 'null_value'
        WHEN len(parts) = 1 AND contains(message_value, ';') THEN 'wrong_separator'
        WHEN len(parts) <> 8 THEN 'field_count'
        WHEN f1 <> '' AND OrderDate IS NULL THEN 'bad_OrderDate'
        WHEN f2 <> '' AND StockDate IS NULL THEN 'bad_StockDate'
        WHEN f4 <> '' AND ProductKey IS NULL THEN 'bad_ProductKey'
        WHEN f5 <> '' AND CustomerKey IS NULL THEN 'bad_CustomerKey'
        WHEN f6 <> '' AND TerritoryKey IS NULL THEN 'bad_TerritoryKey'
        WHEN f7 <> '' AND OrderLineItem IS NULL THEN 'bad_OrderLineItem'
        WHEN f8 <> '' AND OrderQuantity IS NULL THEN 'bad_OrderQuantity'
    END AS reason
    FROM typed
)
SELECT CAST(date_trunc('day', published_at) AS DATE) AS publish_date, reason, CAST(COUNT(*) AS BIGINT) AS messages
FROM reasons WHERE reason IS NOT NULL GROUP BY 1, 2
"""
