"""SQL statements of the star-schema jobs' results, for checking them in DuckDB.

Each constant is a complete query over views named after the raw tables
(``product``, ``sales_2020`` ...). It states the job's result directly at line
level, without the pre-aggregation the Spark jobs use, so agreement between
the two checks that the pre-aggregated plans are exact.
"""

from __future__ import annotations

# Silver Sales: union by name with quantity as text, distinct rows, then the
# quantity conversion. Silver Product: two left joins, eleven columns, distinct.
SILVER_CTES = r"""
sales_raw AS (
    SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem,
           CAST(OrderQuantity AS VARCHAR) AS OrderQuantity FROM sales_2020
    UNION ALL
    SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem,
           CAST(OrderQuantity AS VARCHAR) FROM sales_2021
    UNION ALL
    SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem,
           CAST(OrderQuantity AS VARCHAR) FROM sales_2022
),
sales_distinct AS (
    SELECT DISTINCT * FROM sales_raw
),
silver_sales AS (
    SELECT OrderDate, StockDate, OrderNumber, CAST(ProductKey AS BIGINT) AS ProductKey,
           CAST(CustomerKey AS BIGINT) AS CustomerKey, CAST(TerritoryKey AS INTEGER) AS TerritoryKey,
           CAST(OrderLineItem AS INTEGER) AS OrderLineItem,
           CASE WHEN regexp_matches(regexp_replace(OrderQuantity, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
                THEN TRY_CAST(regexp_extract(regexp_replace(OrderQuantity, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER)
           END AS OrderQuantity
    FROM sales_distinct
),
silver_product AS (
    SELECT DISTINCT p.ProductKey, p.ProductSKU, p.ProductName, p.ModelName,
           p.ProductColor AS Color, p.ProductSize AS Size, p.ProductStyle AS Style,
           p.ProductCost, p.ProductPrice,
           s.SubcategoryName AS ProductSubCategory, c.CategoryName AS ProductCategory
    FROM product p
    LEFT JOIN product_subcategories s ON p.ProductSubcategoryKey = s.ProductSubcategoryKey
    LEFT JOIN product_categories c ON s.ProductCategoryKey = c.ProductCategoryKey
),
lookup AS (
    SELECT ProductKey, ProductSKU, ProductPrice AS UnitPrice, ModelName AS ProductName, ProductCategory
    FROM silver_product
),
lines AS (
    SELECT s.*, l.ProductSKU, l.UnitPrice, l.ProductName, l.ProductCategory,
           s.OrderQuantity * CAST(l.UnitPrice AS DECIMAL(18,4)) AS rev
    FROM silver_sales s JOIN lookup l ON s.ProductKey = l.ProductKey
)
"""

_WITH = "WITH " + SILVER_CTES

SILVER_PRODUCT_SQL = _WITH + "SELECT * FROM silver_product"

SILVER_SALES_SQL = _WITH + "SELECT * FROM silver_sales"

PRODUCT_LOOKUP_SQL = _WITH + "SELECT * FROM lookup"

UNION_SHARDS_SQL = _WITH + "SELECT * FROM sales_raw"

SALES_ENRICHED_SQL = _WITH + """
SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity,
       ProductSKU, UnitPrice, ProductName, ProductCategory, CAST(rev AS DOUBLE) AS LineRevenue
FROM lines
"""

SALES_TERRITORY_ENRICHED_SQL = _WITH + """
SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity,
       ProductSKU, UnitPrice, ProductName, ProductCategory, CAST(rev AS DOUBLE) AS LineRevenue,
       t.SalesTerritoryKey, t.Region, t.Country, t.Continent
FROM lines JOIN territory t ON lines.TerritoryKey = t.SalesTerritoryKey
"""

RETURNS_ENRICHED_SQL = _WITH + """
SELECT r.ReturnDate, r.TerritoryKey, r.ProductKey, r.ReturnQuantity, l.ProductSKU, l.UnitPrice, l.ProductName, l.ProductCategory
FROM product_returns r JOIN lookup l ON r.ProductKey = l.ProductKey
"""

PRODUCT_PERFORMANCE_SQL = _WITH + """
SELECT ProductKey, ProductName, ProductCategory,
       CAST(SUM(rev) AS DOUBLE) AS total_revenue,
       CAST(SUM(OrderQuantity) AS BIGINT) AS Units_Sold,
       CAST(COUNT(OrderNumber) AS BIGINT) AS Total_Orders
FROM lines
GROUP BY ProductKey, ProductName, ProductCategory
HAVING SUM(rev) > 0
"""

TERRITORY_PERFORMANCE_SQL = _WITH + """
SELECT t.Region, t.Country, t.Continent,
       CAST(SUM(rev) AS DOUBLE) AS Regional_Revenue,
       CAST(SUM(OrderQuantity) AS BIGINT) AS Regional_Units_Sold,
       CAST(COUNT(OrderNumber) AS BIGINT) AS Order_Count
FROM lines JOIN territory t ON lines.TerritoryKey = t.SalesTerritoryKey
GROUP BY t.Region, t.Country, t.Continent
"""

MONTHLY_FINANCE_PERFORMANCE_SQL = _WITH + """
SELECT CAST(year(OrderDate) AS INTEGER) AS CalendarYear, strftime(OrderDate, '%B') AS MonthName,
       CAST(SUM(rev) AS DOUBLE) AS Monthly_Revenue,
       CAST(COUNT(OrderNumber) AS BIGINT) AS Monthly_Orders
FROM lines
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

RETURNS_PERFORMANCE_SQL = _WITH + """
SELECT l.ProductCategory, l.ProductName,
       CAST(SUM(r.ReturnQuantity) AS BIGINT) AS Units_Returned,
       CAST(COUNT(r.ReturnQuantity) AS BIGINT) AS Return_Count
FROM product_returns r JOIN lookup l ON r.ProductKey = l.ProductKey
GROUP BY l.ProductCategory, l.ProductName
"""

RETURN_RATE_SQL = _WITH + """
, sold AS (SELECT ProductCategory, CAST(SUM(OrderQuantity) AS BIGINT) AS Units_Sold FROM lines GROUP BY 1),
back AS (
    SELECT l.ProductCategory, CAST(SUM(r.ReturnQuantity) AS BIGINT) AS Units_Returned
    FROM product_returns r JOIN lookup l ON r.ProductKey = l.ProductKey GROUP BY 1
)
SELECT COALESCE(s.ProductCategory, b.ProductCategory) AS ProductCategory, s.Units_Sold, b.Units_Returned,
       CASE WHEN s.Units_Sold <> 0 THEN CAST(b.Units_Returned AS DOUBLE) / CAST(s.Units_Sold AS DOUBLE) END AS Return_Rate
FROM sold s FULL OUTER JOIN back b ON s.ProductCategory IS NOT DISTINCT FROM b.ProductCategory
"""

PROFIT_AFTER_RETURNS_SQL = _WITH + """
, moved AS (
    SELECT ProductKey, TerritoryKey, OrderDate AS day, OrderQuantity AS sold, NULL AS returned FROM silver_sales
    UNION ALL
    SELECT ProductKey, TerritoryKey, ReturnDate, NULL, ReturnQuantity FROM product_returns
),
profit AS (
    SELECT CAST(date_trunc('month', m.day) AS DATE) AS month, t.Country, p.ProductCategory,
           COALESCE(SUM(m.sold * (CAST(p.ProductPrice AS DECIMAL(18,4)) - CAST(p.ProductCost AS DECIMAL(18,4)))), 0) AS sales_profit,
           COALESCE(SUM(m.returned * (CAST(p.ProductPrice AS DECIMAL(18,4)) - CAST(p.ProductCost AS DECIMAL(18,4)))), 0) AS returned_profit
    FROM moved m JOIN silver_product p ON m.ProductKey = p.ProductKey JOIN territory t ON m.TerritoryKey = t.SalesTerritoryKey
    GROUP BY 1, 2, 3
)
SELECT month, Country, ProductCategory, CAST(sales_profit AS DOUBLE) AS sales_profit,
       CAST(returned_profit AS DOUBLE) AS returned_profit, CAST(sales_profit - returned_profit AS DOUBLE) AS net_profit
FROM profit
"""

_MONTHLY = """
, monthly AS (
    SELECT CAST(year(OrderDate) AS INTEGER) AS CalendarYear, CAST(month(OrderDate) AS INTEGER) AS MonthNumber,
           SUM(rev) AS rev, CAST(COUNT(OrderNumber) AS BIGINT) AS orders
    FROM lines WHERE OrderDate IS NOT NULL GROUP BY 1, 2
)
"""

MONTHLY_FINANCE_CALENDAR_ORDER_SQL = _WITH + """
, months AS (
    SELECT DISTINCT CAST(year(CalendarDate) AS INTEGER) AS CalendarYear, CAST(month(CalendarDate) AS INTEGER) AS MonthNumber
    FROM calendar
),
m AS (
    SELECT CAST(year(OrderDate) AS INTEGER) AS CalendarYear, CAST(month(OrderDate) AS INTEGER) AS MonthNumber,
           SUM(rev) AS rev, CAST(COUNT(OrderNumber) AS BIGINT) AS orders
    FROM lines GROUP BY 1, 2
)
SELECT COALESCE(c.CalendarYear, m.CalendarYear) AS CalendarYear,
       COALESCE(c.MonthNumber, m.MonthNumber) AS MonthNumber,
       strftime(make_date(COALESCE(c.CalendarYear, m.CalendarYear), COALESCE(c.MonthNumber, m.MonthNumber), 1), '%B') AS MonthName,
       CAST(m.rev AS DOUBLE) AS Monthly_Revenue,
       CAST(COALESCE(m.orders, 0) AS BIGINT) AS Monthly_Orders
FROM months c FULL OUTER JOIN m
  ON c.CalendarYear IS NOT DISTINCT FROM m.CalendarYear AND c.MonthNumber IS NOT DISTINCT FROM m.MonthNumber
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""

REVENUE_YEAR_OVER_YEAR_SQL = _WITH + _MONTHLY + """
SELECT a.CalendarYear, a.MonthNumber, CAST(a.rev AS DOUBLE) AS revenue, CAST(b.rev AS DOUBLE) AS prior_revenue,
       CASE WHEN a.rev IS NOT NULL AND b.rev IS NOT NULL AND CAST(b.rev AS DOUBLE) <> 0
            THEN CAST(a.rev AS DOUBLE) / CAST(b.rev AS DOUBLE) - 1 END AS growth
FROM monthly a LEFT JOIN monthly b ON b.CalendarYear = a.CalendarYear - 1 AND b.MonthNumber = a.MonthNumber
"""

CUMULATIVE_MONTHLY_REVENUE_SQL = _WITH + _MONTHLY + """
SELECT CalendarYear, MonthNumber, CAST(rev AS DOUBLE) AS revenue,
       CAST(SUM(rev) OVER (PARTITION BY CalendarYear ORDER BY MonthNumber ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS ytd_revenue
FROM monthly
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = "WITH perf AS (" + PRODUCT_PERFORMANCE_SQL + """)
SELECT ProductCategory, CAST(rk AS INTEGER) AS revenue_rank, ProductKey, ProductName, total_revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY ProductCategory ORDER BY total_revenue DESC, ProductKey, ProductName) AS rk
    FROM perf
) WHERE rk <= 5
"""

TERRITORY_REVENUE_ROLLUP_SQL = _WITH + """
, j AS (SELECT t.Continent, t.Country, t.Region, rev, OrderQuantity FROM lines JOIN territory t ON lines.TerritoryKey = t.SalesTerritoryKey)
SELECT CASE GROUPING(Continent, Country, Region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' WHEN 3 THEN 'continent' ELSE 'total' END AS level,
       Continent, Country, Region, CAST(SUM(rev) AS DOUBLE) AS revenue, CAST(SUM(OrderQuantity) AS BIGINT) AS units
FROM j GROUP BY ROLLUP (Continent, Country, Region)
"""

RETURNS_BY_TERRITORY_MONTH_SQL = """
WITH names AS (SELECT DISTINCT SalesTerritoryKey, Region FROM territory),
g AS (
    SELECT TerritoryKey, CAST(year(ReturnDate) AS INTEGER) AS CalendarYear, CAST(month(ReturnDate) AS INTEGER) AS MonthNumber,
           CAST(COUNT(*) AS BIGINT) AS return_rows, CAST(SUM(ReturnQuantity) AS BIGINT) AS units_returned
    FROM product_returns GROUP BY 1, 2, 3
)
SELECT g.TerritoryKey, g.CalendarYear, g.MonthNumber, n.Region, g.return_rows, g.units_returned
FROM g LEFT JOIN names n ON g.TerritoryKey = n.SalesTerritoryKey
"""

CUSTOMER_SEGMENT_REVENUE_SQL = _WITH + """
, people AS (SELECT DISTINCT CustomerKey, EducationLevel, Occupation FROM customers)
SELECT p.EducationLevel, p.Occupation, CAST(SUM(rev) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT lines.CustomerKey) AS BIGINT) AS buyers, CAST(COUNT(*) AS BIGINT) AS lines
FROM lines JOIN people p ON lines.CustomerKey = p.CustomerKey
GROUP BY 1, 2
"""

CUSTOMER_RFM_SCORES_SQL = _WITH + """
, per AS (
    SELECT CustomerKey, MAX(OrderDate) AS last_order_date, CAST(COUNT(DISTINCT OrderNumber) AS BIGINT) AS orders,
           CAST(SUM(rev) AS DOUBLE) AS monetary
    FROM lines WHERE CustomerKey IS NOT NULL AND OrderDate IS NOT NULL GROUP BY 1
),
ranked AS (
    SELECT *, COUNT(*) OVER () AS n,
           RANK() OVER (ORDER BY last_order_date) - 1 AS r_smaller,
           RANK() OVER (ORDER BY orders) - 1 AS f_smaller,
           RANK() OVER (ORDER BY COALESCE(monetary, 0.0)) - 1 AS m_smaller
    FROM per
)
SELECT CustomerKey, last_order_date, orders, monetary,
       CAST(1 + floor(5 * r_smaller / n) AS INTEGER) AS recency_score,
       CAST(1 + floor(5 * f_smaller / n) AS INTEGER) AS frequency_score,
       CAST(1 + floor(5 * m_smaller / n) AS INTEGER) AS monetary_score
FROM ranked
"""

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = _WITH + """
, baskets AS (SELECT DISTINCT OrderNumber, ProductKey FROM silver_sales WHERE OrderNumber IS NOT NULL AND ProductKey IS NOT NULL),
total AS (SELECT COUNT(DISTINCT OrderNumber) AS n FROM baskets)
SELECT a.ProductKey AS product_a, b.ProductKey AS product_b, CAST(COUNT(*) AS BIGINT) AS orders_together,
       CAST(COUNT(*) AS DOUBLE) / (SELECT n FROM total) AS support
FROM baskets a JOIN baskets b ON a.OrderNumber = b.OrderNumber AND a.ProductKey < b.ProductKey
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""

DAILY_REVENUE_ANOMALIES_SQL = _WITH + """
, daily AS (SELECT OrderDate, COALESCE(CAST(SUM(rev) AS DOUBLE), 0.0) AS revenue FROM lines WHERE OrderDate IS NOT NULL GROUP BY 1),
stats AS (
    SELECT OrderDate, revenue,
           COUNT(revenue) OVER w AS days, AVG(revenue) OVER w AS mean, STDDEV_POP(revenue) OVER w AS std
    FROM daily
    WINDOW w AS (ORDER BY OrderDate RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
)
SELECT OrderDate, revenue,
       CASE WHEN days >= 14 THEN mean END AS baseline_mean,
       CASE WHEN days >= 14 THEN std END AS baseline_std,
       COALESCE(days >= 14 AND abs(revenue - mean) > 3 * std AND std > 0, false) AS is_anomaly
FROM stats
"""

QUANTITY_TEXT_PARSE_SQL = r"""
SELECT CAST(OrderQuantity AS VARCHAR) AS raw_text,
       CASE WHEN regexp_matches(regexp_replace(CAST(OrderQuantity AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
            THEN TRY_CAST(regexp_extract(regexp_replace(CAST(OrderQuantity AS VARCHAR), '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER)
       END AS parsed,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM sales_2022 GROUP BY 1
"""

DUPLICATE_PRODUCT_KEYS_SQL = _WITH + """
, keys AS (
    SELECT ProductKey, CAST(COUNT(*) AS BIGINT) AS silver_rows, CAST(COUNT(DISTINCT ProductPrice) AS BIGINT) AS price_count,
           CAST(COUNT(DISTINCT ProductSubCategory) AS BIGINT) AS subcategory_count
    FROM silver_product GROUP BY 1 HAVING COUNT(*) >= 2
),
sl AS (SELECT ProductKey, COUNT(*) AS n FROM silver_sales GROUP BY 1)
SELECT k.ProductKey, k.silver_rows, k.price_count, k.subcategory_count, CAST(COALESCE(sl.n, 0) AS BIGINT) AS sales_lines
FROM keys k LEFT JOIN sl ON k.ProductKey = sl.ProductKey
"""


def _coverage(fact: str, fact_sql: str, key: str, dim_sql: str) -> str:
    return f"""
SELECT '{fact}' AS fact, '{key}' AS key_column,
       CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE f.{key} IS NULL) AS BIGINT) AS null_rows,
       CAST(COUNT(*) FILTER (WHERE f.{key} IS NOT NULL AND d.k IS NULL) AS BIGINT) AS unmatched_rows,
       CAST(COUNT(DISTINCT f.{key}) FILTER (WHERE f.{key} IS NOT NULL AND d.k IS NULL) AS BIGINT) AS unmatched_keys
FROM {fact_sql} f LEFT JOIN (SELECT DISTINCT {dim_sql}) d ON f.{key} = d.k
"""


ORPHAN_FACT_KEYS_SQL = _WITH + " UNION ALL ".join(
    [
        _coverage("Sales", "silver_sales", "ProductKey", "ProductKey AS k FROM product"),
        _coverage("Sales", "silver_sales", "TerritoryKey", "SalesTerritoryKey AS k FROM territory"),
        _coverage("Sales", "silver_sales", "CustomerKey", "CustomerKey AS k FROM customers"),
        _coverage("Returns", "product_returns", "ProductKey", "ProductKey AS k FROM product"),
        _coverage("Returns", "product_returns", "TerritoryKey", "SalesTerritoryKey AS k FROM territory"),
    ]
)

SHARD_OVERLAP_REPORT_SQL = r"""
WITH tagged AS (
    SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem,
           CAST(OrderQuantity AS VARCHAR) AS OrderQuantity, 'sales_2020' AS f, 2020 AS y FROM sales_2020
    UNION ALL SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem,
           CAST(OrderQuantity AS VARCHAR), 'sales_2021', 2021 FROM sales_2021
    UNION ALL SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem,
           CAST(OrderQuantity AS VARCHAR), 'sales_2022', 2022 FROM sales_2022
),
files AS (
    SELECT DISTINCT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, OrderLineItem, OrderQuantity, f
    FROM tagged
)
SELECT t.f AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE t.OrderDate IS NULL) AS BIGINT) AS null_date_rows,
       CAST(COUNT(*) FILTER (WHERE year(t.OrderDate) <> t.y) AS BIGINT) AS out_of_year_rows,
       CAST(COUNT(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM files o WHERE o.f <> t.f
             AND o.OrderDate IS NOT DISTINCT FROM t.OrderDate AND o.StockDate IS NOT DISTINCT FROM t.StockDate
             AND o.OrderNumber IS NOT DISTINCT FROM t.OrderNumber AND o.ProductKey IS NOT DISTINCT FROM t.ProductKey
             AND o.CustomerKey IS NOT DISTINCT FROM t.CustomerKey AND o.TerritoryKey IS NOT DISTINCT FROM t.TerritoryKey
             AND o.OrderLineItem IS NOT DISTINCT FROM t.OrderLineItem AND o.OrderQuantity IS NOT DISTINCT FROM t.OrderQuantity
       )) AS BIGINT) AS also_elsewhere_rows
FROM tagged t GROUP BY t.f
"""

SALES_VALIDATION_QUARANTINE_SQL = r"""
WITH rows AS (
    SELECT 'sales_2020' AS table_name, OrderDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, CAST(OrderQuantity AS VARCHAR) AS q FROM sales_2020
    UNION ALL SELECT 'sales_2021', OrderDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, CAST(OrderQuantity AS VARCHAR) FROM sales_2021
    UNION ALL SELECT 'sales_2022', OrderDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey, CAST(OrderQuantity AS VARCHAR) FROM sales_2022
),
parsed AS (
    SELECT *, CASE WHEN regexp_matches(regexp_replace(q, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
                   THEN TRY_CAST(regexp_extract(regexp_replace(q, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS qty
    FROM rows
),
flags AS (
    SELECT table_name,
           OrderNumber IS NULL AS null_order_number,
           OrderDate IS NULL AS null_order_date,
           (qty IS NULL OR qty <= 0) AS bad_quantity,
           (ProductKey IS NULL OR ProductKey NOT IN (SELECT ProductKey FROM product WHERE ProductKey IS NOT NULL)) AS unknown_product,
           (TerritoryKey IS NULL OR TerritoryKey NOT IN (SELECT SalesTerritoryKey FROM territory WHERE SalesTerritoryKey IS NOT NULL)) AS unknown_territory,
           (CustomerKey IS NULL OR CustomerKey NOT IN (SELECT CustomerKey FROM customers WHERE CustomerKey IS NOT NULL)) AS unknown_customer
    FROM parsed
),
counts AS (
    SELECT table_name,
           COUNT(*) FILTER (WHERE null_order_number) AS null_order_number,
           COUNT(*) FILTER (WHERE null_order_date) AS null_order_date,
           COUNT(*) FILTER (WHERE bad_quantity) AS bad_quantity,
           COUNT(*) FILTER (WHERE unknown_product) AS unknown_product,
           COUNT(*) FILTER (WHERE unknown_territory) AS unknown_territory,
           COUNT(*) FILTER (WHERE unknown_customer) AS unknown_customer,
           COUNT(*) FILTER (WHERE NOT (null_order_number OR null_order_date OR bad_quantity OR unknown_product
                                       OR unknown_territory OR unknown_customer)) AS passed
    FROM flags GROUP BY 1
)
SELECT table_name, rule, CAST(failing_rows AS BIGINT) AS failing_rows
FROM counts UNPIVOT (failing_rows FOR rule IN (null_order_number, null_order_date, bad_quantity, unknown_product,
                                               unknown_territory, unknown_customer, passed))
"""

CUSTOMER_COHORT_RETENTION_SQL = _WITH + """
, active AS (
    SELECT DISTINCT CustomerKey, year(OrderDate) * 12 + month(OrderDate) - 1 AS m
    FROM silver_sales WHERE CustomerKey IS NOT NULL AND OrderDate IS NOT NULL
),
firsts AS (SELECT CustomerKey, MIN(m) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS n FROM firsts GROUP BY 1)
SELECT CAST(floor(f.cohort / 12) AS INTEGER) AS CohortYear, CAST(f.cohort % 12 + 1 AS INTEGER) AS CohortMonth,
       CAST(a.m - f.cohort AS INTEGER) AS month_offset, CAST(s.n AS BIGINT) AS cohort_customers,
       CAST(COUNT(*) AS BIGINT) AS active_customers, CAST(COUNT(*) AS DOUBLE) / s.n AS retention
FROM active a JOIN firsts f ON a.CustomerKey = f.CustomerKey JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, a.m - f.cohort, s.n
"""

STOCK_TO_SALE_DAYS_SQL = _WITH + """
SELECT ProductCategory, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(date_diff('day', StockDate, OrderDate)) AS DOUBLE) / COUNT(*) AS avg_days,
       CAST(MIN(date_diff('day', StockDate, OrderDate)) AS INTEGER) AS min_days,
       CAST(MAX(date_diff('day', StockDate, OrderDate)) AS INTEGER) AS max_days,
       CAST(COUNT(*) FILTER (WHERE date_diff('day', StockDate, OrderDate) <= 30) AS DOUBLE) / COUNT(*) AS within_30_days_share
FROM lines WHERE OrderDate IS NOT NULL AND StockDate IS NOT NULL
GROUP BY 1
"""

FISCAL_PERIOD_PERFORMANCE_SQL = _WITH + """,
periods AS (
    SELECT FiscalYear, FiscalPeriod, COUNT(*) FILTER (HolidayName IS NULL) AS trading_days
    FROM fiscal_calendar GROUP BY ALL
),
sold AS (
    SELECT FiscalYear, FiscalPeriod, CAST(SUM(rev) AS DOUBLE) AS revenue, COUNT(OrderNumber) AS order_lines
    FROM lines JOIN fiscal_calendar ON OrderDate = CalendarDate GROUP BY ALL
)
SELECT p.FiscalYear, p.FiscalPeriod, s.revenue, COALESCE(s.order_lines, 0) AS order_lines, p.trading_days,
       s.revenue / NULLIF(p.trading_days, 0) AS revenue_per_trading_day, b.revenue AS prior_revenue
FROM periods p
LEFT JOIN sold s ON s.FiscalYear = p.FiscalYear AND s.FiscalPeriod = p.FiscalPeriod
LEFT JOIN sold b ON b.FiscalYear = p.FiscalYear - 1 AND b.FiscalPeriod = p.FiscalPeriod
"""
