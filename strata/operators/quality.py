"""Audit, quality and profiling figures for layer tables.

Every metric is one aggregation pass per table; nothing collects rows. Distinct
whole rows are told apart by 96 bits of hashes, so a count shuffles two numbers
for each row instead of the row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import parse_quantity, quantity_text
from strata.operators.joins import dimension_join

AUDIT_SCHEMA = (
    "layer string, table_name string, row_count bigint, column_count int, "
    "schema_definition string, status string, executed_at timestamp"
)
QUALITY_SCHEMA = (
    "layer string, table_name string, row_count bigint, duplicate_count bigint, "
    "distinct_count bigint, null_count bigint, quality_status string"
)


def _null_cells(df: DataFrame):
    if not df.columns:
        return F.lit(0).cast("bigint")
    return reduce(lambda a, b: a + b, [F.col(f"`{c}`").isNull().cast("bigint") for c in df.columns])


def row_hashes(df: DataFrame):
    """A 64-bit and a 32-bit hash of a whole row, over its columns in either order.

    Hashing skips nulls, so whether a value is null is hashed along with it.
    """
    cells = [(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")) for c in df.columns]
    hashed = ((F.xxhash64, cells), (F.hash, cells[::-1]))
    return [function(F.lit(i), *(x for cell in order for x in cell)).alias(f"_hash{i}") for i, (function, order) in enumerate(hashed)]


def audit_row(spark: SparkSession, layer: str, name: str, df: DataFrame | None, run_ts, row_count=None) -> DataFrame:
    """One audit row: SUCCESS with counts and schema, or FAILED with nulls when ``df`` is None."""
    if df is None:
        return spark.createDataFrame([(layer, name, None, None, None, "FAILED", run_ts)], AUDIT_SCHEMA)
    if row_count is None:
        row_count = df.count()
    return spark.createDataFrame(
        [(layer, name, int(row_count), len(df.columns), df.schema.simpleString(), "SUCCESS", run_ts)], AUDIT_SCHEMA
    )


def quality_row(layer: str, name: str, df: DataFrame, duplicate_limit: int = 0, null_limit: int = 0) -> DataFrame:
    """Rows, distinct whole rows, duplicates, null cells and PASS/FAIL for one table.

    One grouped pass: rows are grouped by their hashes (nulls equal) with each
    group's size and null cells, then one global aggregate sums them.
    """
    groups = df.groupBy(*row_hashes(df)).agg(F.count(F.lit(1)).alias("_n"), F.first(_null_cells(df)).alias("_nulls"))
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_count"),
        F.coalesce(F.sum(F.col("_n") * F.col("_nulls")), F.lit(0)).cast("bigint").alias("null_count"),
    )
    dup = (F.col("row_count") - F.col("distinct_count")).alias("duplicate_count")
    status = F.when(
        (F.col("row_count") > 0) & (F.col("row_count") - F.col("distinct_count") <= duplicate_limit) & (F.col("null_count") <= null_limit),
        "PASS",
    ).otherwise("FAIL")
    return totals.select(
        F.lit(layer).alias("layer"),
        F.lit(name).alias("table_name"),
        "row_count",
        dup,
        "distinct_count",
        "null_count",
        status.alias("quality_status"),
    )


def long_form(df: DataFrame) -> DataFrame:
    """One row per (column position, value as text) of every row; nulls kept.

    Text is exact, so case, blanks and accents matter; floating values are
    normalised first so that -0.0 and 0.0 count as one value.
    """
    cells = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = c + F.lit(0.0)
        cells.append(F.struct(F.lit(i + 1).alias("pos"), c.cast("string").alias("v")))
    return df.select(F.explode(F.array(*cells)).alias("c")).select("c.pos", "c.v")


def _describe(name: str, df: DataFrame, stats: DataFrame, distinct_col: str) -> DataFrame:
    fields = df.schema.fields
    names = F.array(*[F.lit(f.name) for f in fields])
    types = F.array(*[F.lit(f.dataType.simpleString()) for f in fields])
    # columns of an empty table have no figures yet still get their row
    every = df.sparkSession.range(1, len(fields) + 1).select(F.col("id").cast("int").alias("pos"))
    stats = every.join(stats, "pos", "left").fillna(0)
    return stats.select(
        F.lit(name).alias("table_name"),
        F.element_at(names, F.col("pos")).alias("column_name"),
        F.col("pos").cast("int").alias("column_position"),
        F.element_at(types, F.col("pos")).alias("data_type"),
        F.col("row_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.col(distinct_col).cast("bigint"),
    )


def _exact_profile(name: str, df: DataFrame) -> DataFrame:
    """Null and exact distinct counts of every column from one grouped pass.

    Cells are grouped by (column, value) first, so a value repeated on many rows
    collapses inside each task before the shuffle; the second grouping has one
    row per distinct value.
    """
    per_value = long_form(df).groupBy("pos", "v").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("pos").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("v").alias("distinct_count"),
    )
    return _describe(name, df, stats, "distinct_count")


def _approx_profile(name: str, df: DataFrame, rsd: float) -> DataFrame:
    """Null counts and HyperLogLog++ distinct estimates: one pass, one sketch per column."""
    stats = long_form(df).groupBy("pos").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.approx_count_distinct("v", rsd).alias("approx_distinct"),
    )
    return _describe(name, df, stats, "approx_distinct")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, row count, null count and exact distinct non-null count per column."""
    return reduce(DataFrame.unionByName, [_exact_profile(name, df) for name, df in tables.items()])


def approx_column_profile(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """As ``column_profile`` with estimated distinct counts (mergeable sketches)."""
    return reduce(DataFrame.unionByName, [_approx_profile(name, df, rsd) for name, df in tables.items()])


def duplicate_product_keys(silver_product: DataFrame, silver_sales: DataFrame) -> DataFrame:
    """Product keys with two or more conformed rows, and how many sales lines they multiply."""
    keys = silver_product.groupBy("ProductKey").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_distinct("ProductPrice").alias("price_count"),
        F.count_distinct("ProductSubCategory").alias("subcategory_count"),
    ).where(F.col("silver_rows") >= 2)
    lines = silver_sales.groupBy("ProductKey").agg(F.count(F.lit(1)).alias("sales_lines"))
    return keys.join(lines, "ProductKey", "left").select(
        "ProductKey",
        "silver_rows",
        "price_count",
        "subcategory_count",
        F.coalesce(F.col("sales_lines"), F.lit(0)).cast("bigint").alias("sales_lines"),
    )


def key_coverage(fact: DataFrame, fact_name: str, key: str, dimension_keys: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows, null keys, unmatched rows and unmatched distinct keys of one fact key.

    The fact is first reduced to its distinct keys with their row counts, so the
    dimension check joins key counts rather than fact rows. ``weight`` names a
    column of ``fact`` holding row counts when the fact is already reduced.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counts = fact.groupBy(F.col(key).alias("_k")).agg(n.alias("_n"))
    dim = dimension_keys.select(F.col(dimension_keys.columns[0]).alias("_d")).distinct()
    j = counts.join(dim, counts["_k"] == dim["_d"], "left")
    unmatched = F.col("_k").isNotNull() & F.col("_d").isNull()
    return j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(unmatched, F.col("_n"))), F.lit(0)).cast("bigint").alias("unmatched_rows"),
        F.count_if(unmatched).cast("bigint").alias("unmatched_keys"),
    ).select(F.lit(fact_name).alias("fact"), F.lit(key).alias("key_column"), "*")


def orphan_fact_keys(sales: DataFrame, returns: DataFrame, product: DataFrame, territory: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows the marts' inner joins drop, per fact and key.

    Each fact is reduced once to row counts per combination of its checked
    keys; every key check starts from that same reduced plan, so Spark shares
    its shuffle instead of recomputing the fact (silver Sales' dedup) per key.
    """
    s = sales.groupBy("ProductKey", "TerritoryKey", "CustomerKey").agg(F.count(F.lit(1)).alias("_rows"))
    r = returns.groupBy("ProductKey", "TerritoryKey").agg(F.count(F.lit(1)).alias("_rows"))
    checks = [
        key_coverage(s, "Sales", "ProductKey", product.select("ProductKey"), "_rows"),
        key_coverage(s, "Sales", "TerritoryKey", territory.select("SalesTerritoryKey"), "_rows"),
        key_coverage(s, "Sales", "CustomerKey", customers.select("CustomerKey"), "_rows"),
        key_coverage(r, "Returns", "ProductKey", product.select("ProductKey"), "_rows"),
        key_coverage(r, "Returns", "TerritoryKey", territory.select("SalesTerritoryKey"), "_rows"),
    ]
    return reduce(DataFrame.unionByName, checks)


def shard_overlap_report(shards: dict[str, DataFrame], years: dict[str, int]) -> DataFrame:
    """Late rows per yearly file: null dates, dates outside the year, rows also in another file.

    One grouped pass over all shards: rows are grouped by their eight values
    (quantity as text, nulls equal) with a count per file, so a row's presence
    in other files is read off its group without joining shards pairwise, and
    every figure of every file comes from the same aggregate.
    """
    names = list(shards)
    first = shards[names[0]].columns
    tagged = [
        df.withColumn("OrderQuantity", quantity_text("OrderQuantity")).select(*first).withColumn("_file", F.lit(i))
        for i, df in enumerate(shards.values())
    ]
    allrows = reduce(DataFrame.unionByName, tagged)
    per_row = allrows.groupBy(*first).agg(*[F.count_if(F.col("_file") == i).alias(f"_n{i}") for i in range(len(names))])
    figures = []
    for i, name in enumerate(names):
        n = F.col(f"_n{i}")
        others = [F.col(f"_n{j}") > 0 for j in range(len(names)) if j != i]
        elsewhere = reduce(lambda a, b: a | b, others) if others else F.lit(False)
        figures.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("OrderDate").isNull(), n)), F.lit(0)).cast("bigint").alias("null_date_rows"),
                F.coalesce(F.sum(F.when(F.year("OrderDate") != F.lit(years[name]), n)), F.lit(0))
                .cast("bigint")
                .alias("out_of_year_rows"),
                F.coalesce(F.sum(F.when(elsewhere, n)), F.lit(0)).cast("bigint").alias("also_elsewhere_rows"),
            ).alias(f"_f{i}")
        )
    g = per_row.agg(*figures)
    return g.select(F.explode(F.array(*[F.col(f"_f{i}") for i in range(len(names))])).alias("f")).select("f.*")


def quantity_text_parse(sales_shard: DataFrame) -> DataFrame:
    """Each distinct raw quantity text with its parsed integer and row count."""
    raw = quantity_text("OrderQuantity")
    return sales_shard.groupBy(raw.alias("raw_text")).agg(F.count(F.lit(1)).alias("row_count")).select(
        "raw_text", parse_quantity("raw_text").alias("parsed"), "row_count"
    )


# Integrity rules of a raw sales row, in report order.
SALES_RULES = (
    "null_order_number",
    "null_order_date",
    "bad_quantity",
    "unknown_product",
    "unknown_territory",
    "unknown_customer",
)


def _flag_known(df: DataFrame, key: str, dim_keys: DataFrame, flag: str) -> DataFrame:
    k = dim_keys.select(F.col(dim_keys.columns[0]).alias(f"_{flag}_key")).distinct().withColumn(flag, F.lit(True))
    return dimension_join(df, k, key, "left", dim_key=f"_{flag}_key").drop(f"_{flag}_key")


def sales_rule_failures(rows: DataFrame, product: DataFrame, territory: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw sales rows with ``reasons``: the rules each row fails (empty when it passes)."""
    flagged = _flag_known(rows, "ProductKey", product.select("ProductKey"), "_known_product")
    flagged = _flag_known(flagged, "TerritoryKey", territory.select("SalesTerritoryKey"), "_known_territory")
    flagged = _flag_known(flagged, "CustomerKey", customers.select("CustomerKey"), "_known_customer")
    qty = parse_quantity("OrderQuantity")
    checks = {
        "null_order_number": F.col("OrderNumber").isNull(),
        "null_order_date": F.col("OrderDate").isNull(),
        "bad_quantity": qty.isNull() | (qty <= 0),
        "unknown_product": F.col("_known_product").isNull(),
        "unknown_territory": F.col("_known_territory").isNull(),
        "unknown_customer": F.col("_known_customer").isNull(),
    }
    reasons = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in SALES_RULES]), lambda x: x.isNotNull())
    return flagged.withColumn("reasons", reasons).drop("_known_product", "_known_territory", "_known_customer")


def rule_counts(checked: DataFrame, tables=()) -> DataFrame:
    """Failing rows per (table_name, rule), zeros included, plus 'passed' per table.

    ``tables`` names tables that get their rows even if they hold no data.
    """
    aggs = [F.count_if(F.array_contains("reasons", r)).alias(r) for r in SALES_RULES]
    aggs.append(F.count_if(F.size("reasons") == 0).alias("passed"))
    g = checked.groupBy("table_name").agg(*aggs)
    if tables:
        every = checked.sparkSession.createDataFrame([(t,) for t in tables], "table_name string")
        g = every.join(g, "table_name", "left").fillna(0)
    return g.unpivot("table_name", [*SALES_RULES, "passed"], "rule", "failing_rows").select(
        "table_name", "rule", F.col("failing_rows").cast("bigint")
    )
