"""Conforming raw tables into the silver star schema.

Silver Product attaches subcategory and category names to the catalog and keeps
each distinct conformed row once. Silver Sales is the bag union of the yearly
order-line files, deduplicated on the raw values, with quantities converted to
integers only after deduplication (so rows equal only after conversion stay).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import parse_quantity, quantity_text

# Silver Product columns: (output name, input column).
PRODUCT_CONFORMED = (
    ("ProductKey", "p.ProductKey"),
    ("ProductSKU", "p.ProductSKU"),
    ("ProductName", "p.ProductName"),
    ("ModelName", "p.ModelName"),
    ("Color", "p.ProductColor"),
    ("Size", "p.ProductSize"),
    ("Style", "p.ProductStyle"),
    ("ProductCost", "p.ProductCost"),
    ("ProductPrice", "p.ProductPrice"),
    ("ProductSubCategory", "s.SubcategoryName"),
    ("ProductCategory", "c.CategoryName"),
)

# Silver Sales columns and their types.
SALES_SCHEMA = (
    ("OrderDate", "date"),
    ("StockDate", "date"),
    ("OrderNumber", "string"),
    ("ProductKey", "bigint"),
    ("CustomerKey", "bigint"),
    ("TerritoryKey", "int"),
    ("OrderLineItem", "int"),
    ("OrderQuantity", "int"),
)
SALES_COLUMNS = tuple(name for name, _ in SALES_SCHEMA)

# Silver Product columns that are not text.
PRODUCT_TYPES = {"ProductKey": "bigint", "ProductCost": "double", "ProductPrice": "double"}


def conform_columns(df: DataFrame, mapping) -> DataFrame:
    """Select and rename columns; ``mapping`` is a sequence of (output, input)."""
    return df.select(*[F.col(src).alias(out) for out, src in mapping])


def join_product_subcategory(product: DataFrame, subcategories: DataFrame) -> DataFrame:
    """Left join; null or unknown subcategory keys keep the product with null names."""
    p, s = product.alias("p"), subcategories.alias("s")
    return p.join(s, F.col("p.ProductSubcategoryKey").try_cast("int") == F.col("s.ProductSubcategoryKey"), "left")


def join_product_category(with_subcategory: DataFrame, categories: DataFrame) -> DataFrame:
    """Second left join on the subcategory's category key."""
    c = categories.alias("c")
    return with_subcategory.join(c, F.col("s.ProductCategoryKey") == F.col("c.ProductCategoryKey"), "left")


def silver_product(product: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """Conformed catalog: one row per distinct conformed row (no key is unique).

    The subcategory and category lists are small fixed tables, so Spark's
    size-checked broadcast keeps the catalog unshuffled until the dedup. Keys
    and prices that a file delivers as text are converted; bad text becomes null.
    """
    joined = join_product_category(join_product_subcategory(product, subcategories), categories)
    conformed = conform_columns(joined, PRODUCT_CONFORMED)
    return conformed.withColumns({c: F.col(c).try_cast(t) for c, t in PRODUCT_TYPES.items()}).dropDuplicates()


def union_shards(shards, text_columns=("OrderQuantity",)) -> DataFrame:
    """Bag union matching columns by name, in the first shard's column order.

    ``text_columns`` are turned into text first, and so is every column that
    only some shards hold as text, so values are compared as they were
    delivered. A shard lacking a column of the first shard raises ValueError
    before anything runs.
    """
    shards = list(shards)
    if not shards:
        raise ValueError("no shards to union")
    first = shards[0].columns
    missing = [(i, sorted(set(first) - set(s.columns))) for i, s in enumerate(shards)]
    missing = [(i, cols) for i, cols in missing if cols]
    if missing:
        raise ValueError(f"shards lack columns: {missing}")
    types = {c: {s.schema[c].dataType.simpleString() for s in shards} for c in first}
    text_columns = {*text_columns, *(c for c, found in types.items() if "string" in found and len(found) > 1)}

    def aligned(df: DataFrame) -> DataFrame:
        return df.withColumns({c: quantity_text(c) for c in text_columns if c in df.columns})

    return reduce(lambda a, b: a.unionByName(b), [aligned(s) for s in shards]).select(*first)


def evolve_union(shards, text_columns=("OrderQuantity",)) -> DataFrame:
    """Bag union that accepts missing and new columns.

    Columns appear in first-seen order; a column absent from a shard is null
    in its rows.
    """
    shards = list(shards)
    order: list[str] = []
    for s in shards:
        order.extend(c for c in s.columns if c not in order)

    def aligned(df: DataFrame) -> DataFrame:
        return df.withColumns({c: quantity_text(c) for c in text_columns if c in df.columns})

    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [aligned(s) for s in shards])
    return out.select(*order)


def convert_sales(raw_sales: DataFrame) -> DataFrame:
    """Give deduplicated raw sales rows their silver types; text that is no such value becomes null."""
    types = dict(SALES_SCHEMA)
    cols = []
    for name in raw_sales.columns:
        if name == "OrderQuantity":
            cols.append(parse_quantity(name).alias(name))
        elif name in types:
            cols.append(F.col(name).try_cast(types[name]).alias(name))
        else:
            cols.append(F.col(name))
    return raw_sales.select(*cols)


def silver_sales(shards) -> DataFrame:
    """Deduplicated Sales fact over any number of yearly shards.

    Rows are compared on their raw values (quantity as text); only then is the
    quantity converted, so two raw spellings of one number both remain.
    """
    return convert_sales(union_shards(shards).dropDuplicates())


def insert_absent_rows(existing_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Rows of ``new_raw`` (deduplicated) that are not already in ``existing_raw``.

    Equality is over all columns with nulls equal, which is what a left anti
    join on null-safe equality of every column gives.
    """
    cols = existing_raw.columns
    new_rows = new_raw.select(*cols).dropDuplicates()
    cond = [new_rows[c].eqNullSafe(existing_raw[c]) for c in cols]
    return new_rows.join(existing_raw, cond, "left_anti")