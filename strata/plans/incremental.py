"""Daily deliveries merged into silver and gold, without going through the sales history again.

Orders only ever gain rows, so silver Sales is kept as a table of merges, and
next to it stand its figures: sums per product, territory and month. A delivery
adds the figures of its new rows. The marts are built from the figures and the
current product table, so a new price or category also reaches all earlier
sales, at a cost that depends on the number of products and months.

Everything else is released by version, together with the figures. These say up
to which merge they count, and readers of Sales get the rows up to there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.enrich import product_lookup
from strata.operators.marts import (
    fine_sales_rollup,
    monthly_finance_from,
    product_performance_from,
    returns_performance_from,
    returns_rollup,
    territory_performance_from,
)
from strata.plans.layers import SILVER_BUILDS, SILVER_INPUTS, Warehouse, last_merge, merge_sales_shard, start_sales_state
from strata.sinks.releases import new_version, release_tables

# Raw tables that each delivery replaces as a whole.
REPLACED = tuple(source for target, sources in SILVER_INPUTS.items() if target != "Sales" for source in sources)


def _state_path(wh: Warehouse) -> str:
    return f"{wh.root}/merged/sales_state"


def _sales_path(wh: Warehouse) -> str:
    return f"{wh.root}/merged/Sales"


def _counted_merge(spark: SparkSession, wh: Warehouse) -> int:
    """The last merge that the released figures count; -1 before any."""
    if ("figures", "sales") not in wh.released(spark):
        return -1
    last = wh.read(spark, "figures", "sales").agg(F.max("last_merge")).first()[0]
    return -1 if last is None else last


def _rows_of_merges(spark: SparkSession, wh: Warehouse, after: int, last: int) -> DataFrame:
    return spark.read.parquet(_sales_path(wh)).where((F.col("merge") > after) & (F.col("merge") <= last)).drop("merge")


def read_sales(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Silver Sales as of the latest release."""
    return _rows_of_merges(spark, wh, -1, _counted_merge(spark, wh))


def sales_figures(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The released figures and those of the merges since, which are the only sales rows read."""
    last, counted = last_merge(spark, _state_path(wh)), _counted_merge(spark, wh)
    figures = fine_sales_rollup(_rows_of_merges(spark, wh, counted, last))
    if counted >= 0:
        both = wh.read(spark, "figures", "sales").drop("last_merge").unionByName(figures)
        sums = ("qty", "orders", "lines")
        figures = both.groupBy(*(c for c in both.columns if c not in sums)).agg(*(F.sum(c).alias(c) for c in sums))
    return figures.withColumn("last_merge", F.lit(last))


def start_merged_layers(spark: SparkSession, wh: Warehouse, bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Build silver and gold from all raw tables, so that ``merge_delivery`` can keep them current. Returns the marts."""
    if ("figures", "sales") in wh.released(spark):
        raise ValueError(f"{wh.root} already holds merged layers")
    start_sales_state(spark, [bronze[t] for t in SILVER_INPUTS["Sales"]], _state_path(wh), _sales_path(wh))
    return _release(spark, wh, {name: bronze[name] for name in REPLACED})


def merge_delivery(spark: SparkSession, wh: Warehouse, replaced: dict[str, DataFrame], orders: DataFrame | None = None) -> dict[str, DataFrame]:
    """Bring silver and gold up to date with a delivery, and return the marts.

    ``replaced`` holds the raw tables that were delivered whole, by name, and
    ``orders`` raw sales rows, of which only those not seen before are added.
    All layers then equal those built anew from everything delivered so far.
    Applying a delivery again changes nothing, and one that stopped midway is
    completed by applying it again; until then readers keep the earlier tables.
    After a return to an earlier release, the next delivery counts all merged
    orders again.
    """
    unknown = sorted(set(replaced) - set(REPLACED))
    if unknown:
        raise ValueError(f"not tables that are delivered whole: {unknown}")
    if orders is not None:
        merge_sales_shard(spark, _state_path(wh), _sales_path(wh), orders, f"{wh.root}/_staging/{new_version()}")
    return _release(spark, wh, replaced)


def _release(spark: SparkSession, wh: Warehouse, delivered: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the delivered tables and all that depends on them or on new orders, and release it together."""
    opened, version = wh.opened(spark), new_version()
    written: dict[tuple[str, str], DataFrame] = {}

    def write(layer: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        done = wh.write(layer, tables, version)
        written.update({(layer, name): df for name, df in done.items()})
        return done

    def current(layer: str, name: str) -> DataFrame:
        return written[layer, name] if (layer, name) in written else opened.read(spark, layer, name)

    write("bronze", delivered)
    changed = {t: sources for t, sources in SILVER_INPUTS.items() if t != "Sales" and not set(sources).isdisjoint(delivered)}
    write("silver", {t: SILVER_BUILDS.get(t, lambda copied: copied)(*(current("bronze", s) for s in sources)) for t, sources in changed.items()})
    returned = {"returns": returns_rollup(current("silver", "Returns"))} if "Returns" in changed else {}
    write("figures", {"sales": sales_figures(spark, opened), **returned})

    lookup, sales = product_lookup(current("silver", "Product")), current("figures", "sales")
    marts = write("gold", {
        "product_performance": product_performance_from(sales, lookup),
        "territory_performance": territory_performance_from(sales, lookup, current("silver", "Territory")),
        "monthly_finance_performance": monthly_finance_from(sales, lookup),
        "returns_performance": returns_performance_from(current("figures", "returns"), lookup),
    })
    release_tables(spark, wh.root, {table: version for table in written}, version)
    name_merged_layers(spark, wh)
    return marts


def name_merged_layers(spark: SparkSession, wh: Warehouse) -> None:
    """Let SQL query the released tables as ``silver_<table>`` and ``gold_<table>``, Sales included."""
    opened = wh.opened(spark)
    opened.name_released(spark)
    last = _counted_merge(spark, opened)
    columns = ", ".join(f"`{c}`" for c in _rows_of_merges(spark, opened, -1, last).columns)
    spark.sql(f"CREATE OR REPLACE VIEW `silver_Sales` AS SELECT {columns} FROM parquet.`{_sales_path(wh)}` WHERE merge <= {last}")
