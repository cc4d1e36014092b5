"""The retail layers: table definitions, declared inputs and the jobs that run them.

* bronze: one raw table per landing CSV file (or per stored raw table);
* silver: Product, Sales and four dimensions copied unchanged;
* gold: the four marts.

Each layer is published in a primary format and mirrored in others, under
``<root>/<layer>/<format>/<version>/<table>``. Readers get the versions of the
latest release (see ``sinks.releases``). The daily run adds audit, quality and
lineage rows stamped with one run time. Those operations tables are partitioned
by run and layer and written with dynamic partition overwrite, so a restarted
run replaces the rows of its stopped attempt instead of adding to them.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import order_month
from strata.operators.conform import silver_product, silver_sales
from strata.operators.enrich import product_lookup
from strata.operators.lineage import lineage_edges, read_edges
from strata.operators.marts import (
    fine_sales_rollup,
    monthly_finance_from,
    product_performance_from,
    returns_performance,
    territory_performance_from,
)
from strata.operators.quality import quality_row
from strata.sinks.releases import new_version, release_tables, released_tables, restore_release
from strata.sinks.writers import append_batch, overwrite_path, publish_layer, read_batch, read_batch_history, table_path
from strata.sources.csv import csv_dir_ingest
from strata.sources.tables import RAW_TABLES, SALES_YEARS, sales_table

# Silver tables and the bronze tables they are built from. A table's build
# function gets exactly these, in this order, so lineage follows the declaration.
SILVER_INPUTS = {
    "Product": ("product", "product_subcategories", "product_categories"),
    "Sales": tuple(sales_table(y) for y in SALES_YEARS),
    "Customer": ("customers",),
    "Territory": ("territory",),
    "Returns": ("product_returns",),
    "Calendar": ("calendar",),
}

# Silver tables copied from one bronze table without cleaning.
PROMOTED = {"Customer": "customers", "Territory": "territory", "Returns": "product_returns", "Calendar": "calendar"}

# Gold marts and the silver tables they are built from (Customer and Calendar feed none).
GOLD_INPUTS = {
    "product_performance": ("Sales", "Product"),
    "territory_performance": ("Sales", "Product", "Territory"),
    "monthly_finance_performance": ("Sales", "Product"),
    "returns_performance": ("Returns", "Product"),
}

# Build functions; a silver table without one is a copy of its bronze table.
SILVER_BUILDS = {"Product": silver_product, "Sales": lambda *shards: silver_sales(shards)}
GOLD_BUILDS = {
    "product_performance": product_performance_from,
    "territory_performance": territory_performance_from,
    "monthly_finance_performance": monthly_finance_from,
    "returns_performance": returns_performance,
}


def silver_inputs(years=SALES_YEARS) -> dict[str, tuple[str, ...]]:
    inputs = dict(SILVER_INPUTS)
    inputs["Sales"] = tuple(sales_table(y) for y in years)
    return inputs


def declared_edges(years=SALES_YEARS):
    """Source -> target edges of the layered flow."""
    edges = []
    for target, sources in silver_inputs(years).items():
        edges.extend(("bronze", s, "silver", target) for s in sources)
    for target, sources in GOLD_INPUTS.items():
        edges.extend(("silver", s, "gold", target) for s in sources)
    return edges


# ---- building the layers ----------------------------------------------------


def build_silver(bronze: dict[str, DataFrame], years=SALES_YEARS) -> dict[str, DataFrame]:
    """Silver tables from bronze. A missing input raises KeyError naming the table."""
    need = [t for ts in silver_inputs(years).values() for t in ts]
    missing = [t for t in need if t not in bronze]
    if missing:
        raise KeyError(f"bronze tables missing: {missing}")
    return {
        target: SILVER_BUILDS.get(target, lambda copied: copied)(*(bronze[t] for t in sources))
        for target, sources in silver_inputs(years).items()
    }


def build_gold(silver: dict[str, DataFrame], fine_rollup: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four marts. They read Product as its lookup and Sales as ``fine_rollup``, which they share."""
    sales = fine_sales_rollup(silver["Sales"]) if fine_rollup is None else fine_rollup
    inputs = {**silver, "Product": product_lookup(silver["Product"]), "Sales": sales}
    return {mart: GOLD_BUILDS[mart](*(inputs[t] for t in sources)) for mart, sources in GOLD_INPUTS.items()}


def build_gold_staged(spark: SparkSession, silver: dict[str, DataFrame], staging: str) -> dict[str, DataFrame]:
    """The four marts from stored silver tables. The pass over Sales that three of them share is written once under ``staging``."""
    fine_path = f"{staging}/sales_rollup"
    overwrite_path(fine_sales_rollup(silver["Sales"]), fine_path, "parquet")
    return build_gold(silver, spark.read.parquet(fine_path))


class Warehouse:
    """Where the layers live and in which formats.

    Tables are read as of the latest release; ``opened`` gives a view that stays
    on one release while others are made.
    """

    def __init__(self, root: str, primary: str = "parquet", mirrors=("orc",), released: dict | None = None):
        self.root = root.rstrip("/")
        self.primary = primary
        self.mirrors = tuple(mirrors)
        self._released = released

    def released(self, spark: SparkSession) -> dict[tuple[str, str], tuple[str, str]]:
        """(release id, version) of every table that readers get."""
        return released_tables(spark, self.root) if self._released is None else self._released

    def opened(self, spark: SparkSession) -> Warehouse:
        """This warehouse as it is now, for reading several tables that belong together."""
        return Warehouse(self.root, self.primary, self.mirrors, self.released(spark))

    def path(self, spark: SparkSession, layer: str, name: str, fmt: str | None = None) -> str:
        _, version = self.released(spark).get((layer, name), (None, None))
        return table_path(self.root, layer, fmt or self.primary, name, version)

    def read(self, spark: SparkSession, layer: str, name: str, fmt: str | None = None) -> DataFrame:
        return spark.read.format(fmt or self.primary).load(self.path(spark, layer, name, fmt))

    def read_layer(self, spark: SparkSession, layer: str, names) -> dict[str, DataFrame]:
        opened = self.opened(spark)
        return {n: opened.read(spark, layer, n) for n in names}

    def write(self, layer: str, tables: dict[str, DataFrame], version: str, on_written=None) -> dict[str, DataFrame]:
        """Write tables in all formats as a version that readers do not see yet."""
        return publish_layer(tables, self.root, layer, self.primary, self.mirrors, version=version, on_written=on_written)

    def publish(self, layer: str, tables: dict[str, DataFrame], on_written=None) -> dict[str, DataFrame]:
        """Write tables in all formats, then release them together. If a write fails, readers keep every earlier table."""
        version = new_version()
        written = self.write(layer, tables, version, on_written)
        if written:
            release_tables(next(iter(written.values())).sparkSession, self.root, {(layer, n): version for n in written}, version)
        return written

    def restore(self, spark: SparkSession, release_id: str) -> None:
        """Return all tables to an earlier release; the SQL names of silver and gold tables follow."""
        restore_release(spark, self.root, release_id)
        self.name_released(spark)

    def name_tables(self, spark: SparkSession, layer: str, names) -> None:
        """Let SQL query stored tables as ``<layer>_<table>``, such as ``gold_product_performance``.

        The entries are views of the primary copies. Naming a table again moves
        its entry to the released version in one step.
        """
        opened = self.opened(spark)
        for name in names:
            spark.sql(f"CREATE OR REPLACE VIEW `{layer}_{name}` AS SELECT * FROM {self.primary}.`{opened.path(spark, layer, name)}`")

    def name_released(self, spark: SparkSession) -> None:
        """Name all silver and gold tables of the latest release for SQL."""
        opened = self.opened(spark)
        for layer in ("silver", "gold"):
            opened.name_tables(spark, layer, [name for of, name in opened.released(spark) if of == layer])

    def operations_path(self, name: str) -> str:
        return f"{self.root}/operations/{name}"

    def marker_path(self, run_key: str, layer: str) -> str:
        return f"{self.root}/_runs/run={run_key}/layer={layer}"


def layer_summary(spark: SparkSession, tables: dict[str, DataFrame], layer: str | None = None) -> DataFrame:
    """table_name, row_count and column_count of written tables (plus layer if given)."""
    from strata.sinks.writers import in_parallel

    rows = in_parallel(lambda item: (layer, item[0], int(item[1].count()), len(item[1].columns)), tables.items())
    out = spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, column_count int")
    return out if layer is not None else out.drop("layer")


def run_bronze_csv(spark: SparkSession, landing: str, wh: Warehouse, prefix: str = "", **csv_options) -> dict[str, DataFrame]:
    """Every landing CSV into bronze: inferred types, replaced in all formats.

    Table names are derived and checked for collisions before anything is written.
    """
    tables = csv_dir_ingest(spark, landing, prefix, **csv_options)
    return wh.publish("bronze", tables)


def run_silver(spark: SparkSession, wh: Warehouse, years=SALES_YEARS, bronze: dict | None = None) -> dict[str, DataFrame]:
    """Silver from the published bronze tables; fails loudly on a missing input."""
    if bronze is None:
        bronze = {}
        for names in silver_inputs(years).values():
            for name in names:
                bronze[name] = wh.read(spark, "bronze", name)
    return wh.publish("silver", build_silver(bronze, years))


def run_gold(spark: SparkSession, wh: Warehouse, staging: str, silver: dict | None = None, on_mart_staged=None, version: str | None = None) -> dict[str, DataFrame]:
    """The four marts, released together once all are written in every format.

    A failure before that leaves the previous marts readable. The three sales
    marts share one pre-aggregated pass over Sales, written once under
    ``staging``. With a ``version`` the marts are written but not released.
    """
    if silver is None:
        silver = wh.read_layer(spark, "silver", ("Sales", "Product", "Territory", "Returns"))
    marts = build_gold_staged(spark, silver, staging)
    return wh.publish("gold", marts, on_mart_staged) if version is None else wh.write("gold", marts, version, on_mart_staged)


# ---- operations tables ------------------------------------------------------


def _run_key(run_ts) -> str:
    """A run's name: its time in UTC to the microsecond, so that no two runs share one."""
    if isinstance(run_ts, dt.datetime):
        utc = run_ts.astimezone(dt.timezone.utc) if run_ts.tzinfo else run_ts
        return utc.strftime("%Y%m%dT%H%M%S%f")
    return str(run_ts).replace(" ", "T").replace(":", "")


def write_operations(spark: SparkSession, wh: Warehouse, name: str, rows: DataFrame, run_ts, layer: str) -> None:
    """Write one layer's operations rows of a run, replacing an earlier attempt's.

    The rows are one per table, so they are written as a single file.
    """
    tagged = rows.coalesce(1).withColumn("run_key", F.lit(_run_key(run_ts))).withColumn("run_layer", F.lit(layer))
    (
        tagged.write.format("parquet")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_key", "run_layer")
        .save(wh.operations_path(name))
    )


def read_operations(spark: SparkSession, wh: Warehouse, name: str, run_ts=None) -> DataFrame:
    df = spark.read.parquet(wh.operations_path(name))
    if run_ts is not None:
        df = df.where(F.col("run_key") == _run_key(run_ts))
    return df.drop("run_key", "run_layer")


def record_layer(spark: SparkSession, wh: Warehouse, layer: str, tables: dict[str, DataFrame], run_ts, duplicate_limit=0, null_limit=0) -> dict[str, int]:
    """Audit and quality rows for every table of a finished layer.

    One grouped pass per table gives all quality figures, and the audit row
    takes its row count from the same pass; the passes of different tables run
    side by side. Only one row per table reaches the driver. Returns the row
    count of each table.
    """
    from strata.operators.quality import AUDIT_SCHEMA, QUALITY_SCHEMA
    from strata.sinks.writers import in_parallel

    names = list(tables)
    figures = in_parallel(lambda n: quality_row(layer, n, tables[n], duplicate_limit, null_limit).first(), names)
    quality = spark.createDataFrame([tuple(r) for r in figures], QUALITY_SCHEMA)
    audits = spark.createDataFrame(
        [
            (layer, n, int(r.row_count), len(tables[n].columns), tables[n].schema.simpleString(), "SUCCESS", run_ts)
            for n, r in zip(names, figures)
        ],
        AUDIT_SCHEMA,
    )
    write_operations(spark, wh, "pipeline_execution_log", audits, run_ts, layer)
    write_operations(spark, wh, "data_quality_metrics", quality, run_ts, layer)
    return {n: int(r.row_count) for n, r in zip(names, figures)}


def record_failure(spark: SparkSession, wh: Warehouse, layer: str, names, run_ts, done: dict[str, DataFrame] | None = None) -> None:
    """SUCCESS rows for the tables that were written and FAILED rows for the rest."""
    from strata.operators.quality import AUDIT_SCHEMA

    rows = [(layer, n, int(df.count()), len(df.columns), df.schema.simpleString(), "SUCCESS", run_ts) for n, df in (done or {}).items()]
    rows += [(layer, n, None, None, None, "FAILED", run_ts) for n in names]
    write_operations(spark, wh, "pipeline_execution_log", spark.createDataFrame(rows, AUDIT_SCHEMA), run_ts, layer)


def traced_edges(bronze: dict[str, DataFrame], silver: dict[str, DataFrame], years=SALES_YEARS) -> list[tuple[str, str, str, str]]:
    """Source -> target edges of the layers, from what their build functions read of these stored tables."""
    sources = {("bronze", n): df for n, df in bronze.items()}, {("silver", n): df for n, df in silver.items()}
    return read_edges(sources[0], "silver", build_silver(bronze, years)) + read_edges(sources[1], "gold", build_gold(silver))


def record_lineage(spark: SparkSession, wh: Warehouse, run_ts, edges=None) -> None:
    """Append a run's lineage edges; those that the layers declare if none are given, as for a warehouse with tables missing."""
    write_operations(spark, wh, "table_lineage", lineage_edges(spark, declared_edges() if edges is None else edges, run_ts), run_ts, "all")


def _layer_done(spark: SparkSession, wh: Warehouse, run_key: str, layer: str) -> bool:
    try:
        spark.read.parquet(wh.marker_path(run_key, layer)).limit(1).collect()
        return True
    except Exception:
        return False


def _mark_done(spark: SparkSession, wh: Warehouse, run_key: str, layer: str, names, version: str) -> None:
    """Record a completed layer of a run with its tables and their version."""
    rows = [(run_key, layer, n, version) for n in names]
    spark.createDataFrame(rows, "run string, layer string, table_name string, version string").coalesce(1).write.mode("overwrite").parquet(
        wh.marker_path(run_key, layer)
    )


def _done_tables(spark: SparkSession, wh: Warehouse, run_key: str, layer: str) -> dict[tuple[str, str], str]:
    """The versions of a completed layer's tables."""
    return {(layer, r["table_name"]): r["version"] for r in spark.read.parquet(wh.marker_path(run_key, layer)).collect()}


class LayerFailed(RuntimeError):
    """A layer of the daily run failed; its tables were logged as FAILED."""


def csv_landing(landing: str, prefix: str = "", **csv_options):
    """A bronze source: every CSV file of a landing folder, types inferred."""

    def load(spark: SparkSession) -> dict[str, DataFrame]:
        return csv_dir_ingest(spark, landing, prefix, **csv_options)

    return load


def stored_tables(source_dir: str, names=None):
    """A bronze source: raw tables already stored as ``<name>.parquet`` in a folder."""
    from strata.sources.tables import read_raw

    def load(spark: SparkSession) -> dict[str, DataFrame]:
        return {n: read_raw(spark, source_dir, n) for n in (names or RAW_TABLES)}

    return load


def daily_run(
    spark: SparkSession,
    bronze_source,
    wh: Warehouse,
    run_ts,
    years=SALES_YEARS,
    layers=("bronze", "silver", "gold"),
    resume: bool = True,
    on_mart_staged=None,
    duplicate_limit: int = 0,
    null_limit: int = 0,
    release_id: str | None = None,
) -> DataFrame:
    """Bronze, silver and gold in order, then audit, quality and lineage rows.

    ``bronze_source`` is a function of the session returning the raw tables
    (``csv_landing`` or ``stored_tables``). All tables of a run are released
    together at its end, under ``release_id`` (the run's time if not given), so
    readers keep the earlier warehouse until then, and altogether if the run
    fails. With ``resume`` a layer already completed for this ``run_ts`` is read
    back instead of rebuilt, so a restarted run continues where it stopped and
    its final tables equal an uninterrupted run's. ``layers`` limits which layers
    this call runs. A failing layer gets a FAILED audit row for each of its
    tables (one row named '*' if the bronze source fails before naming them),
    later layers do not run, and LayerFailed is raised. A table passes the quality
    check when it has rows and at most ``duplicate_limit`` repeated rows and
    ``null_limit`` null cells. SQL can query the silver and gold tables as
    ``silver_<table>`` and ``gold_<table>`` afterwards. Returns (layer, table_name, row_count) of the
    tables of this run.
    """
    key, version = _run_key(run_ts), new_version()
    written: dict[str, dict[str, DataFrame]] = {}
    counts: dict[str, dict[str, int]] = {}
    versions: dict[tuple[str, str], str] = {}

    def fail(layer, names, exc):
        record_failure(spark, wh, layer, names, run_ts)
        raise LayerFailed(f"{layer} failed: {exc}") from exc

    def load_bronze():
        try:
            tables = bronze_source(spark)
        except Exception as exc:
            fail("bronze", ["*"], exc)
        return tables, lambda: wh.write("bronze", tables, version)

    def load_silver():
        try:
            tables = build_silver(written["bronze"], years)
        except KeyError as exc:
            fail("silver", [t for t, sources in silver_inputs(years).items() if any(s not in written["bronze"] for s in sources)], exc)
        return tables, lambda: wh.write("silver", tables, version)

    def load_gold():
        return GOLD_INPUTS, lambda: run_gold(spark, wh, f"{wh.root}/_staging/run={key}", written["silver"], on_mart_staged, version)

    for layer, load in (("bronze", load_bronze), ("silver", load_silver), ("gold", load_gold)):
        if resume and _layer_done(spark, wh, key, layer):
            done = _done_tables(spark, wh, key, layer)
            versions |= done
            written[layer] = {n: spark.read.format(wh.primary).load(table_path(wh.root, layer, wh.primary, n, v)) for (_, n), v in done.items()}
            continue
        if layer not in layers:
            return _summary(spark, written, counts)
        names, write = load()
        try:
            written[layer] = write()
        except Exception as exc:
            fail(layer, list(names), exc)
        counts[layer] = record_layer(spark, wh, layer, written[layer], run_ts, duplicate_limit, null_limit)
        _mark_done(spark, wh, key, layer, list(written[layer]), version)
        versions |= {(layer, n): version for n in written[layer]}
    record_lineage(spark, wh, run_ts, traced_edges(written["bronze"], written["silver"], years))
    release_tables(spark, wh.root, versions, release_id or key)
    wh.name_released(spark)
    return _summary(spark, written, counts)


def _summary(spark: SparkSession, written: dict[str, dict[str, DataFrame]], counts: dict[str, dict[str, int]]) -> DataFrame:
    """(layer, table_name, row_count) of the run's tables; counts taken while recording are reused."""
    from strata.sinks.writers import in_parallel

    pairs = [(layer, name, df) for layer, tables in written.items() for name, df in tables.items()]

    def count(item):
        layer, name, df = item
        known = counts.get(layer, {}).get(name)
        return (layer, name, known if known is not None else int(df.count()))

    return spark.createDataFrame(in_parallel(count, pairs), "layer string, table_name string, row_count bigint")


def append_bronze_batch(tables: dict[str, DataFrame], root: str, batch_id: str, fmt: str = "parquet") -> None:
    """Keep raw history: each table's rows added under ``batch_id`` (a retry replaces its batch)."""
    for name, df in tables.items():
        append_batch(df, f"{root.rstrip('/')}/bronze_history/{name}", batch_id, fmt)


def read_bronze_batch(spark: SparkSession, root: str, batch_id: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """The raw tables as one batch delivered them, each with the columns it had then."""
    return {n: read_batch(spark, f"{root.rstrip('/')}/bronze_history/{n}", batch_id) for n in names}


def kept_delivery(bronze_source, root: str, batch_id: str):
    """A bronze source that first adds the delivery to the raw history, then gives the stored batch."""

    def load(spark: SparkSession) -> dict[str, DataFrame]:
        tables = bronze_source(spark)
        append_bronze_batch(tables, root, batch_id)
        return read_bronze_batch(spark, root, batch_id, list(tables))

    return load


def marts_as_of(spark: SparkSession, root: str, batch_id: str, years=SALES_YEARS) -> dict[str, DataFrame]:
    """The four marts rebuilt from the raw history as of one batch."""
    names = [n for sources in silver_inputs(years).values() for n in sources]
    return build_gold(build_silver(read_bronze_batch(spark, root, batch_id, names), years))


def read_bronze_history(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    return read_batch_history(spark, f"{root.rstrip('/')}/bronze_history/{name}", fmt)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table that is written one merge at a time."""
    return spark.read.parquet(path).drop("merge", "order_month")


def _write_state(rows: DataFrame, state_path: str, number: int) -> None:
    """Add a merge's raw rows to the state, in one folder for each order month."""
    # rebalancing gives files of even size, however many orders a month has
    by_month = rows.withColumn("order_month", order_month("OrderDate")).hint("rebalance", "order_month")
    overwrite_path(by_month, f"{state_path}/merge={number}", "parquet", ["order_month"])


def state_of_months(spark: SparkSession, state_path: str, incoming: DataFrame) -> DataFrame:
    """The state's rows of the order months that ``incoming`` has; other months are not read.

    Only the distinct months come to the driver. Dates that are missing or no
    dates share one month of their own.
    """
    state = spark.read.parquet(state_path)
    months = [r[0] for r in incoming.select(order_month("OrderDate")).distinct().collect()]
    touched = F.col("order_month").isin([m for m in months if m is not None])
    if None in months:
        touched = touched | F.col("order_month").isNull()
    return state.where(touched).drop("merge", "order_month")


def last_merge(spark: SparkSession, state_path: str) -> int:
    """The number of the last completed merge."""
    return max(int(n) for file in spark.read.parquet(state_path).inputFiles() for n in re.findall(r"/merge=(\d+)/", file))


def merge_sales_shard(spark: SparkSession, state_path: str, silver_path: str, shard: DataFrame, staging: str) -> int:
    """Merge one file of orders into silver Sales, inserting only rows not yet present.

    ``state_path`` holds the distinct raw rows already merged (quantity as
    text), since equality is decided before the quantity conversion. It is kept
    by order month, so a merge compares its rows with the months it touches and
    not with all history. New rows are staged once, then written to both tables
    under the merge's number: converted to silver first, then to the state,
    which completes the merge. A merge that stops in between is repeated under
    the same number and replaces its own rows. Merging the same file again
    inserts nothing. Returns the rows inserted.
    """
    from strata.operators.conform import convert_sales, insert_absent_rows, union_shards

    number = last_merge(spark, state_path) + 1
    incoming = union_shards([shard])
    state = state_of_months(spark, state_path, incoming)
    overwrite_path(insert_absent_rows(state, incoming), staging, "parquet")
    new_rows = spark.read.parquet(staging)
    inserted = new_rows.count()
    if inserted:
        overwrite_path(convert_sales(new_rows), f"{silver_path}/merge={number}", "parquet")
        _write_state(new_rows, state_path, number)
    return inserted


def start_sales_state(spark: SparkSession, shards, state_path: str, silver_path: str) -> None:
    """Initial silver Sales and its raw-row state from a list of yearly files."""
    from strata.operators.conform import convert_sales, union_shards

    _write_state(union_shards(shards).dropDuplicates(), state_path, 0)
    overwrite_path(convert_sales(read_merged(spark, state_path)), f"{silver_path}/merge=0", "parquet")
