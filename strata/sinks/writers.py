"""Writing tables by path and by catalog name.

Path tables use any file format Spark can write (``parquet`` and ``orc`` built
in; ``delta`` or ``iceberg`` when their connectors are installed). Plain files
give no atomic overwrite or snapshots, so a reader during a rewrite may see a
partial table; the warehouse therefore writes versions and releases them (see
``releases``).

Overwrites never read the target they replace: Spark refuses to overwrite a
path that the plan reads, so a table is always rewritten from its sources.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException, UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Formats that store no types and are not compressed unless asked.
TEXT_FORMATS = ("json", "csv")


def table_path(root: str, layer: str, fmt: str, name: str, version: str | None = None) -> str:
    """Where a path table lives: ``<root>/<layer>/<format>/[<version>/]<name>``."""
    return "/".join(filter(None, (root.rstrip("/"), layer, fmt, version, name)))


def overwrite_path(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Replace all rows (and the schema) of the table at ``path``. Text formats are compressed, as the others are by themselves."""
    writer = df.write.format(fmt).mode("overwrite")
    if fmt in TEXT_FORMATS:
        writer = writer.option("compression", "gzip")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_if_absent(df: DataFrame, table: str, fmt: str = "parquet") -> bool:
    """Create and fill a catalog table; do nothing when it exists. Returns True if created."""
    spark = df.sparkSession
    if _table_exists(spark, table):
        return False
    df.write.format(fmt).mode("ignore").saveAsTable(table)
    return True


def insert_overwrite_by_name(df: DataFrame, table: str) -> None:
    """Replace all rows of an existing catalog table, keeping its column list.

    Values go under the target's column names, never by position: the source is
    reordered to the stored column order before the positional insert.
    """
    spark = df.sparkSession
    target_cols = spark.table(table).columns
    lower = {c.lower(): c for c in df.columns}
    missing = [c for c in target_cols if c.lower() not in lower]
    if missing:
        raise ValueError(f"source lacks columns of {table}: {missing}")
    df.select(*[F.col(f"`{lower[c.lower()]}`").alias(c) for c in target_cols]).write.insertInto(table, overwrite=True)


def replace_table(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Replace a catalog table's rows and schema.

    Catalogs with table-replace support (Delta, Iceberg) do it atomically;
    the built-in catalog drops and recreates the table.
    """
    try:
        df.writeTo(table).using(fmt).createOrReplace()
    except (AnalysisException, UnsupportedOperationException) as error:
        if "UNSUPPORTED" not in str(error) and "not support" not in str(error):
            raise
        df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true").saveAsTable(table)


def publish_catalog_table(df: DataFrame, table: str, fmt: str = "parquet", replace: bool = False) -> None:
    """Create when absent; otherwise overwrite rows by name, or replace the schema too."""
    if replace:
        replace_table(df, table, fmt)
    elif not create_if_absent(df, table, fmt):
        insert_overwrite_by_name(df, table)


def in_parallel(fn, items, max_workers: int = 8) -> list:
    """Run ``fn`` over ``items`` from a few driver threads and keep the order.

    Each call submits its own Spark jobs; running the jobs of independent
    tables side by side keeps executors busy when single tables are small.
    The first error is raised after all calls finish.
    """
    items = list(items)
    if len(items) <= 1 or max_workers <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        futures = [pool.submit(fn, i) for i in items]
        return [f.result() for f in futures]


def publish_layer(
    tables: dict[str, DataFrame],
    root: str,
    layer: str,
    primary: str = "parquet",
    mirrors=("orc",),
    max_parallel: int = 8,
    version: str | None = None,
    on_written=None,
) -> dict[str, DataFrame]:
    """Write each table in the primary format, then mirror the written copy.

    Mirrors are written from the primary copy, not by recomputing the plan, so
    each table's work runs once and every copy holds the same rows. Tables are
    written side by side (``max_parallel`` at a time). With a ``version`` the
    copies go into folders of their own and replace nothing. ``on_written`` is
    called with the name of each finished table. Returns the primary copies
    read back.
    """

    def publish_one(item):
        name, df = item
        primary_path = table_path(root, layer, primary, name, version)
        overwrite_path(df, primary_path, primary)
        written = df.sparkSession.read.format(primary).load(primary_path)
        for fmt in mirrors:
            overwrite_path(written, table_path(root, layer, fmt, name, version), fmt)
        if on_written is not None:
            on_written(name)
        return name, written

    return dict(in_parallel(publish_one, tables.items(), max_parallel))


def append_batch(df: DataFrame, path: str, batch_id: str, fmt: str = "parquet") -> None:
    """Add a batch to a history table partitioned by ``batch_id``.

    Only this batch's own folder is overwritten, so a retried batch replaces its
    own rows, also when the retry is empty, and every other batch stays.
    """
    df.write.format(fmt).mode("overwrite").save(batch_folder(path, batch_id))


def batch_folder(path: str, batch_id: str) -> str:
    """Where a history table keeps one batch."""
    return f"{path}/batch_id={quote(batch_id, safe=' ')}"


def read_batch(spark: SparkSession, path: str, batch_id: str, fmt: str = "parquet") -> DataFrame:
    """One batch of a history table, with the columns it was written with."""
    return spark.read.format(fmt).load(batch_folder(path, batch_id))


def common_type(types: list[T.DataType]) -> T.DataType:
    """A type that holds the values of all: the widest number, or text where kinds differ."""
    whole = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
    if len(set(types)) == 1:
        return types[0]
    if all(t in whole for t in types):
        return max(types, key=whole.index)
    return T.DoubleType() if all(isinstance(t, T.NumericType) for t in types) else T.StringType()


def read_batch_history(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All batches of a history table as one table, with ``batch_id`` as the text it was written with.

    It has every column that any batch delivered, in first-seen order by batch
    id, null in batches without it. A column that changed its type gets the
    common type of all. Batches are read with the columns they were written
    with, those of equal columns in one scan; nothing stored is rewritten.
    """
    stored = {unquote(file).rsplit("/", 1)[0] for file in spark.read.format(fmt).load(path).inputFiles()}
    folders = {unquote(folder.rsplit("/batch_id=", 1)[1]): folder for folder in stored}
    if not folders:
        return spark.read.format(fmt).load(path)
    schemas = dict(zip(sorted(folders), in_parallel(lambda b: spark.read.format(fmt).load(folders[b]).schema, sorted(folders))))
    found: dict[str, list[T.DataType]] = {}
    for schema in schemas.values():
        for field in schema:
            found.setdefault(field.name, []).append(field.dataType)
    alike: dict[str, list[str]] = {}
    for batch, schema in schemas.items():
        alike.setdefault(schema.json(), []).append(batch)

    def read(schema: T.StructType, batches: list[str]) -> DataFrame:
        rows = spark.read.format(fmt).schema(T.StructType([*schema, T.StructField("batch_id", T.StringType())])).load(path)
        rows = rows.where(F.col("batch_id").isin(batches)) if len(alike) > 1 else rows
        typed = {c: common_type(types) for c, types in found.items()}
        return rows.select(*((F.col(f"`{c}`") if c in schema.names else F.lit(None)).cast(t).alias(c) for c, t in typed.items()), "batch_id")

    return reduce(DataFrame.unionAll, [read(T.StructType.fromJson(json.loads(schema)), batches) for schema, batches in alike.items()])
