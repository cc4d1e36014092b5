"""The current order lines of the feed, kept as a table that each batch merges into.

The table has one row per order line, however many batches it took in. Orders
are dealt into folders, and a batch rewrites only the folders of its own orders.
Every folder has two copies: a batch reads the newer one and replaces the older,
so a failed batch leaves the last result readable and a repeated one gives the
same rows.

A cancellation is final. It leaves a marker without the line's fields, which
also takes out messages of that line that arrive later. The same pass keeps
units and order lines per product and folder, so the product mart is brought up
to date without reading the order lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import parse_strict_int
from strata.operators.marts import product_performance_from, sales_rollup
from strata.sinks.writers import overwrite_path
from strata.streaming.feed import MESSAGE_COLUMNS, latest_lines, latest_lines_agg, start_batches, write_batch

FOLDERS = 64

_LINE_SCHEMA = """
    OrderNumber string, OrderLineItem int,
    _last struct<published_at: timestamp, feed_partition: int, feed_offset: bigint, OrderDate: date, StockDate: date,
                 ProductKey: bigint, CustomerKey: bigint, TerritoryKey: int, OrderQuantity: int>,
    cancelled boolean, merged_batch bigint, copy int
"""
_ROLLUP_SCHEMA = "ProductKey bigint, qty bigint, orders bigint, lines bigint, merged_batch bigint, copy int"


def parse_cancellations(messages: DataFrame) -> DataFrame:
    """Cancellation messages with OrderNumber, OrderLineItem (null: the whole order) and ``_valid``.

    Valid: exactly two fields, a non-empty order number and either plain digits
    within the int range or nothing.
    """
    parts = F.split("message_value", ",", -1)
    number, item = F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(2))
    line = F.when(item.rlike("^[0-9]"), parse_strict_int(item))
    valid = (F.size(parts) == 2) & (number != "") & ((item == "") | line.isNotNull())
    return messages.withColumns({"OrderNumber": number, "OrderLineItem": line, "_valid": F.coalesce(valid, F.lit(False))})


def _folder(folders: int):
    # orders numbered in sequence share a folder, so recent orders touch few of them
    series = F.left("OrderNumber", F.char_length("OrderNumber") - 4)
    return F.pmod(F.xxhash64(series), F.lit(folders)).cast("int")


def _open_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("copy").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _newest(table: DataFrame) -> dict[int, int]:
    """For each folder, the copy written last (copies ``2 * folder`` and ``2 * folder + 1``)."""
    copies = table.groupBy("copy").agg(F.max("merged_batch").alias("batch")).collect()
    return {r["copy"] // 2: r["copy"] for r in sorted(copies, key=lambda r: r["batch"])}


def _replace_copies(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("copy").parquet(path)


def merge_lines(messages: DataFrame, cancellations: DataFrame | None, path: str, batch_id: int, folders: int = FOLDERS) -> None:
    """Merge one batch of feed messages and cancellations into the tables under ``path``.

    ``folders`` must stay the same for the life of the table. Batch ids must grow.
    """
    spark = messages.sparkSession
    # a batch may come as one large file, which a single task would parse
    changes = latest_lines_agg(messages.repartition("feed_partition", "feed_offset")).withColumn("cancelled", F.lit(False))
    if cancellations is not None:
        cancelled = parse_cancellations(cancellations).where("_valid").select("OrderNumber", "OrderLineItem", F.lit(True).alias("cancelled"))
        changes = changes.unionByName(cancelled.distinct(), allowMissingColumns=True)
    changes = changes.withColumn("folder", _folder(folders)).persist()
    try:
        touched = [r["folder"] for r in changes.select("folder").distinct().collect()]
        if not touched:
            return
        table = _open_table(spark, f"{path}/lines", _LINE_SCHEMA)
        newest = _newest(table.where(F.col("merged_batch") < batch_id))
        known = table.where(F.col("copy").isin([newest[f] for f in touched if f in newest]))
        merged = (
            known.withColumn("folder", F.floor(F.col("copy") / 2).cast("int")).drop("merged_batch", "copy")
            .unionByName(changes)
            .repartition("folder")  # serves the grouping, the window and the write
            .groupBy("folder", "OrderNumber", "OrderLineItem")
            .agg(F.max("_last").alias("_last"), F.max("cancelled").alias("cancelled"))
        )
        whole = F.max(F.col("cancelled") & F.col("OrderLineItem").isNull()).over(Window.partitionBy("folder", "OrderNumber"))
        # the copy that is not the newest one is replaced
        target = F.create_map(*(F.lit(x) for f in touched for x in (f, newest.get(f, 2 * f + 1) ^ 1)))
        written = (
            merged.withColumn("cancelled", F.col("cancelled") | whole)
            .withColumn("_last", F.when(~F.col("cancelled"), F.col("_last")))
            .withColumns({"merged_batch": F.lit(batch_id).cast("bigint"), "copy": target[F.col("folder")]})
            .drop("folder")
        )
        _replace_copies(written, f"{path}/lines")
    finally:
        changes.unpersist()
    lines = spark.read.schema(_LINE_SCHEMA).parquet(f"{path}/lines").where(F.col("merged_batch") == batch_id)
    rollup = sales_rollup(lines.select("OrderNumber", "_last.ProductKey", "_last.OrderQuantity", "merged_batch", "copy"), ["merged_batch", "copy"])
    _open_table(spark, f"{path}/products", _ROLLUP_SCHEMA)
    _replace_copies(rollup.repartition("copy"), f"{path}/products")


def _current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    table = _open_table(spark, path, schema)
    return table.where(F.col("copy").isin(list(_newest(table).values())))


def current_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per order line that is not cancelled: the fields of its latest message."""
    return latest_lines(_current(spark, f"{path}/lines", _LINE_SCHEMA).where(F.col("_last").isNotNull()))


def current_product_performance(spark: SparkSession, path: str, lookup: DataFrame) -> DataFrame:
    """The product performance mart over the current order lines."""
    return product_performance_from(_current(spark, f"{path}/products", _ROLLUP_SCHEMA), lookup)


def start_current_lines(messages: DataFrame, path: str, checkpoint: str, trigger=None, folders: int = FOLDERS) -> StreamingQuery:
    """Keep the current order lines under ``path`` from a feed stream."""
    return start_batches(messages, lambda batch, batch_id: merge_lines(batch, None, path, batch_id, folders), checkpoint, trigger)


def start_live_products(
    messages: DataFrame, cancellations: DataFrame, lookup: DataFrame, path: str, checkpoint: str, trigger=None, folders: int = FOLDERS
) -> StreamingQuery:
    """Keep current order lines and the product performance mart from the feed and its cancellations.

    Both streams have the feed's message columns. Under ``path`` each batch
    updates ``lines``, ``products`` and the mart ``product_performance``, and
    adds malformed cancellations to ``quarantine``.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        orders, cancels = (batch.where(F.col("cancels") == flag).select(*MESSAGE_COLUMNS) for flag in (False, True))
        write_batch(parse_cancellations(cancels).where("not _valid").select(*MESSAGE_COLUMNS), f"{path}/quarantine", batch_id)
        merge_lines(orders, cancels, path, batch_id, folders)
        overwrite_path(current_product_performance(spark, path, lookup), f"{path}/product_performance")

    both = messages.withColumn("cancels", F.lit(False)).unionByName(cancellations.withColumn("cancels", F.lit(True)))
    return start_batches(both, merge, checkpoint, trigger)
