"""The order-line feed: parsing, batch reports and Structured Streaming jobs.

A feed message carries ``feed_partition``, ``feed_offset``, ``published_at``,
``message_key`` (the order number) and ``message_value``: one CSV line
``OrderDate,StockDate,OrderNumber,ProductKey,CustomerKey,TerritoryKey,
OrderLineItem,OrderQuantity`` with empty fields for null. ``kafka_feed`` maps a
Kafka topic onto these columns; any streaming or batch DataFrame with them works.

Streaming jobs keep their progress in a checkpoint folder, so a stopped job
resumes exactly where it left off. Jobs that maintain a result keyed by a
group (running totals, first deliveries) run a stateful aggregation in update
mode and write each micro-batch's changed groups into a change table partitioned
by batch id. A replayed batch rewrites its own partition, so the change table is
idempotent; the current result is the latest change per key (``current_rows``).
All aggregates used are order-independent (min, max, sum, count), so the result
does not depend on how messages are split into micro-batches or in which order
they arrive. ``current`` keeps the order lines themselves as a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions import parse_iso_date, parse_strict_int

# Fields of a message value, in order, with their types.
FEED_FIELDS = (
    ("OrderDate", "date"),
    ("StockDate", "date"),
    ("OrderNumber", "string"),
    ("ProductKey", "bigint"),
    ("CustomerKey", "bigint"),
    ("TerritoryKey", "int"),
    ("OrderLineItem", "int"),
    ("OrderQuantity", "int"),
)
FEED_COLUMNS = tuple(n for n, _ in FEED_FIELDS)
MESSAGE_COLUMNS = ("feed_partition", "feed_offset", "published_at", "message_key", "message_value")
FEED_SCHEMA = "feed_partition int, feed_offset bigint, published_at timestamp, message_key string, message_value string"

LATE_AFTER_HOURS = 72

# Beyond the age of any file: by default the file source skips files older than a
# week and forgets their names, which loses late copies and repeats rewritten ones.
ANY_FILE_AGE = "36500d"
LAST_DAY = "9999-12-31"
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def kafka_feed(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """A Kafka topic as a feed stream (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("feed_partition"),
        F.col("offset").alias("feed_offset"),
        F.col("timestamp").alias("published_at"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
    )


def _field(text, type_name: str):
    if type_name == "date":
        return parse_iso_date(text)
    if type_name in ("int", "bigint"):
        return parse_strict_int(text, type_name)
    return text


def parse_messages(messages: DataFrame) -> DataFrame:
    """Messages with their eight parsed fields and ``_valid``.

    Valid: a non-null value that splits on ',' into exactly eight fields, each
    empty (null) or parsing as its type (yyyy-MM-dd dates, plain integers in
    range, text as given).
    """
    # exploding arrays of one element keeps Spark from splitting and parsing again for each use of a field
    split = messages.withColumn("_parts", F.explode(F.array(F.split("message_value", ",", -1))))
    width_ok = F.coalesce(F.size("_parts") == len(FEED_FIELDS), F.lit(False))
    text = {name: F.try_element_at("_parts", F.lit(i)) for i, (name, _) in enumerate(FEED_FIELDS, 1)}
    fields = [F.when(width_ok & (text[name] != ""), _field(text[name], kind)).cast(kind).alias(name) for name, kind in FEED_FIELDS]
    parsed = split.withColumn("_fields", F.explode(F.array(F.struct(*fields))))
    valid = reduce(lambda a, b: a & b, [(text[name] == "") | F.col(f"_fields.{name}").isNotNull() for name in FEED_COLUMNS])
    columns = {name: F.col(f"_fields.{name}") for name in FEED_COLUMNS}
    return parsed.withColumns({**columns, "_valid": width_ok & F.coalesce(valid, F.lit(False))}).drop("_parts", "_fields")


def feed_rows(messages: DataFrame) -> DataFrame:
    """Valid messages as bronze rows: message position, publish time and the eight fields."""
    parsed = parse_messages(messages)
    return parsed.where("_valid").select("feed_partition", "feed_offset", "published_at", *FEED_COLUMNS)


def feed_quarantine(messages: DataFrame) -> DataFrame:
    parsed = parse_messages(messages)
    return parsed.where(~F.col("_valid")).select("feed_partition", "feed_offset", "published_at", "message_key", "message_value")


def quarantine_reasons(messages: DataFrame) -> DataFrame:
    """Malformed messages with one reason each.

    'null_value'; 'wrong_separator' (no comma but semicolons); 'field_count';
    otherwise 'bad_<field>' for the first field that does not parse.
    """
    value = F.col("message_value")
    parts = F.split(value, ",", -1)
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when((F.size(parts) == 1) & value.contains(";"), F.lit("wrong_separator"))
        .when(F.size(parts) != len(FEED_FIELDS), F.lit("field_count"))
    )
    for i, (name, type_name) in enumerate(FEED_FIELDS):
        text = F.try_element_at(parts, F.lit(i + 1))
        bad = (text != "") & _field(text, type_name).isNull()
        reason = reason.when(bad, F.lit(f"bad_{name}"))
    return messages.select(*MESSAGE_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_report(messages: DataFrame) -> DataFrame:
    """Malformed messages per reason and UTC publish day."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("published_at") / F.lit(_MICROS_PER_DAY)).cast("int"))
    return quarantine_reasons(messages).groupBy(day.alias("publish_date"), "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages")
    )


def distinct_feed_lines(messages: DataFrame) -> DataFrame:
    """One parsed order line per distinct (message_key, message_value) of valid messages."""
    parsed = parse_messages(messages).where("_valid")
    return parsed.dropDuplicates(["message_key", "message_value"]).select(*FEED_COLUMNS)


def _deadline_micros(order_date):
    return (F.unix_date(order_date).cast("bigint") + 1) * F.lit(_MICROS_PER_DAY) + F.lit(LATE_AFTER_HOURS * _MICROS_PER_HOUR)


def on_time(rows: DataFrame) -> DataFrame:
    """Deliveries published at most 72 hours after the end (UTC) of their OrderDate."""
    return rows.where(F.col("OrderDate").isNotNull() & (F.unix_micros("published_at") <= _deadline_micros(F.col("OrderDate"))))


def late_messages(messages: DataFrame) -> DataFrame:
    """Valid deliveries published more than 72 hours after the end of their OrderDate."""
    rows = parse_messages(messages).where(F.col("_valid") & F.col("OrderDate").isNotNull())
    late = rows.where(F.unix_micros("published_at") > _deadline_micros(F.col("OrderDate")))
    delay = (F.unix_micros("published_at") - F.unix_date("OrderDate").cast("bigint") * F.lit(_MICROS_PER_DAY)) / F.lit(
        float(_MICROS_PER_HOUR)
    )
    return late.select("feed_partition", "feed_offset", "message_key", "OrderDate", "published_at", delay.alias("delay_hours"))


def first_deliveries_agg(messages: DataFrame) -> DataFrame:
    """Per distinct (message_key, message_value): its earliest delivery and delivery count."""
    m = messages.where(F.col("message_value").isNotNull())
    first = F.min(F.struct("published_at", "feed_partition", "feed_offset")).alias("_first")
    return m.groupBy("message_key", "message_value").agg(first, F.count(F.lit(1)).alias("deliveries"))


def first_deliveries(agg: DataFrame) -> DataFrame:
    return agg.select(
        "message_key",
        "message_value",
        F.col("_first.feed_partition").alias("feed_partition"),
        F.col("_first.feed_offset").alias("feed_offset"),
        F.col("_first.published_at").alias("published_at"),
        F.col("deliveries").cast("bigint"),
    )


def latest_lines_agg(messages: DataFrame) -> DataFrame:
    """Per (OrderNumber, OrderLineItem): the fields of its latest valid message."""
    rows = feed_rows(messages).where(F.col("OrderNumber").isNotNull() & F.col("OrderLineItem").isNotNull())
    latest = F.max(
        F.struct("published_at", "feed_partition", "feed_offset", *[c for c in FEED_COLUMNS if c not in ("OrderNumber", "OrderLineItem")])
    ).alias("_last")
    return rows.groupBy("OrderNumber", "OrderLineItem").agg(latest)


def latest_lines(agg: DataFrame) -> DataFrame:
    return agg.select(
        "OrderNumber",
        "OrderLineItem",
        "_last.OrderDate",
        "_last.StockDate",
        "_last.ProductKey",
        "_last.CustomerKey",
        "_last.TerritoryKey",
        "_last.OrderQuantity",
        F.col("_last.published_at").alias("updated_at"),
    )


def territory_revenue_agg(lines: DataFrame, lookup: DataFrame, territory: DataFrame) -> DataFrame:
    """Running revenue, units and order lines per territory name from distinct feed lines.

    ``lookup`` and ``territory`` are static tables joined to the stream; revenue
    stays an exact decimal in the aggregate state.
    """
    from strata.functions import exact_price, line_revenue_exact

    keyed = lookup.groupBy("ProductKey").agg(
        F.sum(exact_price("UnitPrice")).alias("price_total"), F.count(F.lit(1)).alias("lookup_rows")
    )
    t = territory.select("SalesTerritoryKey", "Region", "Country", "Continent")
    j = lines.join(keyed, "ProductKey").join(t, lines["TerritoryKey"] == t["SalesTerritoryKey"])
    return j.groupBy("Region", "Country", "Continent").agg(
        F.sum(line_revenue_exact("OrderQuantity", "price_total")).alias("revenue_exact"),
        F.sum(F.col("OrderQuantity") * F.col("lookup_rows")).alias("Feed_Units"),
        F.sum(F.when(F.col("OrderNumber").isNotNull(), F.col("lookup_rows")).otherwise(0)).alias("Feed_Lines"),
    )


def territory_revenue(agg: DataFrame) -> DataFrame:
    return agg.select(
        "Region",
        "Country",
        "Continent",
        F.col("revenue_exact").cast("double").alias("Feed_Revenue"),
        F.col("Feed_Units").cast("bigint"),
        F.col("Feed_Lines").cast("bigint"),
    )


def daily_revenue_agg(on_time_lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Revenue and lines per OrderDate over distinct on-time feed lines."""
    from strata.functions import exact_price, line_revenue_exact

    keyed = lookup.groupBy("ProductKey").agg(
        F.sum(exact_price("UnitPrice")).alias("price_total"), F.count(F.lit(1)).alias("lookup_rows")
    )
    j = on_time_lines.join(keyed, "ProductKey")
    return j.groupBy("OrderDate").agg(
        F.sum(line_revenue_exact("OrderQuantity", "price_total")).alias("revenue_exact"),
        F.sum("lookup_rows").alias("Daily_Lines"),
    )


def closing_daily_revenue_agg(messages: DataFrame, lookup: DataFrame, disorder_seconds: int = 3600) -> DataFrame:
    """Daily revenue of a feed stream whose per-day state is dropped once the day closes.

    A day closes 72 hours after it ends (``closes_at``); deliveries published
    later are left out. The watermark runs on ``closes_at`` with a delay of the
    day length plus 72 hours (plus ``disorder_seconds``), so it trails the
    newest publish day seen: once the feed has delivered orders of a day after a
    day's close, that day's dedup and aggregate state is evicted. This is exact
    when messages arrive in publish order within ``disorder_seconds``.

    Orders dated after their own publish day must not move the watermark. So the
    stream is read as two branches, one of them without these orders. The slower
    branch sets the watermark, and the dedup takes each line once.
    """
    from strata.functions import line_revenue_exact
    from strata.operators.marts import lookup_by_key

    rows = parse_messages(messages).where("_valid")
    counted = on_time(rows).withColumn("closes_at", F.timestamp_micros(_deadline_micros(F.col("OrderDate"))))
    delay = f"{(24 + LATE_AFTER_HOURS) * 3600 + int(disorder_seconds)} seconds"
    published_day = F.floor(F.unix_micros("published_at") / F.lit(_MICROS_PER_DAY))
    current = counted.where(F.unix_date("OrderDate") <= published_day)
    both = current.withWatermark("closes_at", delay).union(counted.withWatermark("closes_at", delay))
    lines = both.dropDuplicates(["message_key", "message_value", "closes_at"])
    j = lines.join(lookup_by_key(lookup), "ProductKey")
    return j.groupBy("OrderDate", "closes_at").agg(
        F.sum(line_revenue_exact("OrderQuantity", "price_total")).alias("revenue_exact"),
        F.sum("lookup_rows").alias("Daily_Lines"),
    )


def daily_revenue(agg: DataFrame) -> DataFrame:
    return agg.select(
        "OrderDate", F.col("revenue_exact").cast("double").alias("Daily_Revenue"), F.col("Daily_Lines").cast("bigint")
    )


# ---- streaming jobs ----------------------------------------------------------


def _trigger(writer, trigger):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_col: str = "feed_batch") -> None:
    """Write a micro-batch into its own partition, replacing what an earlier try left there."""
    (
        df.withColumn(partition_col, F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def start_batches(stream: DataFrame, write, checkpoint: str, trigger=None, output_mode: str = "append") -> StreamingQuery:
    """Run ``write(batch, batch_id)`` on every micro-batch of a stream."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_feed_ingest(messages: DataFrame, bronze_path: str, quarantine_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Parse a feed stream into bronze rows and quarantine malformed messages.

    Each micro-batch is parsed once and written to both tables under its batch
    id; a batch replayed after a failure replaces its own output, so every
    message lands exactly once across restarts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).persist()
        try:
            write_batch(
                parsed.where("_valid").select("feed_partition", "feed_offset", "published_at", *FEED_COLUMNS),
                bronze_path,
                batch_id,
            )
            write_batch(
                parsed.where(~F.col("_valid")).select(
                    "feed_partition", "feed_offset", "published_at", "message_key", "message_value"
                ),
                quarantine_path,
                batch_id,
            )
        finally:
            parsed.unpersist()

    return start_batches(messages, write, checkpoint, trigger)


def start_update_stream(agg: DataFrame, changes_path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a batch-partitioned change table."""
    return start_batches(agg, lambda batch, batch_id: write_batch(batch, changes_path, batch_id), checkpoint, trigger, "update")


def start_closed_groups(agg: DataFrame, path: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Run a streaming aggregation that writes each group once, when the watermark closes it."""
    return start_batches(agg, lambda batch, batch_id: write_batch(batch, path, batch_id), checkpoint, trigger)


def end_of_feed(spark: SparkSession) -> DataFrame:
    """The message that ends a feed: it is later than any other and closes all days still open.

    It bears no product, so it adds nothing to a report.
    """
    return spark.range(1).select(
        F.lit(0).alias("feed_partition"),
        F.lit((1 << 63) - 1).alias("feed_offset"),
        F.timestamp_micros(F.unix_date(F.lit(LAST_DAY).cast("date")).cast("bigint") * F.lit(_MICROS_PER_DAY)).alias("published_at"),
        F.lit("").alias("message_key"),
        F.lit(f"{LAST_DAY},,,,,,,").alias("message_value"),
    )


def current_rows(spark: SparkSession, changes_path: str, keys) -> DataFrame:
    """The latest change of every key in a change table."""
    changes = spark.read.parquet(changes_path)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col("feed_batch").desc())
    return changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "feed_batch")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A batch-partitioned table without its batch column.

    With ``schema``, a table that no row has reached yet reads as empty.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).drop("feed_batch")


def start_landing_ingest(
    spark: SparkSession, landing: str, schema, bronze_path: str, checkpoint: str, trigger=None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Ingest CSV files arriving in ``landing``, each file once, with its file name.

    The file source remembers the files it has taken in the checkpoint, so a
    restarted job skips them, and the file sink commits each batch exactly once.
    """
    reader = spark.readStream.schema(schema).option("header", "true").option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(landing).withColumn("source_file", F.col("_metadata.file_name"))
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", bronze_path)
    return _trigger(writer, trigger).start()
