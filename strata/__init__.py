"""strata: a layered retail analytics engine on Spark.

Raw files become bronze tables, bronze becomes a deduplicated star schema
(silver), and silver becomes business marts (gold). Every step is a plain
DataFrame transformation, so Catalyst plans the joins, aggregations and scans.

Subpackages:

* ``sources``   - readers: CSV with inference, schema-checked CSV, JSON/Parquet
                  deliveries, tables by path or catalog name.
* ``sinks``     - writers: overwrite by path, create-if-absent, overwrite by
                  column name, replace, multi-format publish, batch append.
* ``functions`` - column expressions: quantity parsing, exact revenue, calendar
                  fields, feed message parsing.
* ``operators`` - DataFrame -> DataFrame logic: conforming, enrichment, marts,
                  quality metrics, lineage, analytics.
* ``plans``     - jobs that read a folder of raw tables and run the operators,
                  including the layered daily run.
* ``streaming`` - Structured Streaming jobs over the order-line feed and
                  landing folders.
"""

__version__ = "0.1.0"
