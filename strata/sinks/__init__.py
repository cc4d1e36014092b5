"""Writers: path overwrite, catalog create/overwrite/replace, layer publish, batch append."""

from strata.sinks.writers import (
    append_batch,
    create_if_absent,
    insert_overwrite_by_name,
    overwrite_path,
    publish_catalog_table,
    publish_layer,
    read_batch_history,
    replace_table,
    table_path,
)

__all__ = [
    "append_batch",
    "create_if_absent",
    "insert_overwrite_by_name",
    "overwrite_path",
    "publish_catalog_table",
    "publish_layer",
    "read_batch_history",
    "replace_table",
    "table_path",
]
