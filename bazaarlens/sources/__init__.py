"""Reading, loading, exposing and exporting the shop tables."""

from bazaarlens.sources.tables import (
    SchemaMismatch,
    ShopTables,
    check_schema,
    open_shop,
    read_table,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "ShopTables",
    "check_schema",
    "open_shop",
    "read_table",
    "table_path",
]
