"""Reading and writing the domain tables: Parquet datasets, JSON lines and SQL views."""

from taxonspark.sources.tables import (
    SchemaMismatch,
    create_tables,
    open_dataset,
    read_table,
    table_report,
    write_table,
)

__all__ = ["SchemaMismatch", "create_tables", "open_dataset", "read_table", "table_report", "write_table"]
