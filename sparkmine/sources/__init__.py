"""Table readers, text-file loaders and writers."""

from sparkmine.sources.tables import (
    ROW_POS, SCHEMAS, SchemaMismatch, check_schema, read_table, row_position, table_path,
)

__all__ = ["ROW_POS", "SCHEMAS", "SchemaMismatch", "check_schema", "read_table",
           "row_position", "table_path"]
