"""Table readers with declared schemas, and dataset / model-bundle IO."""

from reefline.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
