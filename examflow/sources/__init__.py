"""Table specs, readers and writers."""

from examflow.sources.tables import SPECS, TableSpec, Tables, read_table

__all__ = ["SPECS", "TableSpec", "Tables", "read_table"]
