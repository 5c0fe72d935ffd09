"""Table specs and readers for the rental model."""

from relspark.sources.tables import (
    RENTAL_TABLES,
    TABLE_SPECS,
    RentalTables,
    TableSpec,
    read_stream,
    read_table,
)

__all__ = ["RENTAL_TABLES", "TABLE_SPECS", "RentalTables", "TableSpec", "read_stream", "read_table"]
