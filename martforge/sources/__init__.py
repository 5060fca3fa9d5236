"""Table sources: declared schemas, readers and stored tables."""

from martforge.sources.tables import (
    DEALER_TABLES,
    RETAIL_TABLES,
    SCHEMAS,
    DealerTables,
    RetailTables,
    read_table,
)
from martforge.sources.storage import MartStore

__all__ = ["DEALER_TABLES", "RETAIL_TABLES", "SCHEMAS", "DealerTables", "RetailTables", "read_table", "MartStore"]
