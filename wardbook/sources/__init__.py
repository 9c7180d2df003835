"""Reading the staging extract and warehouse tables, and writing snapshots and extracts."""

from wardbook.sources.tables import read_staging, read_table, Warehouse
from wardbook.sources.snapshots import write_snapshot

__all__ = ["read_staging", "read_table", "Warehouse", "write_snapshot"]
