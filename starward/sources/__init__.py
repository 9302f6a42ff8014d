"""Sources and sinks: operational tables, daily CSV drop folders and file outputs."""

from starward.sources.drops import DropFolder, read_drop_folder
from starward.sources.tables import OPERATIONAL_TABLES, Tables, read_table

__all__ = ["OPERATIONAL_TABLES", "DropFolder", "Tables", "read_drop_folder", "read_table"]
