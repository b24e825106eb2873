"""Reading source tables and writing warehouse tables."""
from orderstar.sources.tables import SourceTables, scan_current, scan_table
from orderstar.sources.sinks import read_written, write_append, write_full_refresh

__all__ = [
    "SourceTables",
    "read_written",
    "scan_current",
    "scan_table",
    "write_append",
    "write_full_refresh",
]
