"""Sources and sinks: declared-schema table scans, CSV seeds, stored models."""

from marketlens.sources.seeds import load_csv_seed, read_seed, write_seed
from marketlens.sources.sinks import materialize_table, materialize_view
from marketlens.sources.tables import (
    SCHEMAS,
    epoch_seconds,
    scan_table,
    scan_time_range,
    scan_trailing_window,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "epoch_seconds",
    "load_csv_seed",
    "materialize_table",
    "materialize_view",
    "read_seed",
    "scan_table",
    "scan_time_range",
    "scan_trailing_window",
    "table_path",
    "write_seed",
]
