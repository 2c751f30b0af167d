"""Writers for published reports."""

from shelfstat.sinks.writers import (
    cached,
    read_published,
    sink_csv,
    sink_orc,
    sink_parquet,
    sink_partitioned,
    sink_partitioned_nested,
)

__all__ = [
    "cached",
    "read_published",
]
