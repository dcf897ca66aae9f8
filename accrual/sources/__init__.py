"""Sources and sinks: declared schemas, readers and versioned stored tables."""

from accrual.sources.readers import load_seed, load_sources, publish_views, read_source, seed_load
from accrual.sources.schemas import PRIMARY_KEYS, SOURCES
from accrual.sources.tables import latest_commit, read_table, table_exists, write_table

__all__ = [
    "PRIMARY_KEYS", "SOURCES", "latest_commit", "load_seed", "load_sources", "publish_views",
    "read_source", "read_table", "seed_load", "table_exists", "write_table",
]
