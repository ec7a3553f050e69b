"""Sources: files (Parquet, CSV, JSON), catalog tables and raw landed lines."""

from cellnest.sources.files import Source, read_source, runtime_filter, snapshot_filter

__all__ = ["Source", "read_source", "runtime_filter", "snapshot_filter"]
