"""Data sources and sinks: vendor delivery files, raw Parquet tables and warehouse tables."""
