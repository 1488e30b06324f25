"""Incremental processing of delivered log lines: streaming ingest with deduplication,
streaming aggregates exact under late data, and idempotent daily merges."""
