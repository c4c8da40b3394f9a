"""Data sources and sinks: the provider API, Bronze files and partitioned tables."""
