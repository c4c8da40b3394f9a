"""Load input tables as plain Python rows so tests can compute expected results independently."""

import pyarrow.parquet as pq

from gridlake.schemas import FLOWS, MIX, SOURCES


def _current(path: str, key_cols: tuple[str, ...]) -> list[dict]:
    rows = sorted(
        pq.read_table(path).to_pylist(), key=lambda row: row["ingestion_timestamp"]
    )
    latest_by_key = {tuple(row[name] for name in key_cols): row for row in rows}
    return [row for key, row in latest_by_key.items() if None not in key]


def current_mix_rows(data_dir: str) -> list[dict]:
    """Return the latest ingested mix reading per key, skipping keys that contain nulls."""
    return _current(f"{data_dir}/mix_readings.parquet", MIX.key)


def current_flow_rows(data_dir: str) -> list[dict]:
    """Return the latest ingested flow reading per key, skipping keys that contain nulls."""
    return _current(f"{data_dir}/flow_readings.parquet", FLOWS.key)


def output_by_source(reading: dict) -> list[float]:
    """Return the output of each of the ten sources, treating null and negative values as zero."""
    return [max(reading[source] or 0.0, 0.0) for source in SOURCES]
