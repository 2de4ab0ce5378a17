"""Helpers for inspecting job output files."""

from pathlib import Path

import pyarrow.parquet as pq


def list_data_files(*path_parts: str) -> list[Path]:
    """Return the sorted Parquet files under a directory, skipping underscore-prefixed paths that readers ignore."""
    root = Path(*path_parts)
    relative_paths = (path.relative_to(root) for path in root.rglob("*.parquet"))
    return sorted(
        root / path
        for path in relative_paths
        if not any(part.startswith("_") for part in path.parts)
    )


def is_ascending(files: list[Path], *columns: str) -> bool:
    """Return whether rows are sorted by ``columns`` (ascending, nulls first) across ``files`` in the given order."""
    rows = [
        row
        for path in files
        for row in pq.ParquetFile(path).read(columns=list(columns)).to_pylist()
    ]
    sort_keys = [
        [(row[name] is not None, row[name]) for name in columns] for row in rows
    ]
    return sort_keys == sorted(sort_keys)
