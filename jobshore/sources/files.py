"""What tasks do to list folders and read whole files, on any file system that
``pyarrow.fs`` opens (local or shared paths, HDFS, S3, GCS)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

BATCH_FILES = 10_000
BATCH_BYTES = 8 << 20


def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Path and size of each file directly inside the folders."""
    for batch in batches:
        for folder in batch.column(0).to_pylist():
            store, path = fs.FileSystem.from_uri(folder)
            files = [f for f in store.get_file_info(fs.FileSelector(path)) if f.is_file]
            prefix = folder.rstrip("/")
            for at in range(0, len(files), BATCH_FILES):
                some = files[at:at + BATCH_FILES]
                yield pa.RecordBatch.from_arrays([pa.array([f"{prefix}/{f.base_name}" for f in some], pa.string()),
                                                  pa.array([f.size for f in some], pa.int64())], names=["path", "size"])


def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file's text; bytes that aren't UTF-8 become U+FFFD."""
    def batch(rows: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], names=["path", "html"])

    rows, size = [], 0
    for paths in batches:
        for path in paths.column(0).to_pylist():
            folder, _, name = path.rpartition("/")  # a name may have signs that a URI can't
            store, inside = fs.FileSystem.from_uri(folder)
            with store.open_input_stream(f"{inside}/{name}", compression=None) as file:
                data = file.read()
            rows.append((path, data.decode(errors="replace")))
            size += len(data)
            if size >= BATCH_BYTES or len(rows) >= BATCH_FILES:
                yield batch(rows)
                rows, size = [], 0
    if rows:
        yield batch(rows)
