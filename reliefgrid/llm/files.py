"""Binary files on shared storage, written by one task and memory-mapped by the others."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from reliefgrid.workspace import resolve_arrow_path


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries are safe."""
    file_system, path = resolve_arrow_path(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.unfinished"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path) as sink:
        yield sink
    file_system.move(temp_path, path)


def read_mapped_batches(uri: str) -> list[pa.RecordBatch]:
    """Read an Arrow stream file as views of a memory map, or of a single download if remote."""
    file_system, path = resolve_arrow_path(uri)
    is_local = file_system.type_name == "local"
    with (
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    ) as source:
        return list(pa.ipc.open_stream(source.read_buffer()))


def save_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named one-dimensional arrays to a single file."""
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array)
        for array in arrays.values()
    ]
    batch = pa.record_batch(columns, list(arrays))
    with new_file(uri) as sink, pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return read-only views of the arrays written by ``save_arrays``."""
    (batch,) = read_mapped_batches(uri)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
