"""Named numpy arrays in one file of a shared folder, memory-mapped by the tasks that read them."""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession

from ledgerflow.session import work_root


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """The URI of a new folder below the session's checkpoint folder, which all executors reach."""
    work_root(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/{purpose}-{uuid.uuid4().hex[:12]}"


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def write_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write a file that appears whole or not at all, so a repeated task attempt does no harm."""
    store, path = _resolve(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    names = [f"{name}:{a.dtype.str}" for name, a in arrays.items()]
    row = pa.record_batch([pa.array([np.ascontiguousarray(a).tobytes()], pa.large_binary()) for a in arrays.values()],
                          names)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out, pa.ipc.new_file(out, row.schema) as writer:
        writer.write_batch(row)
    store.move(part, path)


def read_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory where the folder is mounted, else read whole."""
    store, path = _resolve(uri)
    local = isinstance(store, fs.LocalFileSystem)
    source = pa.memory_map(path) if local else pa.BufferReader(store.open_input_file(path).read_buffer())
    row = pa.ipc.open_file(source).get_batch(0)
    found = {}
    for name, column in zip(row.schema.names, row.columns):
        name, _, kind = name.partition(":")
        # The column's own buffer stays mapped; taking its only value would copy it.
        size = pc.binary_length(column)[0].as_py()
        found[name] = np.frombuffer(column.buffers()[2].slice(0, size), kind) if size else np.zeros(0, kind)
    return found
