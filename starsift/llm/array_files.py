"""Files of named arrays that tasks write to a shared folder and map into memory from there.

The folder is a URI that PyArrow can open: a mounted file system, HDFS or an object store. Only
mounted files can be mapped; others are read whole.
"""

import json
import uuid
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from starsift.scratch import eager_shuffle_cleanup

_ALIGNMENT = 8


def write_shards(
    rows: DataFrame,
    n_shards: int,
    to_arrays: Callable[[pa.Table], Mapping[str, np.ndarray]],
    folder: str,
) -> None:
    """Write the file `folder/<shard>` from the rows of each `shard`, even if it has none."""

    def write(number: pa.Table, own_rows: pa.Table) -> pa.Table:
        write_arrays(f"{folder}/{number['id'][0].as_py()}", to_arrays(own_rows))
        return number

    numbers = rows.sparkSession.range(n_shards).groupBy("id")
    with eager_shuffle_cleanup(rows.sparkSession):
        numbers.cogroup(rows.groupBy("shard")).applyInArrow(write, "id long").count()


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write under a temporary name and rename, so that retried and duplicate tasks do no harm."""
    system, path = _resolve_filesystem(uri)
    system.create_dir(path.rpartition("/")[0])
    layout = json.dumps(
        {name: [a.dtype.str, len(a)] for name, a in arrays.items()}
    ).encode()
    parts = [
        len(layout).to_bytes(_ALIGNMENT),
        layout,
        *(a.tobytes() for a in arrays.values()),
    ]
    attempt = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(attempt, compression=None) as stream:
        for part in parts:
            stream.write(part.ljust(_aligned_size(len(part))))
    system.move(attempt, path)


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """Read-only views of a file's arrays."""
    system, path = _resolve_filesystem(uri)
    open_file = (
        pa.memory_map
        if isinstance(system, fs.LocalFileSystem)
        else system.open_input_file
    )
    with open_file(path) as file:
        content = file.read_buffer()
    end = _ALIGNMENT + int.from_bytes(content[:_ALIGNMENT].to_pybytes())
    arrays = {}
    for name, (dtype, size) in json.loads(content[_ALIGNMENT:end].to_pybytes()).items():
        arrays[name] = np.frombuffer(content, dtype, size, _aligned_size(end))
        end = _aligned_size(end) + arrays[name].nbytes
    return arrays


def _aligned_size(size: int) -> int:
    return size + -size % _ALIGNMENT


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
