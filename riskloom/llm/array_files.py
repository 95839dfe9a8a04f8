"""Exchange named NumPy arrays between tasks through memory-mapped Arrow files in a shared directory."""

from __future__ import annotations

import uuid
from collections import OrderedDict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from riskloom.workspace import qualify_path, list_directory, resolve_output_dir

MAX_OPEN_FILES = 4096
MAX_FETCHED_BYTES = 256 << 20

Arrays = Mapping[str, np.ndarray]


class ArrayStore:
    """A directory of array files.

    Files on a mounted filesystem are memory-mapped, so pages load on demand and are shared by tasks on the same host.
    Files on other filesystems are downloaded in full and held in a size-bounded LRU cache.
    """

    def __init__(self, uri: str) -> None:
        self.uri = uri
        self._open: OrderedDict[str, tuple[Arrays, int]] = OrderedDict()
        self._fetched_bytes = 0

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, out_dir: str | None = None
    ) -> ArrayStore:
        """Create a store in `out_dir`, which must be empty. Defaults to a new path in the shared session directory."""
        path = resolve_output_dir(spark, name, out_dir)
        if list_directory(spark, path):
            raise FileExistsError(f"{path} is not empty.")
        return cls(qualify_path(spark, path))

    def __reduce__(self) -> tuple[type[ArrayStore], tuple[str]]:
        return type(self), (self.uri,)

    def write(self, name: str, arrays: Arrays) -> None:
        """Write a file atomically, so failed or duplicate task attempts are safe."""
        filesystem, directory = fs.FileSystem.from_uri(self.uri)
        filesystem.create_dir(directory)
        batch = pa.record_batch(
            {
                key: pa.LargeListArray.from_arrays([0, len(a)], a)
                for key, a in arrays.items()
            }
        )
        temp_path = f"{directory}/.{name}-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, f"{directory}/{name}.arrow")

    def read(self, name: str) -> Arrays:
        """Return a file's contents as read-only arrays."""
        if name not in self._open:
            while (
                len(self._open) >= MAX_OPEN_FILES
                or self._fetched_bytes > MAX_FETCHED_BYTES
            ):
                self._fetched_bytes -= self._open.popitem(last=False)[1][1]
            self._open[name] = self._load(name)
            self._fetched_bytes += self._open[name][1]
        self._open.move_to_end(name)
        return self._open[name][0]

    def _load(self, name: str) -> tuple[Arrays, int]:
        filesystem, path = fs.FileSystem.from_uri(f"{self.uri}/{name}.arrow")
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return {key: batch[key].values.to_numpy() for key in batch.schema.names}, (
            0 if is_local else batch.nbytes
        )
