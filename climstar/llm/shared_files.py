"""Binary files that tasks write to and read from shared storage.

Paths are URIs that Arrow's file systems open (local mounts, HDFS, S3, GCS).
Every attempt of a task writes a file name of its own and hands the name on as a
row, so files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark import TaskContext


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """A new file below ``folder`` for the running task: its URI and an open stream."""
    uri = f"{folder.rstrip('/')}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
    system, path = FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_file(uri: str) -> NativeFile:
    """A seekable stream over a stored file."""
    system, path = FileSystem.from_uri(uri)
    return system.open_input_file(path)
