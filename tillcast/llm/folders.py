"""File I/O on shared storage for executor tasks, which cannot access Spark's own file systems."""

import os
import posixpath
import shutil
import tempfile
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs


class Folder:
    """A directory identified by a local path or a URI on any file system that pyarrow supports."""

    def __init__(self, location: str):
        uri = urlparse(location)
        if uri.scheme in ("", "file"):
            self.system = fs.LocalFileSystem()
            self.path = os.path.abspath(uri.path if uri.scheme else location)
        else:
            self.system, self.path = fs.FileSystem.from_uri(
                location.replace("s3a://", "s3://", 1)
            )

    def holds(self, name: str) -> bool:
        return (
            self.system.get_file_info(f"{self.path}/{name}").type
            != fs.FileType.NotFound
        )

    def create(self, name: str) -> pa.NativeFile:
        self.system.create_dir(posixpath.dirname(f"{self.path}/{name}"))
        return self.system.open_output_stream(f"{self.path}/{name}", compression=None)

    def open(self, name: str) -> pa.NativeFile:
        return self.system.open_input_file(f"{self.path}/{name}")

    def write(self, name: str, content: bytes) -> None:
        with self.create(name) as stream:
            stream.write(content)

    def read(self, name: str) -> bytes:
        with self.open(name) as file:
            return file.read()

    def mapped(self, name: str) -> pa.Buffer:
        """Return a file as a memory-mapped buffer. Remote files are first copied to local disk."""
        if isinstance(self.system, fs.LocalFileSystem):
            return _memory_map_file(f"{self.path}/{name}")
        with self.open(name) as file, tempfile.NamedTemporaryFile() as local_copy:
            shutil.copyfileobj(file, local_copy)
            local_copy.flush()
            return _memory_map_file(local_copy.name)


def _memory_map_file(path: str) -> pa.Buffer:
    with pa.memory_map(path) as file:
        return file.read_buffer()
