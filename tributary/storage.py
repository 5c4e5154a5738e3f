"""File access through Spark where a session is available, and through Arrow on workers."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession


class SparkFolder:
    """A directory of small files on any file system that Spark is configured to access."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = str(root)
        self._fs = self._path(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str) -> Any:
        return self._hadoop_path(f"{self._root}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, so that workers resolve the same location as Spark."""
        return self._fs.makeQualified(self._hadoop_path(self._root)).toString()

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._path(name))

    def names(self, folder: str) -> list[str]:
        path = self._path(folder)
        entries = self._fs.listStatus(path) if self._fs.exists(path) else ()
        return [entry.getPath().getName() for entry in entries]

    def size(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def read(self, name: str) -> str:
        with closing(self._fs.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        final_path = self._path(name)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(
                f"Another writer has already published {self._root}/{name}"
            )


class ScratchFolder(SparkFolder):
    """A uniquely named temporary directory under ``parent``, isolated from other writers."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, generate_unique_path(parent))

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path(self._root), True)


def generate_unique_path(parent: str) -> str:
    return f"{parent.rstrip('/')}/tributary-{uuid.uuid4().hex}"


def open_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a :attr:`SparkFolder.uri` to an Arrow file system and path.

    A path without a scheme is rejected as ambiguous: Spark would resolve it against the cluster's
    default file system, and a worker against its local disk.
    """
    scheme, separator, path = uri.partition(":/")
    if not separator:
        raise ValueError(
            f"{uri} names no file system; pass SparkFolder(spark, path).uri"
        )
    if scheme == "file":
        return LocalFileSystem(), "/" + path.lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def drafted(files: FileSystem, path: str) -> Iterator[NativeFile]:
    """Yield a stream to a temporary file that is renamed to ``path`` if the block succeeds.

    Readers, retried tasks and speculative tasks therefore never see a partially written file.
    """
    folder, name = posixpath.split(path)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    files.create_dir(folder)
    with files.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    files.move(temp_path, path)


def write_file_atomically(files: FileSystem, path: str, content: bytes) -> None:
    """Write ``content`` to ``path`` atomically via a temporary file."""
    with drafted(files, path) as stream:
        stream.write(content)


def read_file_if_exists(files: FileSystem, path: str) -> bytes | None:
    """Return the file's content, or ``None`` if it does not exist."""
    if files.get_file_info(path).type == FileType.NotFound:
        return None
    with files.open_input_stream(path, compression=None) as stream:
        return stream.read()
