"""Direct file I/O on shared storage, for files that need exact names, which Spark's writers do not support."""

import os
import re
import uuid
from collections.abc import Iterable
from urllib.parse import quote, urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

# Maps Hadoop object store URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_WRITE_BUFFER_BYTES = 1 << 16


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` that Spark uses for ``path`` and the corresponding Hadoop ``Path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and host Spark would use, so that tasks resolve it to the same location."""
    hadoop_fs, jvm_path = hadoop_path(spark, path)
    return hadoop_fs.makeQualified(jvm_path).toString()


def get_filesystem_root(spark: SparkSession, path: str) -> str:
    """Return the scheme and host of the fully qualified ``path``, with a trailing slash."""
    return re.match(r"[^:]+:(//[^/]*)?", qualify_path(spark, path))[0] + "/"


class Folder:
    """A folder identified by a fully qualified path. Its methods take paths relative to the folder."""

    def __init__(self, location: str):
        self._location = location
        scheme, _, rest = location.partition(":")
        if scheme == "file":
            self._files = fs.LocalFileSystem()
            self._base = "/" + rest.lstrip("/")
        else:
            host = f"//{urlsplit(location).netloc}"
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{host}{quote(rest.removeprefix(host))}"
            self._files, self._base = fs.FileSystem.from_uri(uri)

    def entries(self, path: str = "") -> list[fs.FileInfo]:
        """List the contents of a subfolder, or return an empty list if it does not exist."""
        return self._files.get_file_info(
            fs.FileSelector(self._full(path), allow_not_found=True)
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._files.get_file_info(self._full(path)).type != fs.FileType.NotFound

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._files.get_file_info(self._full(path)).size or 0

    def stamp(self, path: str) -> str:
        """Return a fingerprint of the file's size and modification time, for change detection."""
        info = self._files.get_file_info(self._full(path))
        return f"{info.size} bytes at {info.mtime_ns}"

    def open(self, path: str) -> NativeFile:
        """Open a file for random-access reading."""
        return self._files.open_input_file(self._full(path))

    def read(self, path: str) -> bytes:
        """Read a small file fully into memory."""
        with self.open(path) as stream:
            return stream.read()

    def create(self, path: str) -> None:
        """Create a subfolder and its parents if they do not exist."""
        self._files.create_dir(self._full(path))

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write a file atomically by writing a hidden temporary file and renaming it.

        Readers never see a partial file, and retried or speculative tasks cannot interleave their writes.
        """
        self._files.move(self._draft(path, chunks), self._full(path))

    def write_new(self, spark: SparkSession, path: str, content: bytes) -> None:
        """Create a file atomically, or raise ``FileExistsError``. If writers race for a path, only one succeeds.

        Exclusive creation uses a hard link on mounted file systems and Hadoop's non-overwriting rename elsewhere.
        """
        temp_path = self._draft(path, [content])
        if isinstance(self._files, fs.LocalFileSystem):
            try:
                os.link(temp_path, self._full(path))
            finally:
                self._files.delete_file(temp_path)
            return
        hadoop = spark._jvm.org.apache.hadoop.fs
        target = hadoop.Path(f"{self._location}/{path}")
        context = hadoop.FileContext.getFileContext(
            target.toUri(), spark._jsc.hadoopConfiguration()
        )
        no_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
        try:
            context.rename(
                hadoop.Path(target.getParent(), temp_path.rpartition("/")[2]),
                target,
                no_options,
            )
        except Py4JJavaError as error:
            if self.exists(path):
                raise FileExistsError(path) from error
            raise

    def _draft(self, path: str, chunks: Iterable[bytes]) -> str:
        folder, _, name = self._full(path).rpartition("/")
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        with self._files.open_output_stream(
            temp_path, buffer_size=_WRITE_BUFFER_BYTES
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        return temp_path

    def _full(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError(f"The path {path} leads out of {self._base}.")
        return f"{self._base.rstrip('/')}/{path}" if path else self._base
