"""File operations that Spark's readers do not cover, built on the Hadoop FileSystem API."""

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder, resolved as ``spark.read`` would resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def n_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, of_folders: bool = False) -> Iterator[str]:
        """Yield this folder's file names, or subfolder names, from a paginated listing."""
        if self._files.isDirectory(self._path):
            entries = self._files.listStatusIterator(self._path)
            while entries.hasNext():
                if (entry := entries.next()).isDirectory() == of_folders:
                    yield entry.getPath().getName()

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it on exit."""
        folder = Location(
            self._spark, f"{self.qualified()}/{prefix}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(folder._path)
        try:
            yield folder.qualified()
        finally:
            self._files.delete(folder._path, True)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, chunks: Iterable[str]) -> None:
        """Stream text ``chunks`` to a new file."""
        stream = self._files.create(self._path, False)
        try:
            for chunk in chunks:
                stream.write(chunk.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Create the file atomically. If it already exists, leave it unchanged and return False.

        Only one concurrent writer succeeds, because the final rename or link never overwrites.
        """
        temp_file = Location(
            self._spark, f"{self.qualified()}.{uuid.uuid4().hex}.draft"
        )
        temp_file.write_text([text])
        try:
            if not self.qualified().startswith("file:"):
                return self._files.rename(temp_file._path, self._path)
            # On a local file system a rename would overwrite the target, but a hard link does not.
            os.link(
                *(
                    location.qualified().removeprefix("file:")
                    for location in (temp_file, self)
                )
            )
            return True
        except FileExistsError:
            return False
        finally:
            self._files.delete(temp_file._path, False)
