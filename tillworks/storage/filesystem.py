"""File system utilities that complement Spark's readers and writers on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(location: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(location))


class FileSystem:
    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()
        self._own_folders: set[str] = set()

    def _resolve(self, location: str) -> tuple[JavaObject, JavaObject]:
        path = self._path(location)
        return path.getFileSystem(self._configuration), path

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def count(self, folder: str, pattern: str) -> int:
        """Count the entries in a folder that match a glob pattern. Return 0 if the folder does not exist."""
        fs, path = self._resolve(f"{escape_glob(folder)}/{pattern}")
        return len(fs.globStatus(path) or ())

    def size(self, folder: str) -> int:
        fs, path = self._resolve(folder)
        return fs.getContentSummary(path).getLength()

    def make_folder(self, location: str) -> None:
        fs, path = self._resolve(location)
        fs.mkdirs(path)

    def make_folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in `parent`. Only that folder is deleted when Spark exits."""
        folder = self.make_new_folder(parent, prefix)
        fs, path = self._resolve(folder)
        fs.deleteOnExit(path)
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder in `parent`. Only that folder is deleted when the context exits."""
        folder = self.make_new_folder(parent, prefix)
        try:
            yield folder
        finally:
            self.remove_if_own(folder)

    def make_new_folder(self, parent: str, prefix: str = "") -> str:
        """Create a uniquely named folder in `parent`."""
        folder = f"{parent.rstrip('/')}/{prefix}{uuid4().hex}"
        self.make_folder(folder)
        self._own_folders.add(folder)
        return folder

    def remove_if_own(self, folder: str) -> bool:
        """Delete a folder created by this instance. For any other path, do nothing and return False."""
        if folder not in self._own_folders:
            return False
        self._own_folders.remove(folder)
        fs, path = self._resolve(folder)
        return fs.delete(path, True)

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> bool:
        """Atomically create a text file. If it already exists, leave it unchanged and return False."""
        fs, path = self._resolve(location)
        temp_path = self._path(path.getParent(), f".draft-{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        created = not fs.exists(path) and fs.rename(temp_path, path)
        if not created:
            fs.delete(temp_path, False)
        return created
