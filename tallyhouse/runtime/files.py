"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import closing
from functools import cache

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk, accessed through a Spark session."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self.hadoop()
        return fs.exists(path)

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves identically in a catalog and from any working directory."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        jvm = self.spark._jvm
        # Concatenate the paths in the JVM so the listing takes one Py4J call instead of several per entry.
        paths = _get_jvm_callable(jvm, "org.apache.hadoop.fs.FileUtil", "stat2Paths")(
            fs.listStatus(path)
        )
        listing = _get_jvm_callable(
            jvm, "org.apache.commons.lang3.ArrayUtils", "toString"
        )(paths)[1:-1]
        return (
            sorted(f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:])
            if listing
            else []
        )

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        fs, path = self.hadoop()
        fs.mkdirs(path)
        return self

    def touch(self, name: str, text: str = "") -> None:
        """Create a small text file. Fails if the file already exists."""
        fs, path = (self / name).hadoop()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        fs, path = (self / name).hadoop()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def claim(self, target: Folder) -> bool:
        """Rename the folder to ``target`` unless it exists, and return whether the claim succeeded.

        The folder must be non-empty and uniquely named. Only one concurrent caller succeeds: file systems
        either reject a rename onto a non-empty folder or nest the source folder inside it.
        """
        fs, path = self.hadoop()
        target_path = target.hadoop()[1]
        if fs.exists(target_path):
            return False
        fs.mkdirs(target_path.getParent())
        return fs.rename(path, target_path) and not (target / path.getName()).exists()

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``."""
        fs, path = self.hadoop()
        if not fs.rename(path, target.hadoop()[1]):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def hadoop(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for the folder."""
        path = _get_jvm_callable(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            self.path
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@cache
def _get_jvm_callable(
    jvm: JVMView, class_name: str, method: str | None = None
) -> Callable:
    """Resolve a JVM constructor or static method. Cached because the lookup is slower than most file operations."""
    java_class = getattr(jvm, class_name)
    return getattr(java_class, method) if method else java_class
