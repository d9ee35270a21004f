"""Names in a folder of any file system that Spark reads."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path):
    return path.getFileSystem(spark._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders there; none if the folder doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = _file_system(spark, path)
    return [entry.getPath().getName() for entry in system.listStatus(path)] if system.exists(path) else []


def publish_text(spark: SparkSession, file: str, text: str) -> None:
    """Writes a small file that readers see whole or not at all: it is renamed once written."""
    hidden = spark._jvm.org.apache.hadoop.fs.Path(f"{os.path.dirname(file)}/.{os.path.basename(file)}")
    path = spark._jvm.org.apache.hadoop.fs.Path(file)
    system = _file_system(spark, path)
    out = system.create(hidden, True)
    try:
        out.write(text.encode())
    finally:
        out.close()
    if not system.rename(hidden, path):
        raise FileExistsError(f"{file} was written by another job")


def read_text(spark: SparkSession, file: str) -> str:
    path = spark._jvm.org.apache.hadoop.fs.Path(file)
    stream = _file_system(spark, path).open(path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def state_of(spark: SparkSession, tables: list[str]) -> str:
    """A short name for what the tables hold now: it changes with any file's name, size or time."""
    digest = hashlib.sha256()
    for table in tables:
        path = spark._jvm.org.apache.hadoop.fs.Path(table)
        files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True)
        found = []
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        digest.update("\n".join(sorted(found)).encode())
    return digest.hexdigest()[:16]
