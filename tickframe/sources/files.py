"""Single files and folders, on whatever file system the session reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The path and its file system as Hadoop objects."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    location, system = _located(spark, path)
    return system.exists(location)


def is_file(spark: SparkSession, path: str) -> bool:
    location, system = _located(spark, path)
    return system.exists(location) and system.getFileStatus(location).isFile()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder.  Callers pass only what they made themselves in the same run."""
    location, system = _located(spark, path)
    system.delete(location, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None where there is none."""
    location, system = _located(spark, path)
    if not system.exists(location):
        return None
    stream = system.open(location)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a small file in the place of ``path`` in one step: readers see the old text or the new."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    target, system = _located(spark, path)
    draft = hadoop.Path(f"{path}.new")
    stream = system.create(draft, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    over = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    over[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(draft, target, over)
