"""Folder checks on the cluster's file system (local, HDFS or object stores) through Hadoop's API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system serving ``path`` and the path object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, p = file_system(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def finished_subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the subfolders of ``path`` starting with ``prefix`` that hold a ``_SUCCESS`` marker."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            names.append(name)
    return sorted(names)


__all__ = ["is_folder", "finished_subfolders"]
