"""Writers for derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workpulse.session import scratch_path


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a table, replacing what an earlier run wrote at ``path``.

    CSV is written headed, as the original reports are; Parquet keeps types.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)
    return path


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Replace the versioned table at ``path`` and return the new version.

    The new version is written beside the old one and counts only once it is complete, so a
    crash leaves the table as it was. ``df`` may read the table itself. Old versions are kept.
    """
    number = max(_versions(df.sparkSession, path, complete=False), default=0) + 1
    df.write.parquet(f"{path}/version-{number:08d}")
    return read_version(df.sparkSession, path)


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of the table at ``path``; FileNotFoundError when there is none."""
    versions = _versions(spark, path, complete=True)
    if not versions:
        raise FileNotFoundError(f"No complete version of a table under {path}")
    return spark.read.parquet(f"{path}/version-{max(versions):08d}")


def _versions(spark: SparkSession, path: str, complete: bool) -> list[int]:
    """Numbers of the versions at ``path``; Spark marks a version as complete with an empty file."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    pattern = f"version-*{'/_SUCCESS' if complete else ''}"
    found = files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(root, pattern)) or []
    folders = (f.getPath().getParent() if complete else f.getPath() for f in found)
    return [int(folder.getName().removeprefix("version-")) for folder in folders]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared scratch folder and read it back.

    Later steps start from files that outlive any executor, and joins see the table's true size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
