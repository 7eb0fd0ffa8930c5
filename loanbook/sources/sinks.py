"""Writers for the job outputs and their audit counts.

Counts are taken with ``DataFrame.observe`` on the write itself, so each
output is computed once and its count is exactly the rows written -- no
second scan and no second run of the joins.
"""

from __future__ import annotations

import os
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.sources.readers import CSV_TEXT_OPTIONS
from loanbook.sources.workspace import new_work_dir


def in_even_files(df: DataFrame, files: int) -> DataFrame:
    """The rows of ``df`` in ``files`` partitions whose sizes differ by one row at most.

    Dealing rows out task by task would leave files uneven when many tasks
    hold few rows each.  So the rows are written once; every row then has a
    fixed place, and a row's number among all rows decides its file.  With
    fewer rows than ``files`` there is one file per row.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, "even-files")
    df.write.parquet(folder)
    written = spark.read.schema(df.schema).parquet(folder)
    files = max(1, min(files, written.count()))
    name = F.col("_metadata.file_path").alias("__file")
    # One small row per file that the write above made, fewer than the tasks that Spark kept track of for it.
    starts = written.groupBy(name).count().select("__file", (F.sum("count").over(Window.orderBy("__file")) - F.col("count")).alias("__start"))
    placed = written.select("*", name, F.col("_metadata.row_index").alias("__row")).join(F.broadcast(starts), "__file")
    number = ((F.col("__start") + F.col("__row")) % files).cast("int")
    return placed.repartitionById(files, number).select(*df.columns)


def _spread(df: DataFrame, files: int | None) -> DataFrame:
    """Optionally give a write a fixed number of evenly filled files."""
    return df if not files else in_even_files(df, files)


def _group_by_partition_values(df: DataFrame, partition_by) -> DataFrame:
    """Gather rows of the same output partition values before a partitioned write.

    Without it every task writes one file per value it holds, so a history
    of many dates written from many tasks becomes tasks x dates small files.
    The rebalance hint shuffles by the partition values; adaptive execution
    then coalesces small values and splits large ones to the advisory
    partition size, so files come out near that size and no task receives a
    whole large date.  Without adaptive execution a value would land in one
    task, so the rows are written as they are.
    """
    if not partition_by:
        return df
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() != "true":
        return df
    return df.hint("rebalance", *partition_by)


# Partition values whose files a task keeps open at once when rows are not gathered; with more values it sorts the rest.
OPEN_FILES = 64


def _prepared(df: DataFrame, partitions: int | None, partition_by, gather: bool) -> DataFrame:
    return _spread(_group_by_partition_values(df, partition_by) if gather else df, partitions)


def _writing(df: DataFrame, gather: bool):
    """Session options of a write: rows that are not gathered go straight to the files of their values, unsorted."""
    return nullcontext() if gather else session_conf(df.sparkSession, spark__sql__maxConcurrentOutputFileWriters=str(OPEN_FILES))


def observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter that fills in when an action runs on it."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_count(obs: Observation) -> int:
    return int(obs.get["rows"])


def write_csv(df: DataFrame, path: str, partitions: int | None = None, partition_by=None,
              mode: str = "overwrite", gather: bool = True, compression: str = "none") -> int:
    """Replace ``path`` with headered CSV; keeps leading and trailing spaces.

    Returns the number of rows written.  ``gather`` as in ``write_parquet``.
    """
    df, obs = observed(_prepared(df, partitions, partition_by, gather), f"csv:{path}")
    writer = df.write.mode(mode).options(**CSV_TEXT_OPTIONS).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _writing(df, gather):
        writer.csv(path)
    return observed_count(obs)


@contextmanager
def session_conf(spark: SparkSession, **settings):
    """Set session options for the duration of a block, then restore them."""
    old = {}
    for k, v in settings.items():
        key = k.replace("__", ".")
        old[key] = spark.conf.get(key, None)
        spark.conf.set(key, v)
    try:
        yield
    finally:
        for key, v in old.items():
            if v is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, v)


def write_parquet(df: DataFrame, path: str, partitions: int | None = None, partition_by=None,
                  mode: str = "overwrite", legacy_format: bool = True, gather: bool = True) -> int:
    """Replace ``path`` with Parquet; returns the number of rows written.

    ``legacy_format`` stores decimals as fixed-length byte arrays, the layout
    older Hive and Impala readers of the report expect.  A partitioned write
    gathers rows by their partition values first, which shuffles every row.
    With ``gather`` false each task writes its own file per value: right for
    large outputs of few values, whose tasks hold many rows of each.
    """
    spark = df.sparkSession
    df, obs = observed(_prepared(df, partitions, partition_by, gather), f"parquet:{path}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _writing(df, gather), session_conf(spark, spark__sql__parquet__writeLegacyFormat=str(legacy_format).lower()):
        writer.parquet(path)
    return observed_count(obs)


def write_count_file(spark: SparkSession, path: str, *values) -> None:
    """Replace ``path`` with one text line ``[v1,v2,...]``."""
    line = "[" + ",".join("" if v is None else str(v) for v in values) + "]"
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_count_file(spark: SparkSession, path: str) -> list[str]:
    """Values of a one-line count file, as text."""
    rows = spark.read.text(path).collect()
    if len(rows) != 1:
        raise ValueError(f"count file {path} holds {len(rows)} lines, expected 1")
    return rows[0][0].strip().lstrip("[").rstrip("]").split(",")


def check_output_paths(outputs: dict[str, str], inputs: dict[str, str] | None = None) -> None:
    """Refuse outputs that equal or contain another output or any input.

    Replacing such an output would erase the other folder.
    """
    def norm(p: str) -> str:
        return os.path.normpath(p).rstrip("/") + "/"

    items = [(f"output {k}", norm(v)) for k, v in outputs.items()]
    others = items + [(f"input {k}", norm(v)) for k, v in (inputs or {}).items()]
    for name, p in items:
        for other, q in others:
            if other == name:
                continue
            if q.startswith(p):
                raise ValueError(f"{name} ({p}) equals or contains {other} ({q}); writing it would erase that")
