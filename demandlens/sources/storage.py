"""Where jobs write their tables, and lineage cuts through shared storage.

Jobs that must publish tables (a typed sales table, a quarantine, a flagged
weeks table) write under an output root. The root is the caller's
``output_dir``, else the session setting ``spark.demandlens.output.dir``, else a
``demandlens`` folder in the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). Every run writes into a fresh sub-folder, so a job
never replaces a folder it did not create in the same run.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "spark.demandlens.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; an error when none is set."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    if output_dir:
        return output_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/demandlens"


def run_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """A new folder for one run of ``job``: ``<root>/<job>/<utc time>-<random>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark, output_dir)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_and_reread(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at a new ``path`` and returns the table read back.

    Reading back cuts the lineage: later steps start from the written files, so
    a lost executor costs a re-read, not a recomputation.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared checkpoint folder (never a node-local one)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _located(spark: SparkSession, path: str):
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(sc._jsc.hadoopConfiguration()), target


def write_marker(spark: SparkSession, path: str) -> None:
    """Creates an empty file, which readers either see or do not: the last step of a change made of several files."""
    files, target = _located(spark, path)
    files.create(target, False).close()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of what lies directly in a folder, by one listing that opens nothing; none if it does not exist."""
    files, target = _located(spark, folder)
    return sorted(entry.getPath().getName() for entry in files.listStatus(target)) if files.exists(target) else []
