"""Run files: logs written as one file per signal and drive.

A drive (a *run*) writes one CSV per signal, named
``<run>_CAN_Messages_<signal>.csv``.  Once loaded, every row carries its
``file_name``; the run is the part of the name before ``_CAN_Messages``.
Files are paired by that run name, never by their position in a listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RUN_MARKER = "_CAN_Messages"


class RunPairingError(ValueError):
    """Raised when signal files and status files do not pair up one to one."""


def run_of(file_name: Column | str) -> Column:
    """The run of a log file: its name up to the first ``_CAN_Messages``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, RUN_MARKER, 1)


def files_with_suffix(df: DataFrame, suffix: str, file_col: str = "file_name") -> DataFrame:
    """Rows of files whose name ends in ``suffix`` (exact, case-sensitive), with their run."""
    return df.where(F.col(file_col).endswith(suffix)).withColumn("run", run_of(file_col))


def read_run_csvs(spark: SparkSession, pattern: str, schema: StructType | str) -> DataFrame:
    """Read every CSV matching a glob as one table, one run per file.

    Each row gets ``file_name`` (the base name of its file) and ``run``.  The
    schema is given, not inferred, so the scan needs no extra pass.
    """
    df = spark.read.csv(pattern, header=True, schema=schema)
    return df.withColumn("file_name", F.col("_metadata.file_name")).withColumn(
        "run", run_of("file_name")
    )


def pair_runs(signal: DataFrame, status: DataFrame, file_col: str = "file_name") -> DataFrame:
    """One row per run found in either input: run, speed_file, status_file, paired.

    Both inputs need ``run`` and ``file_col``.  The aggregation is partial
    on the map side, so each task sends one row per run it saw, whatever the
    number of log rows per file.
    """
    # Each task first hashes its rows down to distinct names; the least text of all log rows would be found by sorting them.
    names = lambda rows: rows.select("run", file_col).distinct().repartition("run").groupBy("run")
    left = names(signal).agg(F.min(file_col).alias("speed_file"))
    right = names(status).agg(F.min(file_col).alias("status_file"))
    return left.join(right, "run", "full").withColumn(
        "paired", F.col("speed_file").isNotNull() & F.col("status_file").isNotNull()
    )


def check_pairing(pairs: DataFrame, on_orphans: str = "fail") -> DataFrame:
    """Validate a pairing table; return the orphan runs.

    ``on_orphans``: ``"fail"`` raises :class:`RunPairingError` when any run
    lacks one of its two files; ``"skip"`` returns the orphans so the caller
    can report them and carry on with the paired runs.
    """
    if on_orphans not in ("fail", "skip"):
        raise ValueError("on_orphans must be 'fail' or 'skip'")
    orphans = pairs.where(~F.col("paired"))
    if on_orphans == "fail":
        sample = orphans.select("run").limit(5).collect()
        if sample:
            names = ", ".join(r["run"] for r in sample)
            raise RunPairingError(f"runs without a matching file: {names}")
    return orphans


def read_run_tables(spark: SparkSession, paths: list[str], fmt: str = "parquet", schema: StructType | str | None = None) -> DataFrame:
    """Read several run result tables (one per run or per job) as one table, keeping repeated rows.

    Columns are matched by name; a column missing from some tables is NULL there.
    """
    frames = []
    for p in paths:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        if fmt == "csv":
            reader = reader.option("header", True)
        frames.append(reader.load(p))
    if not frames:
        raise ValueError("no run tables given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
