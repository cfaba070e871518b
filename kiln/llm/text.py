"""Column expressions and small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import session

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """Words between ASCII white space; an empty array for null, empty or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet, so that added columns never clash."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_table(spark: SparkSession, df: DataFrame, job: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage with files that outlive any executor.  The write's shuffle files go as
    soon as it ends, since nothing reads them again.  ``settings`` hold for this write only.
    """
    path = session.fresh_folder(spark, job)
    settings = {SHUFFLE_CLEANUP: "true"} | (settings or {})
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
    return spark.read.schema(df.schema).parquet(path)
