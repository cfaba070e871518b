"""Session-level helpers: shared scratch folders and path checks.

Jobs that must materialize an intermediate (to cut lineage, or because the
job exists to write a table) write under the folder named by the
cluster setting ``spark.checkpoint.dir``.  That folder is shared by all
executors, so a lost executor never loses a written intermediate.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, or this session's own where none is configured.

    Spark puts a new subfolder into it for each session; tables written for later sessions
    must not lie there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # Unset in a single-machine session: every task runs on this machine,
        # so a new temporary folder serves.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # Unset on a cluster: fall back to the warehouse folder, the other
        # location a cluster names as shared storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_kiln_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *key_parts: object) -> str:
    """A stable folder for one job and one set of inputs and parameters.

    Re-running the same job on the same inputs finds the same folder, which
    lets jobs resume from a table they wrote before a failure.
    """
    digest = hashlib.sha1("|".join(map(str, key_parts)).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/kiln/{job}/{digest}"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/kiln/{job}/run-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on whatever file system it names."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder was fully written (its success marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest or a model description)."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def input_signature(spark: SparkSession, *dfs) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every file the given DataFrames read.

    Used to key written tables, so a table is reused only for unchanged inputs.
    """
    out = []
    for df in dfs:
        for path in sorted(df.inputFiles()):
            fs, p = _fs_path(spark, path)
            st = fs.getFileStatus(p)
            out.append((path, int(st.getLen()), int(st.getModificationTime())))
    return out


def materialized(spark: SparkSession, job: str, key_parts: tuple, build) -> str:
    """Folder of a table written once per job and input; ``build(path)`` writes it.

    The folder is keyed by ``key_parts`` (include :func:`input_signature` of
    the inputs), so a rerun on unchanged inputs, or a retry after a lost
    executor or driver, reuses the finished table instead of recomputing it.
    """
    path = job_folder(spark, job, *key_parts)
    if not table_complete(spark, f"{path}/_done"):
        build(path)
        spark.createDataFrame([(1,)], "done int").coalesce(1).write.mode("overwrite").parquet(f"{path}/_done")
    return path


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Jobs run NumPy kernels in pandas UDFs, which import this package on the
    executors.  Once per SparkContext the package is zipped, written under
    the shared checkpoint folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = f"{sc.applicationId}:{id(sc._jsc)}"
    if app in _SHIPPED:
        return
    import io
    import os
    import zipfile

    here = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(here)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(here):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, base))
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:16]
    path = f"{checkpoint_root(spark)}/kiln/_pyfiles/{digest}/kiln.zip"
    if not path_exists(spark, path):
        fs, p = _fs_path(spark, path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(path)
    _SHIPPED.add(app)


def frame_from_pandas(spark: SparkSession, pdf, schema: str):
    """A DataFrame from a pandas frame, sent to the JVM as Arrow batches (fast for large arrays)."""
    key = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        return spark.createDataFrame(pdf, schema)
    finally:
        spark.conf.set(key, before)
