"""Write rows as files from the executors, to any file system that they share.

Folders may be plain paths or URIs (``file:``, ``hdfs:``, ``s3:``, ``gs:``, ``abfss:``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from kiln.session import ship_library


def write_files(df: DataFrame, folder: str) -> DataFrame:
    """Write ``content`` of each row to the file ``name`` in ``folder``; lazily, as the result is read.

    The result has the other columns, ``path`` and ``n_bytes``.  A task writes to a staging folder of
    its own and moves its files into place once all are complete, so a task that fails leaves
    nothing, and one that runs twice replaces its files by equal ones.
    """
    ship_library(df.sparkSession)
    kept = [f for f in df.schema.fields if f.name != "content"]
    schema = StructType([*kept, StructField("path", StringType()), StructField("n_bytes", LongType())])
    arrow = to_arrow_schema(schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(folder)
        staging, written = f"{root}/_staging-{uuid.uuid4().hex}", []
        filesystem.create_dir(staging, recursive=True)
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    content = row.pop("content") or b""
                    with filesystem.open_output_stream(f"{staging}/{len(written)}", compression=None) as out:
                        out.write(content)
                    written.append(row | {"path": f"{folder}/{row['name']}", "n_bytes": len(content)})
            for i, row in enumerate(written):
                if "/" in row["name"]:
                    filesystem.create_dir(f"{root}/{row['name'].rsplit('/', 1)[0]}", recursive=True)
                filesystem.move(f"{staging}/{i}", f"{root}/{row['name']}")
        finally:
            filesystem.delete_dir(staging)
        yield pa.RecordBatch.from_pylist(written, arrow)

    return df.mapInArrow(write, schema)
