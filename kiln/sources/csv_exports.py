"""CSV exports whose files differ in column order: fields are matched by each file's own header.

Files are read line by line with Spark's text source, so one large file is shared by many tasks.  Lines end in
LF or CRLF; a quoted field may hold commas and doubled quotes, but no line breaks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from kiln.operators.ordering import join_small
from kiln.session import ship_library

HEADER_PIECE = 1 << 16
FIELD = ',("(?:[^"]|"")*"|[^,]*)'


def underscored(header: str) -> str:
    """``' Flow Bytes/s'`` as ``'flow_bytes_s'``: no outer white space, lower case, spaces and slashes as underscores."""
    return re.sub("[ /]", "_", header.strip().lower())


def first_line(path: str) -> str:
    """The first line of a file, read without the rest of it."""
    filesystem, inner = fs.FileSystem.from_uri(path)
    data = b""
    with filesystem.open_input_stream(inner, compression=None) as stream:
        while b"\n" not in data and (piece := stream.read(HEADER_PIECE)):
            data += piece
    return data.split(b"\n", 1)[0].decode("utf-8", "replace").removesuffix("\r")


def _headers(rename: Callable[[str], str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lines = [first_line(path) for path in frame["path"]]
            names = [[rename(n.strip('"')) for n in line.removeprefix("﻿").split(",")] for line in lines]
            yield pd.DataFrame({"path": frame["path"], "header": lines, "names": names})

    return run


def fields_of(line: Column) -> Column:
    """The fields of a CSV line as an array of strings, quotes removed."""
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1)),
        lambda x: F.when(x.startswith('"') & (F.length(x) > 1), F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x),
    )
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(line, ",", -1))


def read_exports(spark: SparkSession, pattern: str, rename: Callable[[str], str] = underscored) -> DataFrame:
    """``file_name, line, fields, names`` of every line below a header, without blank lines and repeated headers.

    ``names`` are the renamed columns of the line's file.  Header lines are read once per file.
    """
    ship_library(spark)
    paths = spark.read.format("binaryFile").load(pattern).select(F.col("_metadata.file_path").alias("path"))
    headers = paths.mapInPandas(_headers(rename), "path string, header string, names array<string>").persist()
    lines = spark.read.text(pattern, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.regexp_replace("value", "\r$", "").alias("line")
    )
    lines = join_small(lines.where(F.trim("line") != ""), headers, ["path"]).where(F.col("line") != F.col("header"))
    return lines.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "line", fields_of(F.col("line")).alias("fields"), "names")


def cell(name: str) -> Column:
    """The text of a column in a row of :func:`read_exports`; NULL where it is empty, cut off or not in the header."""
    return F.nullif(F.get("fields", (F.array_position("names", F.lit(name)) - 1).cast("int")), F.lit(""))


def typed_rows(exports: DataFrame, schema: StructType) -> DataFrame:
    """``file_name``, the columns of ``schema``, and ``line`` and ``reason`` where a line is bad.

    A line is bad when it has more or fewer fields than its header, or a cell that its column's type can't hold.
    """
    counts = F.when(F.size("fields") != F.size("names"), F.concat(F.size("fields"), F.lit(" fields instead of "), F.size("names")))
    texts = exports.select("file_name", "line", counts.alias("counts"), *[cell(f.name).alias(f"text_{i}") for i, f in enumerate(schema)])
    typed = texts.select("*", *[F.col(f"text_{i}").try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])
    misfits = [
        F.when(F.col(f"text_{i}").isNotNull() & F.col(f.name).isNull(), F.lit(f"not a value of column {f.name}"))
        for i, f in enumerate(schema) if not isinstance(f.dataType, StringType)
    ]
    row = F.struct("file_name", *schema.names, "line", F.coalesce("counts", *misfits).alias("reason"))
    # Unpacked from an array, as the optimizer would copy the parsing into every later use of a column.
    return typed.select(F.explode(F.array(row)).alias("row")).select("row.*")
