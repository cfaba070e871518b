"""Caller-supplied functions applied lazily to every record or batch of a table.

A chain of functions runs inside one ``mapInPandas`` stage, so nothing is
computed until an action, no data is shuffled and each Arrow batch passes
through the whole chain at once.  Record functions take and return a dict
of one row; batch functions take and return a pandas DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

RecordFn = Callable[[dict], dict]
BatchFn = Callable[[pd.DataFrame], pd.DataFrame]


def per_record(fn: RecordFn) -> BatchFn:
    """Lift a function of one row (a dict) to a function of a batch."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = [fn(r) for r in pdf.to_dict("records")]
        return pd.DataFrame(rows) if rows else pdf.iloc[0:0]

    return run


def compose(fns: Sequence[BatchFn]) -> BatchFn:
    """One batch function applying ``fns`` left to right."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        for f in fns:
            pdf = f(pdf)
        return pdf

    return run


def apply_chain(df: DataFrame, fns: Sequence[BatchFn], schema: StructType | str) -> DataFrame:
    """Lazily apply the batch functions ``fns`` in order; ``schema`` is the result's schema."""
    chain = compose(list(fns))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield chain(pdf)

    return df.mapInPandas(run, schema)
