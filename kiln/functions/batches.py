"""Large values in small parts: an image is often many times as large once it is unpacked."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

ROWS_AT_A_TIME = 16
IMAGES_PER_TASK = 256


def few_per_task(images: DataFrame, key: Sequence[str]) -> DataFrame:
    """The same rows, dealt by their ``key`` to so many tasks that each has about ``IMAGES_PER_TASK``.

    Each Python step of a task holds a whole batch of its input, so the rows of a task bound that memory.
    """
    return images.repartition(max(1, -(-images.count() // IMAGES_PER_TASK)), *key)


def small_parts(batches: Iterator[pd.Series | pd.DataFrame | tuple[pd.Series, ...]]) -> Iterator:
    """The same rows, a few at a time, so that a task holds few unpacked values at once."""
    for batch in batches:
        rows = len(batch[0]) if isinstance(batch, tuple) else len(batch)
        for start in range(0, rows, ROWS_AT_A_TIME):
            part = slice(start, start + ROWS_AT_A_TIME)
            yield tuple(c.iloc[part] for c in batch) if isinstance(batch, tuple) else batch.iloc[part]
