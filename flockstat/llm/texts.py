"""Run a numpy measurement over the whole texts of a DataFrame, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from flockstat.llm.bytewords import pieces


def totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` per text, given each text's first item and the end."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def measure_texts(docs: DataFrame, text: str, fields: Sequence[StructField],
                  measure: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
                  keep: Sequence[str], keep_rows: str | None = None) -> DataFrame:
    """Add measured columns to ``docs``.

    ``measure(data, offsets)`` gets the UTF-8 bytes of some texts and their
    offsets, and returns one array per field with a value per text.  Of the
    input columns those named in ``keep`` stay; one that has a measured
    column's name is replaced.  ``keep_rows`` names a boolean measured column:
    only its true rows are returned, so a filter needs no second pass.
    """
    names = [f.name for f in fields]
    kept = [c for c in dict.fromkeys(keep) if c not in names]
    source = docs.select(*[docs[c] for c in kept], docs[text].cast("string").alias("text to measure"))
    schema = StructType([source.schema[c] for c in kept] + list(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = [measure(data, offsets) for _, _, data, offsets in pieces(batch.column(len(kept)))]
            measured = [pa.array(np.concatenate(columns)) for columns in zip(*parts)]
            out = pa.RecordBatch.from_arrays(batch.columns[:len(kept)] + measured, names=kept + names)
            yield out if keep_rows is None else out.filter(out.column(keep_rows))

    return source.mapInArrow(run, schema)
