"""Intermediate tables on shared storage.

A saved table cuts the lineage: a lost executor repeats the tasks that read it, not the
steps before it, and a later step always sees the same rows in the same files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pipecheck.config import run_folder


def save(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet into a new folder of the shared root and read it back.

    ``gzip`` suits tables that are large beside the input. ``zstd`` does not: each file that it
    writes holds native memory of the executor until the next garbage collection.
    """
    path = f"{run_folder(df.sparkSession, label)}/table"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> list[str]:
    """Columns of ``df`` other than ``names``, compared as Spark does, without case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def slices(batch: pa.RecordBatch, text: int, rows: int, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a part has ``rows`` rows at most, and few when the texts in column ``text`` are long."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + size))))
        yield batch.slice(start, stop - start)
        start = stop
