"""Find the minimal sets of columns that identify a row."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Standard error of the estimates that rule sets out, and how many of them a set may fall short of the row count.
ERROR, SLACK = 0.02, 6


def minimal_keys(table: DataFrame, folder: str) -> tuple[int, list[tuple[str, ...]]]:
    """The number of distinct rows, and every minimal key over the columns without nulls, each sorted by name.

    Sets are searched by size; those that hold a known key are never looked at. One scan estimates the distinct
    values of all sets of a size, map-side; only sets that come near the row count are checked exactly. If such a set is
    no key, few rows share its values, and larger sets that hold it are checked among these rows alone.
    A table without a key gives no set.
    """
    spark = table.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    # Texts are compared by their digests, so long ones never leave the task that reads them.
    short = [F.unhex(F.md5(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in table.schema]
    rows = written(table.select(*short).distinct(), "distinct")
    n, *nulls = rows.agg(F.count("*"), *[F.count_if(F.col(c).isNull()) for c in rows.columns]).first()
    columns = sorted(c for c, missing in zip(rows.columns, nulls) if not missing)

    def repeated(among: DataFrame, some: tuple[str, ...]) -> DataFrame:
        """Values of ``some`` that several rows have."""
        return among.groupBy(*some).count().filter("count > 1").select(*some)

    if not n or not columns or not repeated(rows, tuple(columns)).isEmpty():
        return n, []
    keys: list[tuple[str, ...]] = []
    alike: dict[tuple[str, ...], DataFrame] = {}  # near keys, with the rows that share their values
    for size in range(1, len(columns) + 1):
        sets = [s for s in combinations(columns, size) if not any(set(k) <= set(s) for k in keys)]
        within = {s: next((rows for near, rows in alike.items() if set(near) <= set(s)), None) for s in sets}
        fresh = [s for s in sets if within[s] is None]
        keys += [s for s in sets if within[s] is not None and repeated(within[s], s).isEmpty()]
        found = rows.agg(*[F.approx_count_distinct(F.xxhash64(*s), ERROR) for s in fresh]).first() if fresh else []
        for some in [s for s, values in zip(fresh, found) if values >= n * (1 - SLACK * ERROR)]:
            values = written(repeated(rows, some), f"repeated/{'-'.join(some)}")
            if values.isEmpty():
                keys.append(some)
            else:
                alike[some] = written(rows.join(values, list(some), "left_semi").select(*columns), f"alike/{'-'.join(some)}")
    return n, keys
