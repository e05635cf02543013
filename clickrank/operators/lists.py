"""Per-key lists of codes, joined into one text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_lists(pairs: DataFrame, key: str, code: str, out: str, sep: str = ",") -> DataFrame:
    """One row per ``key`` with its non-NULL ``code`` values joined by ``sep``.

    Codes are sorted numerically and repeats are kept: codes 10, 2, 2 give
    '2,2,10'.  A key whose codes are all NULL gets no row.
    """
    return (
        pairs.where(F.col(code).isNotNull())
        .groupBy(key)
        .agg(F.array_join(F.array_sort(F.collect_list(F.col(code).cast("long"))).cast("array<string>"), sep).alias(out))
    )
