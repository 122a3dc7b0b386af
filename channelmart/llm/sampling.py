"""Bounded-size sampling for fitting models and dictionaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame,
    max_rows: int,
    total_rows: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total_rows`` rows, selected and ordered by content hash.

    A pre-filter oversamples slightly, so that each task does not emit a full-size sample.
    ``transform`` runs on the filtered rows while they are still distributed, and must preserve
    the ``draw`` column.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / 2**53
    sampled = df.withColumn("draw", sample_key).filter(
        F.col("draw") * total_rows < 1.1 * max_rows + 50
    )
    return transform(sampled).orderBy("draw").limit(max_rows).drop("draw")
