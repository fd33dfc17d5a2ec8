"""Replay a stored table through a streaming job for backfills or testing."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlift.streaming.job import StreamJob


def replay(
    df: DataFrame, sequence_col: str, job: StreamJob, n_batches: int = 3
) -> DataFrame:
    """Replay all rows in batches of ascending ``sequence_col`` and return the job's result.

    Batches are written as files to the job's ``inbox`` directory. For each batch, the job resumes
    from its checkpoint, processes the batch and stops.
    """
    input_path = job.out.path_of("inbox")
    for batch in split_in_order(df, sequence_col, n_batches):
        batch.write.parquet(input_path, mode="append")
        job.catch_up(df.sparkSession.readStream.schema(df.schema).parquet(input_path))
    return job.result()


def split_in_order(df: DataFrame, sequence_col: str, n_parts: int) -> list[DataFrame]:
    """Split into at most ``n_parts`` similarly sized ranges of a non-null integer column."""
    quantiles = [i / n_parts for i in range(1, n_parts)]
    bounds = sorted(
        {int(bound) for bound in df.approxQuantile(sequence_col, quantiles, 0.01)}
    )
    if not bounds:
        return [df]
    key = F.col(sequence_col)
    inner_ranges = ((key > low) & (key <= high) for low, high in pairwise(bounds))
    return [
        df.filter(predicate)
        for predicate in (key <= bounds[0], *inner_ranges, key > bounds[-1])
    ]
