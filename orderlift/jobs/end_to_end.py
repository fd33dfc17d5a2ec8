"""Resumable end-to-end job that runs ingestion followed by analysis."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from orderlift.experiment import JANUARY_OFFER, Experiment
from orderlift.jobs.analysis import analyse
from orderlift.jobs.folder import JobFolder, compute_run_id
from orderlift.jobs.ingest import ingest_delivery


def run_pipeline(
    files: DataFrame,
    out_dir: str,
    load_date: date,
    experiment: Experiment = JANUARY_OFFER,
    reports: Collection[str] = (),
    listing: DataFrame | None = None,
) -> DataFrame:
    """Ingest and analyse the delivered files and return the saved ``verdict`` report.

    A rerun with the same files and settings reuses completed stages; changing either recomputes all
    of them. Files are fingerprinted from ``listing`` (paths, sizes and modification times) if it is
    provided, and from their contents otherwise.
    """
    run_id = compute_run_id(
        files if listing is None else listing, load_date, experiment
    )
    store = JobFolder(files.sparkSession, out_dir, run_id)
    ingest_delivery(files, store, load_date)
    return analyse(store, experiment, reports)
