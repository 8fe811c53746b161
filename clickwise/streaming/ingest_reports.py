"""Ingest and reporting side by side: one stream stores raw records in the lake,
a second one follows the lake's folders and keeps the four daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickwise.session import make_folder, scratch_dir
from clickwise.sources.lake import read_lake
from clickwise.sources.messages import stream_archived_messages
from clickwise.streaming.ingest import start_lake_ingest
from clickwise.streaming.reports import (
    read_daily_report_files,
    start_daily_report_stream,
    store_reports_csv,
    stream_lake,
)
from clickwise.streaming.triggers import AVAILABLE_NOW, HOURLY


def start_ingest_and_reports(
    records: DataFrame, lake_path: str, reports_path: str, checkpoints: str, trigger: str = HOURLY, **ingest_options
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both streams, each with a checkpoint of its own in ``checkpoints``.

    Reports are CSV files with a header in date folders.  Each trigger rewrites
    the days that gained events from the whole lake, so late events and
    repeated triggers leave the same files.  With ``AVAILABLE_NOW`` the reports
    start once the ingest is through, so that one run covers all its records.
    """
    spark = records.sparkSession
    make_folder(spark, lake_path)
    ingest = start_lake_ingest(records, lake_path, f"{checkpoints}/ingest", trigger, **ingest_options)
    if trigger == AVAILABLE_NOW:
        ingest.awaitTermination()
    reports = start_daily_report_stream(
        stream_lake(spark, lake_path), lambda: read_lake(spark, [lake_path]),
        reports_path, f"{checkpoints}/reports", trigger, store_reports_csv,
    )
    return ingest, reports


def run_ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived records into a new lake and return its daily reports."""
    base = scratch_dir(spark, "ingest_and_report")
    _, reports = start_ingest_and_reports(
        stream_archived_messages(spark, data_dir),
        f"{base}/lake", f"{base}/reports", f"{base}/checkpoints", AVAILABLE_NOW,
    )
    reports.awaitTermination()
    return read_daily_report_files(spark, f"{base}/reports")
