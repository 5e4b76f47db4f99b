"""Store CSV exports: typed records, the quarantine, the ingest job and the combined report."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.plans.common import load_inputs
from salesgrid.plans.report import dense_report
from salesgrid.session import shared_dir
from salesgrid.sources.exports import (export_sales_lines, malformed_export_lines,
                                       parse_export_lines)
from salesgrid.sources.tables import read_export_lines


def export_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales records parsed from the store export lines, bound by header names."""
    return parse_export_lines(read_export_lines(spark, data_dir))


def export_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that are not records (blank, too few or too many fields)."""
    return malformed_export_lines(read_export_lines(spark, data_dir))


def weekly_report_with_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report over point-of-sale lines and export records together.

    Both feeds are typed to the same line shape and unioned before the
    eager aggregation, so the report plan is the same as for one feed.
    """
    inp = load_inputs(spark, data_dir)
    records = export_sales_lines(export_csv_ingest(spark, data_dir))
    return dense_report(inp, lines=inp.lines.unionByName(records))


def publish_report_with_exports(spark: SparkSession, data_dir: str, path: str) -> None:
    """Publish the two-feed report as series folders at ``path``, replacing earlier output."""
    from salesgrid.plans.publish import write_report
    write_report(weekly_report_with_exports(spark, data_dir), path, mode="overwrite")


# ------------------------------------------------------------------ ingest job

def committed_files(spark: SparkSession, ledger_path: str) -> DataFrame:
    """File names (and their run) already ingested, from the ledger table."""
    try:
        return spark.read.parquet(ledger_path).select("file_name", "run_id")
    except Exception as err:  # first run: no ledger yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], "file_name string, run_id string")
        raise


def ingest_exports(spark: SparkSession, lines: DataFrame, target: str) -> str:
    """Append new export files' records and quarantined lines to tables under ``target``.

    Layout: ``records/run_id=<id>``, ``quarantine/run_id=<id>`` and the
    ``ledger`` of ingested files. A run parses only files absent from the
    ledger, writes both tables into its own run folder, then appends the
    files to the ledger. Readers (:func:`read_ingested`) only see runs in
    the ledger, so a run that stops midway leaves nothing visible and its
    files are taken again by the next run: each file is ingested once, also
    after a restart. Returns the run id.
    """
    run_id = uuid.uuid4().hex
    ledger = f"{target}/ledger"
    done = committed_files(spark, ledger).select("file_name").distinct()
    new_lines = lines.join(done, "file_name", "left_anti")
    shared_dir(spark)
    new_lines = new_lines.checkpoint(eager=True)  # one fixed set of lines for all three writes
    (parse_export_lines(new_lines).withColumn("run_id", F.lit(run_id))
     .write.mode("append").partitionBy("run_id").parquet(f"{target}/records"))
    (malformed_export_lines(new_lines).withColumn("run_id", F.lit(run_id))
     .write.mode("append").partitionBy("run_id").parquet(f"{target}/quarantine"))
    (new_lines.select("file_name").distinct().withColumn("run_id", F.lit(run_id))
     .write.mode("append").parquet(ledger))
    return run_id


def read_ingested(spark: SparkSession, target: str, table: str = "records") -> DataFrame:
    """Committed rows of ``records`` or ``quarantine`` under an ingest target."""
    runs = committed_files(spark, f"{target}/ledger").select("run_id").distinct()
    rows = spark.read.parquet(f"{target}/{table}")
    return rows.join(runs, "run_id", "left_semi").drop("run_id")
