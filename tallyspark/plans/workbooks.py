"""Jobs that start from uploaded .xlsx workbooks, kept as files in a table, or hand them back.

``task_workbooks`` and ``payment_workbooks`` hold one row per file: ``source_file`` and
``content``. For workbooks in a folder, ``sources.workbooks.workbook_files`` gives the same
two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.operators import outcomes as oc, payments as pay, tasks as tk, writeback as wb
from tallyspark.plans.returns import RUN_TS
from tallyspark.schemas import PAYMENTS, SHEET_ROWS, TASK_KEY, TASKS
from tallyspark.session import fresh_dir
from tallyspark.sources.sinks import write_table
from tallyspark.sources.tables import read_attempts, read_login_failures, read_sheet_rows, table_path
from tallyspark.sources.workbook_writer import write_workbooks
from tallyspark.sources.workbooks import DECODED, decoded_workbooks, payment_lines, read_task_sheets as read_sheets_below


def decode_task_sheets(files: DataFrame, target: str) -> DataFrame:
    """Decode the files once into ``<target>/rows`` and report broken ones in ``<target>/unreadable``."""
    spark = files.sparkSession
    write_table(decoded_workbooks(files), f"{target}/decoded")
    decoded = spark.read.schema(DECODED).parquet(f"{target}/decoded")
    write_table(decoded.where("error IS NOT NULL").select("source_file", "error"), f"{target}/unreadable")
    return decoded.where("error IS NULL").select(*SHEET_ROWS.names)


def read_task_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of text cells of every uploaded task sheet."""
    return decode_task_sheets(spark.read.parquet(table_path(tables_dir, "task_workbooks")), fresh_dir(spark, "sheets"))


def intake_task_workbooks(files: DataFrame, target: str) -> DataFrame:
    """Write the typed pending tasks, the quarantined rows and the unreadable files below ``target``."""
    rows = decode_task_sheets(files, target)
    write_table(tk.rejected_task_rows(rows), f"{target}/rejected")
    write_table(tk.return_task_intake(rows), f"{target}/pending")
    return files.sparkSession.read.schema(TASKS).parquet(f"{target}/pending")


def task_workbook_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed list of pending return tasks of all uploaded workbooks."""
    return intake_task_workbooks(spark.read.parquet(table_path(tables_dir, "task_workbooks")), fresh_dir(spark, "intake"))


def ingest_payment_workbooks(files: DataFrame, target: str) -> DataFrame:
    """Write ``<target>/payments`` from exports and ``<target>/report`` with row count and booking dates.

    One wrong file fails the write, which then leaves no rows behind.
    """
    spark = files.sparkSession
    rows = decoded_workbooks(files, "Table 1", width=len(PAYMENTS), strict=True, every_digit=True)
    write_table(payment_lines(rows), f"{target}/payments")
    written = spark.read.schema(PAYMENTS).parquet(f"{target}/payments")
    write_table(pay.dataset_profile(written).select("row_count", "first_date", "last_date"), f"{target}/report")
    return written


def payment_workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed payments table of all exported workbooks."""
    return ingest_payment_workbooks(spark.read.parquet(table_path(tables_dir, "payment_workbooks")), fresh_dir(spark, "payments"))


#: Titles of a task sheet's columns, A to P.
SHEET_HEADER = [name for name in TASKS.names if name not in TASK_KEY]


def hand_back_sheets(rows: DataFrame, outcomes: DataFrame, target: str, run_ts: str = RUN_TS, dry_run: bool = False) -> DataFrame:
    """Write each uploaded sheet as a workbook with the run's results, below ``<target>/workbooks``.

    Returns the rows that hold any text, as read back from the workbooks: all as wide as the
    widest row of their sheet, empty text as NULL. ``<target>/written`` lists the workbooks. A
    dry run returns the same rows and writes nothing.
    """
    updated = wb.updated_cells(rows, outcomes, run_ts)
    widths = updated.groupBy("source_file").agg(F.max(F.size("cells")).alias("width"))
    updated = updated.join(widths, "source_file")
    if dry_run:
        text = lambda i: F.nullif(F.get(F.col("cells"), i), F.lit(""))
        back = updated.withColumn("cells", F.transform(F.sequence(F.lit(0), F.col("width") - 1), text))
    else:
        write_table(write_workbooks(updated, f"{target}/workbooks", SHEET_HEADER), f"{target}/written")
        back = read_sheets_below(rows.sparkSession, f"{target}/workbooks")
    return back.where(F.exists("cells", lambda x: x.isNotNull())).select(*SHEET_ROWS.names)


def updated_task_sheets(spark: SparkSession, tables_dir: str, dry_run: bool = False) -> DataFrame:
    """The desk's own sheets, handed back as workbooks that hold the outcomes of all pending tasks."""
    rows = read_sheet_rows(spark, tables_dir)
    outcomes = oc.process_returns(tk.return_task_intake(rows), read_attempts(spark, tables_dir), read_login_failures(spark, tables_dir))
    return hand_back_sheets(rows, outcomes, "" if dry_run else fresh_dir(spark, "sheets-back"), dry_run=dry_run)
