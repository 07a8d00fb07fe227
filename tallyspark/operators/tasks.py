"""Typing uploaded task-sheet rows and selecting the run's work list.

A sheet row arrives as its file, its row number and its cells as text. Rows
narrower than 11 cells are malformed; columns L to P are optional. Blank text
(NULL or '') becomes '', a blank amount or item count becomes 0, and a cell
that cannot be read as a number is flagged rather than failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tallyspark.functions.text import (blank_as_empty, blank_zero_integer, blank_zero_money,
                                       money_or_null, platform_key, strip_ws)
from tallyspark.schemas import TASK_KEY, TASKS

MIN_WIDTH = 11
REQUIRED_TEXT = {0: "address", 1: "contact", 2: "product_link", 5: "order_date", 6: "order_id",
                 7: "delivery_date", 8: "return_window", 10: "platform"}
OPTIONAL_TEXT = {11: "refund_id", 12: "return_status", 14: "timestamp", 15: "log"}
SUPPORTED_PLATFORMS = ("flipkart",)


def cell(i: int) -> Column:
    """Cell i (0-based); NULL past the end of the row."""
    return F.get(F.col("cells"), i)


def typed_columns() -> list[Column]:
    width = F.size("cells")
    cols = {name: blank_as_empty(cell(i)) for i, name in REQUIRED_TEXT.items()}
    cols.update({name: F.when(width > i, blank_as_empty(cell(i))) for i, name in OPTIONAL_TEXT.items()})
    cols["status"] = strip_ws(blank_as_empty(cell(9)))
    cols["amount"] = blank_zero_money(cell(3))
    cols["num_products"] = blank_zero_integer(cell(4))
    cols["refund_amount"] = money_or_null(cell(13))
    # Sheet columns A to P in order, as the task layout lists them.
    order = [f.name for f in TASKS.fields if f.name not in TASK_KEY]
    return [F.col("source_file"), F.col("row_number")] + [cols[n].alias(n) for n in order]


def well_formed_rows(rows: DataFrame, min_width: int = MIN_WIDTH) -> DataFrame:
    return rows.filter(F.size("cells") >= min_width)


def typed_task_rows(rows: DataFrame) -> DataFrame:
    """All well-formed rows typed into the 16 task columns plus ``rejected``."""
    typed = well_formed_rows(rows).select(*typed_columns())
    return typed.withColumn("rejected", F.col("amount").isNull() | F.col("num_products").isNull())


def is_pending(status: Column) -> Column:
    """The (already stripped) status lower-cases to exactly 'pending'."""
    return F.lower(status) == F.lit("pending")


def pending_tasks(typed: DataFrame) -> DataFrame:
    """Pending, readable tasks: the run's work list, without the flag column."""
    return typed.filter(is_pending(F.col("status")) & ~F.col("rejected")).drop("rejected")


def return_task_intake(rows: DataFrame) -> DataFrame:
    return pending_tasks(typed_task_rows(rows))


def rejected_task_rows(rows: DataFrame) -> DataFrame:
    """Pending rows whose amount or item count cell is junk, with the cells as found."""
    typed = well_formed_rows(rows).select(
        "source_file", "row_number", cell(3).alias("amount_text"), cell(4).alias("num_products_text"),
        blank_zero_money(cell(3)).alias("amount"), blank_zero_integer(cell(4)).alias("num_products"),
        strip_ws(blank_as_empty(cell(9))).alias("status"))
    bad = typed.filter(is_pending(F.col("status"))
                       & (F.col("amount").isNull() | F.col("num_products").isNull()))
    reason = F.concat_ws(",", F.when(F.col("amount").isNull(), F.lit("amount")),
                         F.when(F.col("num_products").isNull(), F.lit("num_products")))
    return bad.select("source_file", "row_number", "amount_text", "num_products_text",
                      reason.alias("reason"))


def tasks_for_order(tasks: DataFrame, order_id: str | None) -> DataFrame:
    """Line items of one order, matched exactly; an empty id applies no filter."""
    if not order_id:
        return tasks
    return tasks.filter(F.col("order_id") == F.lit(order_id))


def route_platforms(tasks: DataFrame, supported=SUPPORTED_PLATFORMS) -> DataFrame:
    key = platform_key(F.col("platform"))
    return tasks.select(*TASK_KEY, key.alias("platform_key"),
                        key.isin(list(supported)).alias("supported"))


def platform_counts(tasks: DataFrame) -> DataFrame:
    """Tasks per platform name, trimmed with case kept."""
    return tasks.groupBy(strip_ws(blank_as_empty(F.col("platform"))).alias("platform")) \
        .agg(F.count(F.lit(1)).alias("tasks"))


def pending_backlog_by_file(rows: DataFrame, supported=SUPPORTED_PLATFORMS) -> DataFrame:
    """Per sheet: rows, narrow rows, pending tasks, rejected rows, unsupported tasks.

    One scan, one aggregate by file; files whose rows are all narrow still get
    a row.
    """
    wide = F.size("cells") >= MIN_WIDTH
    status = strip_ws(blank_as_empty(cell(9)))
    readable = blank_zero_money(cell(3)).isNotNull() & blank_zero_integer(cell(4)).isNotNull()
    pending = wide & is_pending(status)
    unsupported = ~platform_key(cell(10)).isin(list(supported))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("sheet_rows"),
        F.count_if(~wide).alias("narrow_rows"),
        F.count_if(pending & readable).alias("pending_tasks"),
        F.count_if(pending & ~readable).alias("rejected_rows"),
        F.count_if(pending & readable & unsupported).alias("unsupported_tasks"))


def return_windows(tasks: DataFrame) -> DataFrame:
    """Each task's last return day and the days left to it on the day of upload.

    The last day itself still counts as open. What can't be read is NULL, and so is all
    that follows from it.
    """
    delivered, window = strip_ws(F.col("delivery_date")), F.lower(strip_ws(F.col("return_window")))
    clock = "( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
    day = F.when(delivered.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}" + clock), F.substring(delivered, 1, 10)).when(
        delivered.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}" + clock),
        F.concat_ws("-", F.substring(delivered, 7, 4), F.substring(delivered, 4, 2), F.substring(delivered, 1, 2)))
    days = F.regexp_extract(window, r"^([0-9]{1,4})\p{IsWhite_Space}+days?$", 1)
    uploaded = F.regexp_extract("source_file", "^returns/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    dated = tasks.select(*TASK_KEY, "order_id", day.try_cast("date").alias("delivered_on"),
                         days.try_cast("int").alias("window_days"), uploaded.try_cast("date").alias("uploaded_on"))
    last = F.date_add("delivered_on", F.col("window_days"))
    left = F.datediff("last_return_day", "uploaded_on")
    return dated.withColumn("last_return_day", last).withColumn("days_left", left).select(
        *TASK_KEY, "order_id", "delivered_on", "window_days", "last_return_day", "uploaded_on", "days_left",
        (F.col("days_left") < 0).alias("out_of_window"))
