"""Fixed schemas of the input tables and of the result tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

PAYMENTS = T.StructType([
    T.StructField("txn_time", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("narration", T.StringType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("txn_id", T.LongType()),
])

PAYMENT_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("first_txn_id", T.LongType()),
    T.StructField("last_txn_id", T.LongType()),
])

SHEET_ROWS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

ATTEMPTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("order_page_text", T.StringType()),
    T.StructField("return_offered", T.BooleanType()),
    T.StructField("confirmation_text", T.StringType()),
    T.StructField("error", T.StringType()),
])

LOGIN_FAILURES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("failed_at", T.TimestampNTZType()),
])

TASK_KEY = ["source_file", "row_number"]

TASKS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("contact", T.StringType()),
    T.StructField("product_link", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("num_products", T.IntegerType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("delivery_date", T.StringType()),
    T.StructField("return_window", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("refund_id", T.StringType()),
    T.StructField("return_status", T.StringType()),
    T.StructField("refund_amount", MONEY),
    T.StructField("timestamp", T.StringType()),
    T.StructField("log", T.StringType()),
])

TYPED_TASKS = T.StructType(TASKS.fields + [T.StructField("rejected", T.BooleanType())])

OUTCOMES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_number", T.LongType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("return_id", T.StringType()),
    T.StructField("return_status", T.StringType()),
    T.StructField("refund_amount", MONEY),
    T.StructField("log_message", T.StringType()),
])

OUTCOME_COLUMNS = [f.name for f in OUTCOMES.fields]


def same_layout(actual: T.StructType, expected: T.StructType) -> bool:
    """Column names, order and types equal; nullability is ignored."""
    return [(f.name, f.dataType) for f in actual.fields] == \
        [(f.name, f.dataType) for f in expected.fields]
