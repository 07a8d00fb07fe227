"""Returns worth trying again: orders that one page lacked and another one shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyspark.functions.text import strip_ws
from tallyspark.schemas import TASK_KEY

#: Characters of an order id that are looked up; longer ids are compared whole afterwards.
ANCHOR = 64
_FOUND = "source_file string, row_number bigint, order_id string, rows_showing bigint, last_shown_at timestamp_ntz"


def orders_found_elsewhere(decided: DataFrame, attempts: DataFrame) -> DataFrame:
    """Tasks decided as 'Order Not Found' whose order some page of the same sheet shows.

    ``decided`` is the output of ``outcomes.decide``. ``rows_showing`` counts the sheet rows
    with such a page, ``last_shown_at`` is the latest capture of one. A page shows an order
    whose id it contains exactly as typed. Blank ids are left out.

    Tasks and pages are not compared pair by pair. Each id has an anchor, its longest stretch
    without white space, and pages are cut into all stretches as long as some anchor, so that
    both meet by equality. Only ids that are more than their anchor are then looked up in
    the text.
    """
    spark = decided.sparkSession
    runs = F.transform(F.regexp_extract_all("order_id", F.lit(r"\S+"), F.lit(0)), lambda r: F.struct(F.length(r).alias("n"), r.alias("run")))
    missing = (decided.where("_out.return_status = 'Order Not Found'").select(*TASK_KEY, "order_id")
               .where(strip_ws(F.col("order_id")) != "")
               .withColumn("anchor", F.substring(F.array_max(runs)["run"], 1, ANCHOR)).checkpoint())
    lengths = sorted(r[0] for r in missing.select(F.length("anchor")).distinct().collect())
    if not lengths:
        return spark.createDataFrame([], _FOUND)
    pages = attempts.where("order_page_text IS NOT NULL").join(missing.select("source_file").distinct(), "source_file", "left_semi")
    # A match without width is tried at every place, so stretches may overlap.
    stretches = F.flatten(F.array(*[F.regexp_extract_all("order_page_text", F.lit(rf"(?=(\S{{{n}}}))"), F.lit(1)) for n in lengths]))
    hits = (pages.select(*TASK_KEY, "captured_at", F.explode(F.array_distinct(stretches)).alias("anchor"))
            .join(missing.select("source_file", "anchor").distinct(), ["source_file", "anchor"], "left_semi"))
    whole = hits.withColumnRenamed("anchor", "order_id")
    longer = missing.where("order_id <> anchor").select("source_file", "anchor", "order_id").distinct()
    page = [*TASK_KEY, "captured_at"]
    longer = (hits.join(longer, ["source_file", "anchor"]).join(pages.select(*page, "order_page_text"), page)
              .where(F.col("order_page_text").contains(F.col("order_id"))))
    # By row first: a row captured many times, or an order shown on most pages, stays small.
    shown = (whole.unionByName(longer.select(*whole.columns)).groupBy("source_file", "order_id", "row_number")
             .agg(F.max("captured_at").alias("_at")).groupBy("source_file", "order_id")
             .agg(F.count(F.lit(1)).alias("rows_showing"), F.max("_at").alias("last_shown_at")))
    # An anchor that is no typed id itself finds no task here.
    return missing.join(shown, ["source_file", "order_id"]).select(*TASK_KEY, "order_id", "rows_showing", "last_shown_at")
