import datetime
import os

import pytest

from tallyspark import schemas
from tallyspark.operators import retries
from tallyspark.plans import returns as plans
from tests.conftest import data_root


def expected(missing, attempts):
    """Every task against every page of its sheet."""
    found = []
    for sheet, row, order_id in missing:
        pages = [a for a in attempts if a["source_file"] == sheet and order_id in (a["order_page_text"] or "")]
        if order_id.strip() and pages:
            found.append((sheet, row, order_id, len({a["row_number"] for a in pages}), max(a["captured_at"] for a in pages)))
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_orders_found_elsewhere(spark, folder):
    tables = os.path.join(data_root(), folder)
    out = plans.process_returns(spark, tables).where("return_status = 'Order Not Found'")
    missing = plans.return_task_intake(spark, tables).join(out, schemas.TASK_KEY, "left_semi").select(*schemas.TASK_KEY, "order_id")
    want = expected(missing.collect(), spark.read.parquet(f"{tables}/return_attempts.parquet").collect())
    assert sorted(map(tuple, plans.orders_found_elsewhere(spark, tables).collect())) == want
    assert want or folder == "odd"


def test_order_ids_are_matched_exactly_as_typed(spark):
    t = datetime.datetime(2024, 1, 1)
    # Made-up ids: inside longer words, with white space, repeated, of other scripts, very long.
    ids = ["OD1", " OD1", "OD1 ", "D1", "od1", "OD1 OD2", " ", " ", "आदेश", "x" * 70, "y" * 70, "(a+b)", "😀7", "a", ""]
    pages = ["#OD1, OD10", None, "", "Order OD1 OD2\nOD1", "XOD1X आदेश५ " + "x" * 71 + " " + "y" * 69, "(a+b) 😀7😀 od1", "OD1", "OD1 "]
    missing = [(f, n, i) for f in ("f", "g") for n, i in enumerate(ids + ids[:2])]
    decided = spark.createDataFrame([(*m, ("Order Not Found",)) for m in missing] + [("f", 99, "OD1", ("Failed",)), ("f", 98, "OD1", None)],
                                    "source_file string, row_number bigint, order_id string, _out struct<return_status: string>")
    rows = [("f", n % 5, t + datetime.timedelta(hours=n % 6), p, None, None, None) for n, p in enumerate(pages * 3)] + [("h", 1, t, "OD1", None, None, None)]
    attempts = spark.createDataFrame(rows, schemas.ATTEMPTS)
    got = sorted(map(tuple, retries.orders_found_elsewhere(decided, attempts).collect()))
    blank = {"", " ", " "}
    assert got == expected([m for m in missing if m[2] not in blank], attempts.collect()) and len(got) > 10
