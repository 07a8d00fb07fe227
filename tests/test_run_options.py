import datetime

from tallyspark.operators.tasks import return_windows
from tallyspark.plans import returns as ret


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_platforms_and_order_of_a_run(spark, sf0001):
    usual = ret.return_run_writeback(spark, sf0001)
    assert _rows(ret.return_run_with_options(spark, sf0001, supported=[" FlipKart "])) == _rows(usual)
    before = {(r["source_file"], r["row_number"]): r for r in ret.typed_task_rows(spark, sf0001).collect()}
    both = ret.return_run_with_options(spark, sf0001).collect()
    amazon = [r for r in both if r["platform"].strip().lower() == "amazon" and r != before[r["source_file"], r["row_number"]]]
    assert amazon and all(r["return_status"] != "Platform not supported" for r in amazon)
    order = amazon[0]["order_id"]
    changed = [r for r in ret.return_run_with_options(spark, sf0001, order_id=order, dry_run=True).collect()
               if r != before[r["source_file"], r["row_number"]]]
    assert changed and {r["order_id"] for r in changed} == {order}


def test_return_windows(spark):
    # Made-up tasks: delivery date and window as typed by hand.
    cases = [("2024-02-20", "10 Days", 0, False), ("20/02/2024 10:00:00", " 9\u00a0day ", -1, True), ("2024-02-30", "7 days", None, None),
             ("2024-02-20", "soon", None, None), ("", "7 days", None, None), ("2024-02-20 ", "10days", None, None)]
    tasks = spark.createDataFrame([("returns/2024-03-01/s.xlsx", i, "o", d, w) for i, (d, w, _, _) in enumerate(cases)],
                                  "source_file string, row_number long, order_id string, delivery_date string, return_window string")
    found = return_windows(tasks).orderBy("row_number").collect()
    assert [(r["days_left"], r["out_of_window"]) for r in found] == [c[2:] for c in cases]
    assert found[0]["last_return_day"] == datetime.date(2024, 3, 1) and found[2]["window_days"] == 7
