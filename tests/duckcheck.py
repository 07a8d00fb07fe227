"""Comparing a Spark result with DuckDB running the same question in SQL over the same files."""

import decimal
import math
import os

import duckdb

TABLES = ["payments", "payment_exports", "return_sheet_rows", "return_attempts", "login_failures"]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    return v


def canon(rows, places=6):
    return sorted((tuple(_norm(x, places) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, folder, sql, places=6):
    got = canon([tuple(r) for r in df.collect()], places)
    exp = canon(duck(folder).execute(sql).fetchall(), places)
    assert len(got) == len(exp)
    assert got == exp
