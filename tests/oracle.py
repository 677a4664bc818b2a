"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    cols, spark_rows = rows_of(df)
    dcols, duck_rows = duck(root, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], (cols, dcols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    a = Counter(tuple(_norm(r[i]) for i in keep) for r in spark_rows)
    b = Counter(tuple(_norm(r[i]) for i in keep) for r in duck_rows)
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    assert a == b, f"spark-only {only_a} duckdb-only {only_b} (rows {len(spark_rows)} vs {len(duck_rows)})"
