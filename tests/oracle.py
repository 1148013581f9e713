"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("cities", "city_regions", "raw_weather", "raw_energy", "energy_relandings", "weather_bodies",
          "demand_readings", "feed_runs")


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits=9):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, (float, int, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (1, "nan")
        return (1, float(f"{f:.{digits}g}"))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x, digits) for x in v))
    return (5, str(v))


def _close(x, y) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, (float, int, decimal.Decimal)) and not isinstance(x, bool) \
            and isinstance(y, (float, int, decimal.Decimal)) and not isinstance(y, bool):
        fx, fy = float(x), float(y)
        return math.isclose(fx, fy, rel_tol=1e-9, abs_tol=1e-9)
    return _norm(x) == _norm(y)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def same_rows(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    """Equal as multisets; numbers equal within a relative 1e-9."""
    if len(a) != len(b):
        return False, f"spark {len(a)} rows, sql {len(b)} rows"
    key = lambda r: tuple(_norm(v, 6) for v in r)
    sa, sb = sorted(a, key=key), sorted(b, key=key)
    for ra, rb in zip(sa, sb):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return False, f"first difference: spark {ra} sql {rb}"
    return True, ""
