"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tickmart.schema import INPUT_TABLES


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in [*INPUT_TABLES, "embeddings"]:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in (_norm(x) for x in row))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return _norm(a) == _norm(b)


def assert_same_rows(spark_rows, duck: list[tuple], rel: float = 1e-9, ordered: bool = False) -> None:
    got = [tuple(r) for r in spark_rows]
    if not ordered:
        got = sorted(got, key=_key)
        duck = sorted(duck, key=_key)
    assert len(got) == len(duck), f"row count {len(got)} != {len(duck)}"
    bad = []
    for g, d in zip(got, duck):
        if len(g) != len(d) or not all(_close(x, y, rel) for x, y in zip(g, d)):
            bad.append((g, d))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
