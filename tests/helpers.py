import glob
import math
import os

import duckdb


def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{f}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(seq):
    return sorted((tuple(_norm(x) for x in r) for r in seq), key=repr)


def assert_same(df, con, sql):
    got = rows(df.collect())
    exp = rows(con.execute(sql).fetchall())
    assert len(got) == len(exp)
    assert got == exp
