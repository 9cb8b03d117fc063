"""Run reference SQL in DuckDB over a data folder and compare its rows with a Spark result."""

import datetime
import glob
import math
import os

import duckdb


def duck_connection(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)):
        return int(v) if float(v) == int(v) else round(float(v), 4)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, con, sql):
    """Return (ok, message): the Spark rows equal the SQL rows as multisets, floats rounded."""
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = rel.fetchall()
    got_cols = spark_df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(want)
    if got == want:
        return True, f"{len(got)} rows"
    missing = [r for r in want if r not in got][:3]
    extra = [r for r in got if r not in want][:3]
    return False, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
