"""Run reference SQL in DuckDB over a tables folder and compare with a Spark result."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["action_log", "ip_ranges", "vip_user", "vip_membership", "topic_offset", "vip_increment_analysis"]


def run_sql(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isfinite(f) and f == int(f):
            return int(f)
        return round(f, 9)
    return v


def spark_rows(frame):
    """Rows of a Spark frame with timestamps rendered in UTC."""
    spark = frame.sparkSession
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        rows = frame.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    return [tuple(r) for r in rows]


def canonical(rows, date_columns=()):
    out = []
    for r in rows:
        vals = []
        for i, v in enumerate(r):
            if i in date_columns and isinstance(v, dt.datetime):
                v = v.date()
            vals.append(_canon(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def compare(frame, tables_dir: str, sql: str):
    """(spark_rows, sql_rows) canonicalised; columns follow the Spark frame."""
    from pyspark.sql.types import DateType

    names, raw = run_sql(tables_dir, sql)
    cols = frame.columns
    idx = [names.index(c) for c in cols]
    sql_rows = [tuple(r[i] for i in idx) for r in raw]
    date_cols = {i for i, f in enumerate(frame.schema.fields) if isinstance(f.dataType, DateType)}
    return canonical(spark_rows(frame), date_cols), canonical(sql_rows, date_cols)
