"""Comparing result sets as multisets of normalised rows."""

import datetime as dt
import decimal
import math

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def spark_rows(df):
    return rows_of(tuple(r) for r in df.collect())


def duckdb_rows(sql: str, folder: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return rows_of(con.execute(sql).fetchall())


STAGING_TABLES = ["stg_customers", "stg_products", "stg_stores", "stg_sales", "dim_products_seed",
                  "dim_customers_seed"]
