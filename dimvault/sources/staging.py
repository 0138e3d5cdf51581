"""Declared schemas of the staging and seed tables, and reading them safely.

Each table is stored as ``<folder>/<name>.parquet``. ``read_declared`` fails
when a declared column is missing or has another type, instead of letting a
schema drift turn into silent NULLs, and projects the declared columns in
their declared order so that later unions by name line up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_D, _L, _S, _TS, _B, _I = T.DateType(), T.LongType(), T.StringType(), T.TimestampType(), T.BooleanType(), T.IntegerType()
_PRICE = T.DecimalType(10, 2)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DECLARED: dict[str, T.StructType] = {
    "stg_customers": _schema(("load_date", _D), ("customer_id", _L), ("full_name", _S), ("city", _S),
                             ("email", _S), ("loaded_at", _TS)),
    "stg_products": _schema(("load_date", _D), ("product_id", _L), ("product_name", _S), ("category", _S),
                            ("brand", _S), ("price", _PRICE), ("supplier", _S), ("loaded_at", _TS)),
    "stg_stores": _schema(("load_date", _D), ("store_id", _L), ("store_name", _S), ("city", _S)),
    "stg_sales": _schema(("load_date", _D), ("customer_id", _L), ("product_id", _L), ("store_id", _L),
                         ("sale_date", _D), ("quantity", _I), ("loaded_at", _TS)),
    "dim_products_seed": _schema(("product_sk", _L), ("product_id", _L), ("product_name", _S), ("category", _S),
                                 ("price", _PRICE), ("supplier", _S), ("created_at", _TS), ("modified_at", _TS)),
    "dim_customers_seed": _schema(("customer_sk", _L), ("customer_id", _L), ("full_name", _S), ("city", _S),
                                  ("email", _S), ("start_date", _D), ("end_date", _D), ("is_current", _B)),
}

# Business key of each staging table.
BUSINESS_KEYS = {"stg_customers": "customer_id", "stg_products": "product_id", "stg_stores": "store_id"}

# Declared text widths, in characters, of the staged dimension rows.
WIDTHS: dict[str, dict[str, int]] = {
    "stg_customers": {"full_name": 100, "city": 100, "email": 100},
    "stg_products": {"product_name": 100, "category": 50, "brand": 50, "supplier": 100},
    "stg_stores": {"store_name": 100, "city": 100},
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder as stored, without schema checks."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform_schema(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Project ``df`` onto ``schema``; raise on a missing or mistyped column.

    Columns match case-insensitively, as names do throughout the warehouse.
    """
    have = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        found = have.get(field.name.lower())
        if found is None:
            raise ValueError(f"{table}: declared column {field.name} is missing")
        if found.dataType != field.dataType:
            raise ValueError(f"{table}: column {field.name} is {found.dataType.simpleString()}, "
                             f"declared {field.dataType.simpleString()}")
        cols.append(F.col(found.name).alias(field.name))
    return df.select(cols)


def read_declared(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A staging or seed table in its declared schema."""
    return conform_schema(read_table(spark, folder, name), DECLARED[name], name)


def width_violations(table: str) -> list[tuple[str, int, Column]]:
    """(column, width, violated) per width rule of a staging table; violated is never NULL."""
    return [
        (c, w, F.coalesce(F.char_length(F.col(c)) > F.lit(w), F.lit(False)))
        for c, w in WIDTHS[table].items()
    ]
