"""Tables kept in the shared folder, so that later steps never depend on a lost executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dimvault.session import shared_folder


def stored(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """Write the rows to a new Parquet table in the shared folder and read them back.

    This cuts the lineage: what follows is planned with the table's true size
    and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/llm/{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
