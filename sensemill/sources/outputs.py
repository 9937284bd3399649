"""Write results as Parquet folders for downstream consumers, such as a charting tool."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensemill.functions.expressions import identifier
from sensemill.session import new_scratch_path
from sensemill.sources.filesystem import escape_glob_path


def write_output(
    df: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a path that must not exist yet, by default in the scratch space, and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "output")
    df.write.parquet(path, partitionBy=partition_by)
    return (
        spark.read.schema(df.schema)
        .parquet(escape_glob_path(path))
        .selectExpr(*map(identifier, df.columns))
    )
