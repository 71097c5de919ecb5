"""Read the raw tables a warehouse load starts from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.schemas import BRONZE


def conform(df: DataFrame, schema: StructType, *extra: Column) -> DataFrame:
    """Select ``schema``'s columns in declared order, cast to the declared types, and then ``extra``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *extra)


def read_raw(spark: SparkSession, source_dir: str, name: str, *extra: Column) -> DataFrame:
    """A raw feed stored as Parquet at ``source_dir/name.parquet``, typed as declared.

    ``extra`` adds columns that only the file scan knows, such as a row's place in its file.
    """
    return conform(spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet"), BRONZE[name], *extra)
