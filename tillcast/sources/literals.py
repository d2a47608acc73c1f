"""Create small literal or empty DataFrames. Spark knows their size and needs no Python worker to read them."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )
