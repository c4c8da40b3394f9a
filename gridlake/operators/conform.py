"""Conform DataFrames to a declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order, cast to their declared types.

    Missing columns become nulls and extra ones are dropped. Under ANSI mode, Spark's default, a
    value that cannot be cast fails the job.
    """
    source_types = {field.name: field.dataType.simpleString() for field in df.schema}

    def cast_column(name: str, data_type: DataType) -> Column:
        return (F.col(f"`{name}`") if name in source_types else F.lit(None)).cast(
            data_type
        )

    casts = {
        field.name: cast_column(field.name, field.dataType)
        for field in schema
        if source_types.get(field.name) != field.dataType.simpleString()
    }
    cast_df = df.withColumns(casts) if casts else df
    return cast_df.selectExpr(*(f"`{name}`" for name in schema.names))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` and no rows, which the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(1).select(), schema).filter(F.lit(False))


def get_field_type(df: DataFrame, *path: str) -> DataType | None:
    """Return the data type of a column or nested field, or `None` if it does not exist."""
    data_type = df.schema
    for name in path:
        if not isinstance(data_type, StructType) or name not in data_type.names:
            return None
        data_type = data_type[name].dataType
    return data_type


def field_or_null(df: DataFrame, data_type: DataType, *path: str) -> Column:
    """Return a column or nested field cast to `data_type`, or a typed null if it does not exist."""
    if get_field_type(df, *path) is None:
        return F.lit(None).cast(data_type)
    return F.col(".".join(f"`{name}`" for name in path)).cast(data_type.simpleString())
