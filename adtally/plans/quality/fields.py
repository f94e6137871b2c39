"""Profile every log field daily to detect releases that stop populating a field or fill it with a constant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, posexplode, struct, when

from adtally.sources.dataset import Dataset


def profile_fields(log: DataFrame) -> DataFrame:
    """Compute exact null, empty string and distinct counts, and the most frequent value, per day and field."""
    fields = [name for name in log.columns if name != "pt"]
    value = col("field_value")
    count = col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("negated"), value))
    )
    return (
        log.select(
            "pt", posexplode(array(*(col(name).cast("string") for name in fields)))
        )
        .toDF("pt", "field_no", "field_value")
        .groupBy("field_no", "pt", "field_value")
        .count()
        .groupBy("field_no", "pt")
        .agg(
            lit(fields)[col("field_no")].alias("field_name"),
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(when(value == "", count).otherwise(0)).alias("empty_count"),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["field_value"].alias("top_value"),
            (-most_frequent["negated"]).alias("top_count"),
        )
        .drop("field_no")
    )


def archive_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each log field for each archived day."""
    return profile_fields(Dataset(spark, data_dir).log())
