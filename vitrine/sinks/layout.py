"""Where a date-partitioned parquet target keeps its rows."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from vitrine.sources.storage import path_exists

BUCKET = "particao"
GRAINS = ("day", "month", "year")


@dataclass(frozen=True)
class Target:
    """A published table: ``path``, its date column and bucket grain, its key.

    ``description`` and the columns' ``comments`` are written into the schema of every file, so
    they travel with the data.
    """

    path: str
    date_col: str | None = None
    grain: str | None = None
    key: str | tuple[str, ...] | None = None
    description: str = ""
    comments: dict[str, str] = field(default_factory=dict, hash=False)

    def __post_init__(self):
        if (self.date_col is None) != (self.grain is None):
            raise ValueError("date_col and grain go together")
        if self.grain is not None and self.grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}")

    @property
    def key_columns(self) -> tuple[str, ...]:
        return (self.key,) if isinstance(self.key, str) else tuple(self.key or ())

    @property
    def partitioned(self) -> bool:
        return self.date_col is not None

    def bucket_of(self, col: str | Column) -> Column:
        c = (F.col(col) if isinstance(col, str) else col).cast("date")
        return c if self.grain == "day" else F.trunc(c, self.grain)

    def bucket_value(self, value: dt.date | None) -> dt.date | None:
        if value is None or self.grain == "day":
            return value
        if self.grain == "month":
            return value.replace(day=1)
        return value.replace(month=1, day=1)

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, self.bucket_of(self.date_col)) if self.partitioned else df

    def documented(self, df: DataFrame) -> DataFrame:
        """``df`` with descriptions on the columns that have one."""
        if not self.comments:
            return df
        return df.select(*[F.col(c).alias(c, metadata={"comment": self.comments[c], "table": self.description})
                           if c in self.comments else F.col(c) for c in df.columns])

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def schema_with_bucket(self, schema: StructType) -> StructType:
        if not self.partitioned:
            return schema
        fields = [f for f in schema.fields if f.name != BUCKET]
        return StructType(fields + [StructField(BUCKET, DateType(), True)])

    def read_bucketed(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The target with its bucket column, read with the published schema."""
        return (spark.read.schema(self.schema_with_bucket(schema))
                .option("basePath", self.path).parquet(self.path))

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """The target as published (bucket column dropped)."""
        reader = spark.read
        if schema is not None:
            reader = reader.schema(self.schema_with_bucket(schema))
        df = reader.parquet(self.path)
        return df.drop(BUCKET) if self.partitioned else df

    def bucket_path(self, value: dt.date | None) -> str:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value.isoformat()
        return f"{self.path}/{BUCKET}={name}"


def bucket_filter(values: list) -> Column:
    """Predicate selecting the given bucket values (NULL included when listed)."""
    known = [v for v in values if v is not None]
    cond = F.col(BUCKET).isin(known) if known else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(BUCKET).isNull()
    return cond
