"""Spark bucketed tables, for joins that avoid shuffling the large side."""

import hashlib

from pyspark.sql import DataFrame, SparkSession


class BucketedTable:
    """A Parquet table hashed by `key` into `buckets` buckets and sorted by `key` within each file.

    Spark reads bucketing metadata only from its catalog, so the table is registered as an external table with
    a name derived from its path. Any session can register it again, with or without a metastore.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: list[str], buckets: int
    ):
        self.spark = spark
        self.key = key
        self.buckets = buckets
        self.name = f"registerflow_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        columns = ", ".join(key)
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING parquet
            CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {buckets} BUCKETS LOCATION {{path}}""",
            path=path,
        )
        spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """Read the table. Grouping by the key, or joining with an `aligned` DataFrame, needs no shuffle."""
        return self.spark.table(self.name)

    def aligned(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` to one partition per bucket. With more partitions, Spark would shuffle the table."""
        return rows.repartition(self.buckets, *self.key)

    def append(self, rows: DataFrame) -> None:
        """Append rows. Writes one file per bucket if they are `aligned` or come from an identically bucketed table."""
        rows.select(*self.read().columns).write.insertInto(self.name)
