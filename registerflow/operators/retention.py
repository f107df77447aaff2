"""Determine which warehouse table versions to retain and which data files can be removed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, make_dt_interval

from registerflow.operators.joins import join_details
from registerflow.operators.ordering import last_per_key

RETENTION_HOURS = 168


def with_retention_flag(
    versions: DataFrame, retention_hours: int = RETENTION_HOURS
) -> DataFrame:
    """Add a `kept` flag marking versions that were current for their table at or after the cutoff.

    The cutoff is `retention_hours` before the latest commit across all tables.
    """
    cutoff = _retention_cutoff(versions, retention_hours)
    older_versions = versions.filter(col("committed_at") <= cutoff).select(
        "table_name", "committed_at", "version_id"
    )
    current_at_cutoff = last_per_key(
        older_versions, ["table_name"], ["committed_at", "version_id"]
    )
    flagged = versions.join(
        current_at_cutoff.selectExpr("version_id", "true AS kept"), "version_id", "left"
    )
    return flagged.withColumn("kept", coalesce("kept", col("committed_at") > cutoff))


def find_removable_files(
    versions: DataFrame,
    manifests: DataFrame,
    files: DataFrame,
    retention_hours: int = RETENTION_HOURS,
) -> DataFrame:
    """Return the `files` that no retained version references, with the `reason` and last reference time.

    A file is 'expired' if only older versions reference it, and an 'orphan' if no committed version does.
    Files not known to be older than the cutoff are excluded, as they may belong to an in-progress write.
    """
    committed = with_retention_flag(versions, retention_hours).select(
        "version_id", "committed_at", "kept"
    )
    file_references = (
        join_details(manifests, committed, ["version_id"])
        .groupBy("file_id")
        .agg(
            bool_or("kept").alias("needed"),
            F.max("committed_at").alias("last_named_at"),
        )
    )
    return (
        files.filter(col("modified_at") < _retention_cutoff(versions, retention_hours))
        .join(file_references, "file_id", "left")
        .filter("needed IS NOT TRUE")
        .withColumn("reason", expr("if(needed IS NULL, 'orphan', 'expired')"))
        .select("file_id", "path", "size_bytes", "reason", "last_named_at")
    )


def _retention_cutoff(versions: DataFrame, retention_hours: int) -> Column:
    return versions.agg(
        F.max("committed_at") - make_dt_interval(hours=lit(retention_hours))
    ).scalar()
