"""Alerts on anomalous refusal rates that stay correct when decision lists arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from registerflow.functions.dates import week_start
from registerflow.functions.decisions import refusal_count_aggs
from registerflow.operators.joins import semi_join, anti_join
from registerflow.operators.publishers import find_anomalous_weeks
from registerflow.session import task_count
from registerflow.sources.scratch import materialize
from registerflow.sources.warehouse import Warehouse
from registerflow.streaming.runner import run_available_now

PUBLISHER_WEEK_KEY = ["publisher", "week_start"]
WEEKLY_COUNTS_SCHEMA = (
    "publisher STRING, week_start DATE, total_applications BIGINT, refused_count BIGINT"
)
ALERTS_SCHEMA = f"{WEEKLY_COUNTS_SCHEMA}, baseline_share DOUBLE, z_score DOUBLE"
ALERT_LOG_SCHEMA = (
    "revision BIGINT, publisher STRING, week_start DATE, event STRING, z_score DOUBLE"
)


def track_refusal_alerts(
    warehouse: Warehouse,
    listings_df: DataFrame,
    origins_df: DataFrame,
    baseline_weeks: int = 12,
) -> DataFrame:
    """Update `refusal_alerts` to match `find_anomalous_weeks` for the register rows seen so far, and return it.

    Running counts per publisher and week are kept in Spark state. Each micro-batch re-evaluates the weeks it
    updates and any later weeks whose baseline includes them. Raised and withdrawn alerts are first written to
    `refusal_alert_log` under the next version of the alerts table, so a replayed batch logs no duplicates.
    """
    counts_table = warehouse.table(
        "publisher_weeks", WEEKLY_COUNTS_SCHEMA, arranged_by="publisher"
    )
    alerts_table = warehouse.table(
        "refusal_alerts", ALERTS_SCHEMA, arranged_by="publisher"
    )
    log_table = warehouse.table("refusal_alert_log", ALERT_LOG_SCHEMA)
    counts_df = (
        listings_df.filter("date_range_start IS NOT NULL")
        .join(materialize(origins_df), "source_file")
        .groupBy("publisher", week_start("date_range_start").alias("week_start"))
        .agg(*refusal_count_aggs())
    )

    def apply_batch(batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df)
        counts_table.upsert(updates_df, PUBLISHER_WEEK_KEY)
        weeks_expr = f"explode(sequence(week_start, week_start + {7 * baseline_weeks}, INTERVAL 7 DAYS)) AS week_start"
        affected_weeks_df = updates_df.selectExpr("publisher", weeks_expr)
        history_df = counts_table.read_groups(updates_df.select("publisher"))
        anomalies_df = materialize(
            semi_join(
                find_anomalous_weeks(history_df, baseline_weeks),
                affected_weeks_df,
                PUBLISHER_WEEK_KEY,
            )
        )
        active_alerts_df = alerts_table.read_groups(affected_weeks_df)

        raised_df = anti_join(
            anomalies_df, active_alerts_df, PUBLISHER_WEEK_KEY
        ).withColumn("event", lit("raised"))
        withdrawn_df = anti_join(
            active_alerts_df, anomalies_df, PUBLISHER_WEEK_KEY
        ).withColumn("event", lit("withdrawn"))
        revision = alerts_table.version() + 1
        if log_table.read().filter(col("revision") == revision).isEmpty():
            log_table.append(
                raised_df.union(withdrawn_df).withColumn("revision", lit(revision))
            )
        alerts_table.replace_groups(affected_weeks_df, anomalies_df)

    settings = {"spark.sql.shuffle.partitions": str(task_count(warehouse.spark))}
    run_available_now(
        warehouse, "refusal_alerts", counts_df, apply_batch, "update", settings
    )
    return alerts_table.read()
