"""Tests for the month-partitioned register and the period drilldown by source file."""

from datetime import date

from registerflow.jobs import periods
from registerflow.plans.reporting import period_drilldown
from registerflow.session import temporary_settings
from registerflow.sources.scratch import materialize
from tests.support import (
    parse_timestamp,
    parse_date,
    get_executed_plan,
    create_df,
    to_local_path,
    sort_rows,
)

PERIODS_SCHEMA = "date_range_start DATE, date_range_end DATE"
PROCESSED_AT = parse_timestamp("2025-01-01")


def make_week_period(month: int, start_day: int) -> tuple[date, date]:
    return date(2024, month, start_day), date(2024, month, start_day + 6)


def test_period_join_prunes_month_partitions(spark, warehouse):
    date_ranges = [
        *(
            make_week_period(month, start_day)
            for month in range(1, 13)
            for start_day in (1, 2)
        ),
        (None, None),
        (None, make_week_period(3, 1)[1]),
    ]
    rows = [
        (n, n, "Refused", "a.pdf", *date_range, PROCESSED_AT)
        for n, date_range in enumerate(date_ranges)
    ]
    partitioned_df = periods.partition_by_period(
        warehouse, create_df(spark, rows, "decision_register")
    )
    assert sort_rows(partitioned_df.drop("start_month")) == sort_rows(rows)

    # Deliberately corrupt the partitions that should be pruned, so scanning any of them fails.
    files = list(
        to_local_path(warehouse.export_folder(periods.BY_PERIOD_TABLE)).glob(
            "start_month=*/*.parquet"
        )
    )
    for file in files:
        if file.parent.name.removeprefix("start_month=") not in (
            "2024-03",
            "2024-11",
            periods.UNDATED_PARTITION,
        ):
            file.write_bytes(b"no longer Parquet")
    selected_periods = [
        make_week_period(3, 1),
        make_week_period(3, 1),
        make_week_period(11, 2),
        make_week_period(11, 9),
        (None, None),
        (parse_date("1999-01-01"), None),
    ]
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for periods_df in (
            create_df(spark, selected_periods, PERIODS_SCHEMA),
            materialize(create_df(spark, selected_periods, PERIODS_SCHEMA)),
        ):
            result_df = periods.read_periods(warehouse, periods_df)
            assert sort_rows(result_df) == sort_rows(
                [row for row in rows if row[4:6] in selected_periods]
            )
            assert len(
                files
            ) == 13 and "dynamicpruningexpression(start_month" in get_executed_plan(
                result_df
            )


def test_drilldown_groups_by_source_file_and_replaces_stale_export(
    spark, data, warehouse
):
    def run_drilldown(periods_df=None) -> list[tuple]:
        return sort_rows(period_drilldown(spark, data.path, warehouse.root, periods_df))

    assert run_drilldown() == []
    listings = [("Refused", "a.pdf", make_week_period(7, 1))] * 2 + [
        ("refused", "a.pdf", make_week_period(7, 1))
    ]
    listings += [
        ("Refused", "b.pdf", make_week_period(month, 1)) for month in range(1, 8)
    ]
    listings += [("Approved", "c.pdf", make_week_period(7, 2))] + [
        ("Refused", "d.pdf", (make_week_period(8, 1)[0], None))
    ] * 9
    data.add(
        "decision_register",
        [
            (n, 1, decision, name, *date_range, PROCESSED_AT)
            for n, (decision, name, date_range) in enumerate(listings)
        ],
    )
    assert run_drilldown() == sort_rows(
        [
            (*make_week_period(7, 1), "a.pdf", 3, 2, 66.67, 2 / 3),
            (*make_week_period(7, 1), "b.pdf", 1, 1, 100.0, 1 / 3),
        ]
        + [
            (*make_week_period(month, 1), "b.pdf", 1, 1, 100.0, 1.0)
            for month in range(1, 5)
        ]
    )
    assert run_drilldown(
        create_df(spark, [make_week_period(7, 2)], PERIODS_SCHEMA)
    ) == [(*make_week_period(7, 2), "c.pdf", 1, 0, 0.0, None)]
