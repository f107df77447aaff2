"""Chinese-language display strings and formatting for the dashboard and search page."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    format_number,
    format_string,
    lit,
    lower,
    month,
    regexp_extract,
    regexp_replace,
    when,
)

from registerflow.functions.decisions import APPROVED

# Date formats and the range separator.
MONTH_DAY_FORMAT = "M月d日"
DAY_FORMAT = "d日"
LONG_DATE_FORMAT = "yyyy年MM月dd日"
RANGE_SEPARATOR = " 至 "

# Placeholders for missing values.
MISSING_DATE_TEXT = "None"
NO_DATA_TEXT = "暂无数据"
PARSING_TEXT = "数据解析中"
NO_UPDATE_TIME_TEXT = "无法获取"

# Search page response messages.
NUMBER_REQUIRED_MESSAGE = "请输入申请号"
DIGITS_ONLY_MESSAGE = "申请号应为数字"
NOT_FOUND_MESSAGE = "未找到申请号 %s 的记录"
SEARCH_FAILED_MESSAGE = "查询时发生错误"
APPROVED_TEXT = "✅ 申请获批"
REFUSED_TEXT = "❌ 申请被拒"


def format_period_label(
    start_col: str = "date_range_start", end_col: str = "date_range_end"
) -> Column:
    """Format a period without the year: '6月1日-7日' within a month, otherwise '5月26日-6月1日'.

    If either date is null, fall back to the full range format: '2025-06-01 至 None'.
    """
    same_month = month(start_col) == month(end_col)
    end_label = when(same_month, date_format(end_col, DAY_FORMAT)).otherwise(
        date_format(end_col, MONTH_DAY_FORMAT)
    )
    fallback_labels = [
        coalesce(col(name).cast("string"), lit(MISSING_DATE_TEXT))
        for name in (start_col, end_col)
    ]
    return coalesce(
        concat(date_format(start_col, MONTH_DAY_FORMAT), lit("-"), end_label),
        format_range(*fallback_labels),
    )


def format_range(start: Column | str, end: Column | str) -> Column:
    """Join two strings as 'start 至 end'."""
    return concat_ws(RANGE_SEPARATOR, start, end)


def format_long_date(date_col: Column | str) -> Column:
    """Format a date like '2025年06月01日'."""
    return date_format(date_col, LONG_DATE_FORMAT)


def long_timestamp(moment: Column) -> Column:
    """A zone-less timestamp like '2025年06月01日 07:05:09'."""
    time_suffix = regexp_extract(moment.cast("string"), r" \d\d:\d\d:\d\d", 0)
    return concat(format_long_date(moment.cast("date")), time_suffix)


def count_text(count: Column | str) -> Column:
    """Format a count with commas as thousands separators."""
    return format_number(count, 0)


def percent_text(rate: Column) -> Column:
    """Format a rate like '12.3%', or '12%' for a whole number."""
    return concat(regexp_replace(rate.cast("string"), r"\.0\z", ""), lit("%"))


def decision_css_class(decision: Column) -> Column:
    """Return a search result's CSS class: 'approved' for a case-insensitive match, otherwise 'refused'."""
    return when(lower(decision) == APPROVED.lower(), "approved").otherwise("refused")


def decision_text(decision: Column) -> Column:
    """Return a search result's label. Any value other than exactly 'Approved' is shown as refused."""
    return when(decision == APPROVED, APPROVED_TEXT).otherwise(REFUSED_TEXT)


def failure_message(status: Column, search_text: Column) -> Column:
    """Return the message for a search with no result, given the request status and stripped search text."""
    return (
        when(status == "empty", NUMBER_REQUIRED_MESSAGE)
        .when(status == "non_numeric", DIGITS_ONLY_MESSAGE)
        .when(status == "invalid", SEARCH_FAILED_MESSAGE)
        .otherwise(format_string(NOT_FOUND_MESSAGE, search_text))
    )
