"""Tests for parsing periods from file names and listings from cells, and for display formatting."""

import sys
import unicodedata
from datetime import timedelta

from pyspark.sql.functions import col

from registerflow.functions import display
from registerflow.functions.dates import week_key
from registerflow.functions.decisions import round_half_even
from registerflow.functions.text import ascii_digits
from registerflow.operators.periods import with_filename_period
from registerflow.operators.rows import get_invalid_rows, get_valid_rows
from tests.support import parse_timestamp, parse_date, create_df, sort_rows


def values(spark, inputs: list, data_type: str, column_fn) -> list:
    df = create_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_parses_periods_from_file_names(spark):
    cases = [
        ("21st_June_to_27th_June_2025.pdf", 1, "2025-06-21", "2025-06-27", False),
        ("2_to_8_June_2025.pdf", 2, "2025-06-02", "2025-06-08", False),
        ("28-December-to-3-January-2025.pdf", 1, "2025-12-28", "2026-01-03", False),
        ("List 26 may to 1 JUNE 2025", 1, "2025-05-26", "2025-06-01", False),
        (
            "20250601_June_to_7_June_20259-v1.2.pdf",
            1,
            "2025-06-01",
            "2025-06-07",
            False,
        ),
        (
            "1_to_2_May_2024 or 3_June_to_4_June_2025.pdf",
            1,
            "2025-06-03",
            "2025-06-04",
            False,
        ),
        ("30_December_2024_to_5_January_2025.pdf", 2, "2025-01-24", "2026-01-05", True),
        ("1_May_to_1_June_2025.pdf", 1, "2025-05-01", "2025-06-01", False),
        ("1_May_to_2_June_2025.pdf", 1, "2025-05-01", "2025-06-02", True),
        ("..1_to_7_June_0001", 2, "0001-06-01", "0001-06-07", False),
        ("list.1_to_7_June_2025", None, None, None, False),
        ("1 Jun to 7 Jun 2025.pdf", 1, None, None, False),
        ("29_February_to_6_March_2025.pdf", 1, None, None, False),
        ("31_December_to_29_February_2024.pdf", 1, None, None, False),
        ("31_December_to_29_February_2023.pdf", 1, None, None, False),
        ("31_December_to_1_January_9999.pdf", 1, None, None, False),
        ("0_to_7_June_2025.pdf", 2, None, None, False),
        ("1_to_7_June_0000.pdf", 2, None, None, False),
        ("1ST_June_to_7TH_June_2025.pdf", None, None, None, False),
        ("1__June_to_7_June_2025.pdf", None, None, None, False),
        ("1%20June%20to%207%20June%202025.pdf", None, None, None, False),
        ("", None, None, None, False),
    ]
    file_names_df = create_df(spark, [case[:1] for case in cases], "file_name STRING")
    expected = [
        (
            name,
            pattern_id,
            start and parse_date(start),
            end and parse_date(end),
            is_suspect,
        )
        for name, pattern_id, start, end, is_suspect in cases
    ]
    assert sort_rows(with_filename_period(file_names_df)) == sort_rows(expected)


def test_every_row_is_valid_or_has_rejection_reason(spark):
    valid_cases = [
        ([" 71620001 ", "Refused\n"], 71620001, "Refused"),
        (["\u3000007\xa0", None], 7, "N/A"),
        (["１٢", ""], 12, "N/A"),
        (["9223372036854775807", "  "], 2**63 - 1, ""),
        (["1", "Application", "Number", "decision"], 1, "Application"),
    ]
    invalid_cases = [
        (None, "empty_row", False),
        ([], "empty_row", False),
        (["Decision"], "header", False),
        (["7", None, "Decision pending"], "header", True),
        (["7"], "one_cell", False),
        ([None, "Approved"], "no_number", False),
        (["\t", "Approved"], "no_number", False),
        (["7²", "Approved"], "not_digits", False),
        (["\u200b7", "Approved"], "not_digits", False),
        (["-7", "Approved"], "not_digits", False),
        (["9223372036854775808", "Approved"], "too_large", False),
    ]
    df = create_df(
        spark, [case[:1] for case in valid_cases + invalid_cases], "cells ARRAY<STRING>"
    )
    assert sort_rows(get_valid_rows(df)) == sort_rows(
        [case[1:] for case in valid_cases]
    )
    assert sort_rows(get_invalid_rows(df)) == sort_rows(invalid_cases)


def test_normalizes_all_unicode_digits_to_ascii(spark):
    digits = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if unicodedata.category(chr(code_point)) == "Nd"
    ]
    assert values(spark, digits, "STRING", ascii_digits) == [
        str(unicodedata.decimal(digit)) for digit in digits
    ]


def test_week_keys_match_strftime(spark):
    days = [parse_date("2019-12-20") + timedelta(offset) for offset in range(3000)]
    assert values(spark, days, "DATE", week_key) == [f"{day:%Y-%U}" for day in days]


def test_rounds_half_to_even_on_scaled_double(spark):
    rates = [0.125, 0.375, 0.575, 2.675, 12.345]
    assert values(spark, rates, "DOUBLE", lambda x: round_half_even(x, 2)) == [
        0.12,
        0.38,
        0.57,
        2.68,
        12.34,
    ]
    assert values(
        spark, [0.25, 0.35, 2.45], "DOUBLE", lambda x: round_half_even(x, 1)
    ) == [0.2, 0.4, 2.4]


def test_display_formatting(spark):
    label_cases = [
        (parse_date("2025-06-01"), parse_date("2025-06-07"), "6月1日-7日"),
        (parse_date("2025-05-26"), parse_date("2025-06-01"), "5月26日-6月1日"),
        (parse_date("2025-01-24"), parse_date("2026-01-05"), "1月24日-5日"),
        (parse_date("2025-06-01"), None, "2025-06-01 至 None"),
        (None, None, "None 至 None"),
    ]
    periods_df = create_df(
        spark,
        [case[:2] for case in label_cases],
        "date_range_start DATE, date_range_end DATE",
    )
    assert sort_rows(
        periods_df.withColumn("label", display.format_period_label())
    ) == sort_rows(label_cases)
    assert values(spark, [12.3, 12.0, 0.0, 100.0], "DOUBLE", display.percent_text) == [
        "12.3%",
        "12%",
        "0%",
        "100%",
    ]
    assert values(spark, [0, 1234567], "BIGINT", display.count_text) == [
        "0",
        "1,234,567",
    ]
    subsecond_timestamp = parse_timestamp("2025-06-01 07:05:09.999")
    assert values(
        spark, [subsecond_timestamp], "TIMESTAMP_NTZ", display.long_timestamp
    ) == ["2025年06月01日 07:05:09"]
