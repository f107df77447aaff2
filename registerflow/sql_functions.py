"""The library's business rules as Spark SQL UDFs, for analysts and reporting tools that do not use Python.

The functions are defined in SQL. Spark inlines them into the calling query and optimises the whole plan,
so no Python worker is needed, and a LATERAL call to a table function becomes a regular join.
Use `DESCRIBE FUNCTION EXTENDED name` to see a function's documentation.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from registerflow.functions import display
from registerflow.functions.dates import MONTH_NAMES
from registerflow.functions.decisions import APPROVED, NOT_AVAILABLE, REFUSED
from registerflow.functions.text import (
    ASCII_DIGITS_PATTERN,
    WHITESPACE,
    digit_alphabets,
)
from registerflow.operators import periods
from registerflow.operators.rows import HEADER_TITLES

REGISTER_VIEW = "register"


class SqlFunction(NamedTuple):
    """A SQL UDF definition: table-valued if `returns` is TABLE, otherwise scalar."""

    signature: str
    returns: str
    comment: str
    body: str


def install_functions(
    spark: SparkSession, register_df: DataFrame | None = None
) -> None:
    """Create the session's SQL UDFs. Given `register_df`, also create the `register` view and UDFs that query it."""
    if register_df is not None:
        register_df.createOrReplaceTempView(REGISTER_VIEW)
    for signature, returns, comment, body in standalone_functions() + (
        [] if register_df is None else register_table_functions()
    ):
        declaration = f"{signature} RETURNS {returns} COMMENT {_to_sql_literals(comment)} RETURN {body}"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {declaration}")


def standalone_functions() -> list[SqlFunction]:
    """Return the functions that do not read a table, in dependency order."""
    return [*_parsing_functions(), *_date_functions(), *_formatting_functions()]


def register_table_functions() -> list[SqlFunction]:
    """Return the table-valued functions that query the `register` view."""
    return [
        SqlFunction(
            "lookup(number BIGINT)",
            "TABLE",
            "Every listing of an application number.",
            f"""SELECT source_file, application_number, decision,
                period_label(date_range_start, date_range_end) AS week, processed_date
            FROM {REGISTER_VIEW} WHERE application_number = number""",
        ),
        SqlFunction(
            "period_figures(first_start DATE, last_start DATE)",
            "TABLE",
            "Applications, refusals and their rate for each reporting period that starts within two days.",
            f"""SELECT *, period_label(date_range_start, date_range_end) AS label,
                shown_rate(refused_count, total_applications) AS refusal_rate
            FROM (
                SELECT date_range_start, date_range_end, count(*) AS total_applications,
                    count_if(decision = {_to_sql_literals(REFUSED)}) AS refused_count
                FROM {REGISTER_VIEW} WHERE date_range_start BETWEEN first_start AND last_start
                GROUP BY date_range_start, date_range_end
            )""",
        ),
    ]


def _parsing_functions() -> list[SqlFunction]:
    digits_pattern = _to_sql_literals(ASCII_DIGITS_PATTERN)
    is_header = " OR ".join(
        f"contains(concat_ws(char(10), cells), {_to_sql_literals(title)})"
        for title in HEADER_TITLES
    )
    return [
        SqlFunction(
            "stripped(text STRING)",
            "STRING",
            "The text without leading and trailing Unicode white space.",
            f"btrim(text, {_to_sql_literals(WHITESPACE)})",
        ),
        SqlFunction(
            "ascii_digits(text STRING)",
            "STRING",
            "The stripped text in ASCII digits, or null unless it is a run of decimal digits of any script.",
            f"""if(text RLIKE {digits_pattern}, text,
                regexp_substr(translate(stripped(text), {_to_sql_literals(*digit_alphabets())}), {digits_pattern}))""",
        ),
        SqlFunction(
            "typed_number(text STRING)",
            "BIGINT",
            "The application number in a search text, or null if it holds none.",
            "try_cast(ascii_digits(text) AS BIGINT)",
        ),
        SqlFunction(
            "request_status(text STRING)",
            "STRING",
            "Whether a search text is ok, invalid (too large), non_numeric or empty.",
            """CASE WHEN typed_number(text) IS NOT NULL THEN 'ok' WHEN ascii_digits(text) IS NOT NULL THEN 'invalid'
                WHEN stripped(text) != '' THEN 'non_numeric' ELSE 'empty' END""",
        ),
        SqlFunction(
            "listed_number(cells ARRAY<STRING>)",
            "BIGINT",
            "The application number of a table row, or null if a load drops the row.",
            f"if(size(cells) >= 2 AND NOT ({is_header}), typed_number(get(cells, 0)), NULL)",
        ),
        SqlFunction(
            "listed_decision(cells ARRAY<STRING>)",
            "STRING",
            "The decision that a load stores for a valid table row.",
            f"if(get(cells, 1) != '', stripped(get(cells, 1)), {_to_sql_literals(NOT_AVAILABLE)})",
        ),
    ]


def _date_functions() -> list[SqlFunction]:
    stem = f"regexp_replace(name, {_to_sql_literals(f'{periods.EXTENSION_PATTERN}|{periods.ORDINAL_SUFFIX_PATTERN}')}, '')"
    match_exprs = (
        f"regexp_substr({stem}, {_to_sql_literals(pattern)})"
        for pattern in (periods.TWO_MONTH_PATTERN, periods.ONE_MONTH_PATTERN)
    )
    month_number = f"array_position(array({_to_sql_literals(*MONTH_NAMES.split())}), lower(month_name))"
    return [
        SqlFunction(
            "week_key(moment TIMESTAMP_NTZ)",
            "STRING",
            "The refresh week, like 2025-07. Weeks begin on Sunday.",
            """year(moment) || '-' || lpad(string((dayofyear(moment) + 7 - dayofweek(moment)) DIV 7), 2, '0')""",
        ),
        SqlFunction(
            "named_date(year_no INT, month_name STRING, day_no INT)",
            "DATE",
            "The date for a full English month name in any case, or null if there is no such day.",
            f"""if(year_no BETWEEN 1 AND 9999,
                date(try_make_timestamp_ntz(year_no, int({month_number}), day_no, 0, 0, 0)), NULL)""",
        ),
        SqlFunction(
            "name_period(name STRING)",
            "TABLE",
            "One row: the reporting period that a file name states, with null dates if it states none.",
            f"""WITH phrase AS (
                SELECT split(coalesce({", ".join(match_exprs)}), {_to_sql_literals(periods.SEPARATOR_PATTERN)}) AS words
            ), parts AS (
                SELECT 7 - array_size(words) AS name_form, int(words[0]) AS start_day,
                    words[if(array_size(words) = 6, 1, 3)] AS start_month, int(element_at(words, -3)) AS end_day,
                    element_at(words, -2) AS end_month, int(element_at(words, -1)) AS start_year
                FROM (SELECT explode(array(words)) AS words FROM phrase)
            ), candidates AS (
                SELECT name_form, named_date(start_year, start_month, start_day) AS first_day,
                    named_date(start_year, end_month, end_day) AS same_year,
                    named_date(start_year + 1, end_month, end_day) AS next_year
                FROM parts
            ), dates AS (
                SELECT name_form, first_day, CASE first_day <= same_year WHEN true THEN same_year
                    WHEN false THEN next_year END AS last_day
                FROM candidates
            )
            SELECT name_form, if(last_day IS NULL, NULL, first_day) AS date_range_start, last_day AS date_range_end,
                coalesce(datediff(last_day, first_day) > {periods.MAX_PLAUSIBLE_PERIOD_DAYS}, false) AS suspect_period
            FROM dates""",
        ),
    ]


def _formatting_functions() -> list[SqlFunction]:
    month_day_fmt, day_fmt, missing_date = map(
        _to_sql_literals,
        (display.MONTH_DAY_FORMAT, display.DAY_FORMAT, display.MISSING_DATE_TEXT),
    )
    return [
        SqlFunction(
            "period_label(begins DATE, ends DATE)",
            "STRING",
            "A reporting period without its year, as the dashboard shows it.",
            f"""coalesce(
                date_format(begins, {month_day_fmt}) || '-'
                    || if(month(begins) = month(ends), date_format(ends, {day_fmt}), date_format(ends, {month_day_fmt})),
                coalesce(string(begins), {missing_date}) || {_to_sql_literals(display.RANGE_SEPARATOR)} || coalesce(string(ends), {missing_date})
            )""",
        ),
        SqlFunction(
            "long_date(shown DATE)",
            "STRING",
            "A date with its year, as the dashboard shows it.",
            f"date_format(shown, {_to_sql_literals(display.LONG_DATE_FORMAT)})",
        ),
        SqlFunction(
            "shown_rate(part BIGINT, whole BIGINT)",
            "DOUBLE",
            "A percentage with two decimals, as the dashboard rounds it; null if the whole is 0.",
            "rint(try_divide(part, whole) * 100 * 100) / 100",
        ),
        SqlFunction(
            "decision_text(decision STRING)",
            "STRING",
            "How the search page words a decision.",
            f"if(decision = {_to_sql_literals(APPROVED, display.APPROVED_TEXT, display.REFUSED_TEXT)})",
        ),
        SqlFunction(
            "failure_message(text STRING)",
            "STRING",
            "What the search page answers if a search text finds nothing.",
            f"""CASE request_status(text) WHEN 'ok' THEN format_string({_to_sql_literals(display.NOT_FOUND_MESSAGE)}, stripped(text))
                WHEN 'empty' THEN {_to_sql_literals(display.NUMBER_REQUIRED_MESSAGE)} WHEN 'non_numeric' THEN {_to_sql_literals(display.DIGITS_ONLY_MESSAGE)}
                ELSE {_to_sql_literals(display.SEARCH_FAILED_MESSAGE)} END""",
        ),
    ]


def _to_sql_literals(*values: str) -> str:
    """Format `values` as escaped, comma-separated SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
