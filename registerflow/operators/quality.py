"""Data quality checks for the register."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from registerflow.functions import display
from registerflow.functions.decisions import APPROVED, NOT_AVAILABLE, REFUSED
from registerflow.operators.joins import join_details
from registerflow.operators.periods import MAX_PLAUSIBLE_PERIOD_DAYS
from registerflow.sources.tables import PERIOD_COLUMNS

# Maps each rule name to a SQL predicate that is true for violating rows.
QUALITY_RULES = {
    "undated": "date_range_start IS NULL OR date_range_end IS NULL",
    "reversed_period": "date_range_start > date_range_end",
    "long_period": f"datediff(date_range_end, date_range_start) > {MAX_PLAUSIBLE_PERIOD_DAYS}",
    "future_period": "date_range_end > date(processed_date)",
    "missing_decision": f"decision IN ('', '{NOT_AVAILABLE}')",
    "unknown_decision": f"decision NOT IN ('', '{NOT_AVAILABLE}', '{APPROVED}', '{REFUSED}')",
    "contradicted": "decided_differently",
}


def find_rule_violations(register: DataFrame) -> DataFrame:
    """Return one row per register row and violated `rule`."""
    application_key = ["application_number", *PERIOD_COLUMNS]
    conflicts = (
        register.dropna(subset=PERIOD_COLUMNS)
        .groupBy(*application_key)
        .agg(expr("min(decision) != max(decision) AS decided_differently"))
        .filter("decided_differently")
    )
    violation_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in QUALITY_RULES.items()
    )
    return (
        join_details(register, conflicts, application_key, "left")
        .selectExpr(*register.columns, f"explode(array({violation_exprs})) AS rule")
        .filter("rule IS NOT NULL")
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Count violating rows and files per rule, including rules with no violations."""
    all_rules = violations.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(QUALITY_RULES))).alias("rule")
    )
    return (
        violations.select("rule", "source_file")
        .unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule")
        .agg(
            count("source_file").alias("bad_rows"),
            count_distinct("source_file").alias("bad_files"),
        )
    )


def find_misspelt_decisions(register: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return unrecognized decision values, each fuzzy-matched to a known decision within `max_edits`, if any."""
    normalized = lower(regexp_replace("decision", "[^A-Za-z]+", ""))
    edit_distances = {
        label: levenshtein(normalized, lit(label.lower()), max_edits)
        for label in (APPROVED, REFUSED)
    }
    candidates = (
        when(
            distance >= 0,
            struct(lit(label).alias("likely_decision"), distance.alias("edits")),
        )
        for label, distance in edit_distances.items()
    )
    return (
        register.filter(~col("decision").isin(APPROVED, REFUSED, NOT_AVAILABLE))
        .groupBy("decision")
        .agg(count("*").alias("records"), count_distinct("source_file").alias("files"))
        .withColumn("guess", coalesce(*candidates))
        .select("decision", "records", "files", "guess.*")
    )


def audit_displayed_decisions(register: DataFrame) -> DataFrame:
    """Report how the search page renders each stored decision, flagging non-refusals shown as refusals as `misleading`."""
    decision = col("decision")
    display_text = display.decision_text(decision)
    return register.groupBy("decision").agg(
        count("*").alias("records"),
        display.decision_css_class(decision).alias("display_class"),
        display_text.alias("display_text"),
        (
            (display_text == display.REFUSED_TEXT)
            & (lower(decision) != REFUSED.lower())
        ).alias("misleading"),
    )
