"""Predict refusal probability by logistic regression on a listing's month, its list and its age within that list."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit, stddev_pop

from registerflow.functions.dates import month_start
from registerflow.functions.decisions import APPROVED, REFUSED
from registerflow.operators.joins import join_details
from registerflow.sources.scratch import materialize
from registerflow.sources.warehouse import Warehouse

HOLDOUT_CONDITION = "application_number % 5 = 0"
# Pseudo-counts that shrink a month's refusal rate towards the overall rate, and a list's towards its month's.
MONTH_PRIOR_ROWS = 200
LIST_PRIOR_ROWS = 40
# Probabilities are bounded to [EPSILON, 1 - EPSILON].
EPSILON = 1e-6

FEATURES = {
    "age": "age",
    "age_if_old": "greatest(age, 0)",
    "age_if_very_old": "greatest(age - 1.5, 0)",
    "month_odds": "ln(month_share / (1 - month_share))",
    "list_odds": "ln(list_share / (1 - list_share))",
}


def build_risk_features(register: DataFrame) -> DataFrame:
    """Return the approved and refused listings with `refused`, `held_out` and the `FEATURES` columns.

    A number's age is how many standard deviations it lies below its list's mean number. Refusal
    rates come from training rows only, and the per-list rate is leave-one-out: it excludes the current row.
    """
    listings = register.select(
        "id",
        "application_number",
        "source_file",
        month_start("date_range_start").alias("month"),
        F.expr(
            f"CASE decision WHEN '{REFUSED}' THEN true WHEN '{APPROVED}' THEN false END AS refused"
        ),
        F.expr(HOLDOUT_CONDITION).alias("held_out"),
    ).withColumn("known", F.expr("if(held_out, NULL, int(refused))"))
    list_stats = materialize(
        listings.groupBy("source_file", "month").agg(
            avg("application_number").alias("mean_number"),
            stddev_pop("application_number").alias("spread"),
            count("known").alias("list_rows"),
            F.expr("count_if(known = 1) AS list_refusals"),
        )
    )
    overall_rate = list_stats.agg(
        F.expr("(sum(list_refusals) + 1) / (sum(list_rows) + 2)")
    ).scalar()
    monthly_rates = (
        list_stats.groupBy("month")
        .agg(F.sum("list_refusals").alias("refusals"), F.sum("list_rows").alias("size"))
        .withColumn("overall", overall_rate)
        .selectExpr(
            "month",
            f"(refusals + overall * {MONTH_PRIOR_ROWS}) / (size + {MONTH_PRIOR_ROWS}) AS month_share",
        )
    )
    age_expr = (
        "least(greatest((mean_number - application_number) / (spread + 1), -4), 4)"
    )
    list_rate_expr = f"""(list_refusals - coalesce(known, 0) + month_share * {LIST_PRIOR_ROWS})
        / (list_rows - if(known IS NULL, 0, 1) + {LIST_PRIOR_ROWS})"""
    return (
        join_details(
            listings.filter("refused IS NOT NULL"),
            join_details(list_stats, monthly_rates, ["month"]),
            ["source_file", "month"],
        )
        .withColumns({"age": F.expr(age_expr), "list_share": F.expr(list_rate_expr)})
        .withColumns({name: F.expr(expr) for name, expr in FEATURES.items()})
        .select("id", "application_number", "refused", "held_out", *FEATURES)
    )


def fit_refusal_risk(train_df: DataFrame) -> DataFrame:
    """Fit the model and return it as a single row with an `intercept` and a weight for each of `FEATURES`."""
    spark = train_df.sparkSession
    listings = train_df.selectExpr(*FEATURES, "double(refused) AS label")
    # One row per class with all-zero features keeps the fit finite when the data has a single class or is empty.
    prior_rows = spark.range(2, numPartitions=1).selectExpr(
        *("0D" for _ in FEATURES), "double(id)"
    )
    examples = materialize(listings.union(prior_rows)).withColumn(
        "features", array_to_vector(array(*FEATURES))
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-5, tol=1e-3).fit(
        examples
    )
    weights = {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
    }
    return spark.range(1, numPartitions=1).select(
        *(lit(weight).alias(name) for name, weight in weights.items())
    )


def with_refusal_probability(listings: DataFrame, model: DataFrame) -> DataFrame:
    """Score rows from `build_risk_features` with a model from `fit_refusal_risk`."""
    weights = model.first()
    log_odds = sum(
        (col(name) * weights[name] for name in FEATURES), lit(weights.intercept)
    )
    return listings.withColumn(
        "refusal_probability", EPSILON + (1 - 2 * EPSILON) / (1 + exp(-log_odds))
    )


def evaluate_refusal_risk(warehouse: Warehouse, register: DataFrame) -> DataFrame:
    """Publish `refusal_risk_model`, and use it to score the holdout set.

    Writes the mean log losses of the model and a baseline to `refusal_risk_losses`. The baseline
    always predicts the training set's refusal rate.
    """
    listings = build_risk_features(register)
    model = warehouse.publish(
        "refusal_risk_model", fit_refusal_risk(listings.filter("NOT held_out"))
    )
    scored_df = with_refusal_probability(listings.filter("held_out"), model)
    scores = warehouse.publish(
        "refusal_risk_scores", scored_df.drop("held_out", *FEATURES)
    )

    train_df = register.filter(f"NOT {HOLDOUT_CONDITION}").filter(
        col("decision").isin(APPROVED, REFUSED)
    )
    base_rate = train_df.agg(avg((col("decision") == REFUSED).cast("int"))).scalar()
    losses = scores.withColumn("share", base_rate).selectExpr(
        "-avg(ln(if(refused, refusal_probability, 1 - refusal_probability))) AS model_loss",
        f"-avg(ln(greatest(if(refused, share, 1 - share), {EPSILON}))) AS baseline_loss",
    )
    warehouse.publish("refusal_risk_losses", losses)
    return scores
