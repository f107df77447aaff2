"""Model expected refusals as a publisher factor (strictness) times a month factor, fitted to both marginal totals."""

import json
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    from_json,
    lit,
    log,
    transform,
)

from registerflow.sources.scratch import materialize


class FitState(NamedTuple):
    """The loss, fitted monthly totals and Hessian for given monthly log factors, with all publisher totals matched."""

    loss: float
    month_sums: np.ndarray
    curvature: np.ndarray


def with_expected_refusals(
    monthly_counts: DataFrame, tolerance: float = 1e-10, max_passes: int = 200
) -> DataFrame:
    """Add `expected_refused` to refusal counts per `publisher` and `month_start`.

    The value is (total_applications + 1) times a publisher factor and a month factor, fitted so that
    its sums per publisher and per month equal those of (refused_count + 0.5). The pseudo-counts keep
    every factor positive.

    Each publisher's months are grouped into one row, so its factor can be derived from the month factors without
    a shuffle. Between passes, the driver collects only monthly aggregates, whose size is bounded by the date range.
    """
    cells = materialize(monthly_counts).withColumns(
        {
            "weight": expr("total_applications + 1D"),
            "wanted": expr("refused_count + 0.5D"),
        }
    )
    monthly_totals = sorted(
        cells.groupBy("month_start").sum("weight", "wanted").collect()
    )
    weights, target_totals = (
        np.array([row[column_index] for row in monthly_totals])
        for column_index in (1, 2)
    )
    month_starts = _array_literal(
        [str(row.month_start) for row in monthly_totals], "DATE"
    )
    publishers = materialize(
        cells.withColumn(
            "slot", (array_position(month_starts, col("month_start")) - 1).cast("int")
        )
        .groupBy("publisher")
        .agg(
            F.sum("wanted").alias("wanted"),
            expr(
                "collect_list(struct(slot, weight, month_start, total_applications, refused_count)) AS cells"
            ),
        )
    )
    solution = _solve_log_factors(
        partial(_evaluate_fit, publishers),
        np.log(target_totals / weights),
        target_totals,
        tolerance,
        max_passes,
    )

    log_factors = _array_literal(solution.tolist(), "DOUBLE")
    logits = transform(
        "cells", lambda cell: log(cell["weight"]) + log_factors[cell["slot"]]
    )
    return (
        publishers.withColumn("logs", logits)
        .withColumn(
            "shares", expr("transform(logs, value -> exp(value - array_max(logs)))")
        )
        .withColumn(
            "strictness",
            expr("wanted / aggregate(shares, 0D, (total, share) -> total + share)"),
        )
        .selectExpr("publisher", "strictness", "inline(arrays_zip(cells, shares))")
        .selectExpr("publisher", "cells.*", "strictness * shares AS expected_refused")
        .drop("slot", "weight")
    )


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"ARRAY<{element_type}>")


def _evaluate_fit(publishers: DataFrame, log_factors: np.ndarray) -> FitState:
    """Evaluate the fit in one pass over the publishers. Each task accumulates a month-by-month weighted Gram matrix."""
    month_count = len(log_factors)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        gram_matrix = np.zeros((month_count, month_count))
        for batch in batches:
            cells = batch["cells"].flatten()
            publisher_totals = batch["wanted"].to_numpy()
            publisher_indices = batch["cells"].value_parent_indices().to_numpy()
            month_indices = cells.field("slot").to_numpy()
            logits = np.full((batch.num_rows, month_count), -np.inf)
            logits[publisher_indices, month_indices] = (
                np.log(cells.field("weight").to_numpy()) + log_factors[month_indices]
            )
            log_normalizers = np.logaddexp.reduce(logits, axis=1)
            shares = np.exp(logits - log_normalizers[:, None])
            loss += publisher_totals @ log_normalizers
            gram_matrix += (shares.T * publisher_totals) @ shares
        sums = np.append(gram_matrix, loss)
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    sparse_sums = (
        publishers.mapInArrow(sum_partition, "place BIGINT, value DOUBLE")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    sums = np.zeros(month_count * month_count + 1)
    sums[sparse_sums[0].to_numpy()] = sparse_sums[1].to_numpy()
    gram_matrix = sums[:-1].reshape(month_count, month_count)
    return FitState(
        sums[-1],
        gram_matrix.sum(axis=1),
        np.diag(gram_matrix.sum(axis=1)) - gram_matrix,
    )


def _solve_log_factors(
    evaluate: Callable[[np.ndarray], FitState],
    log_factors: np.ndarray,
    target_totals: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Solve for the log factors whose monthly sums match `target_totals`, using a damped Newton method.

    Iterative proportional fitting would also converge, but takes thousands of passes when
    publishers have few months in common.
    """
    fit, damping = evaluate(log_factors), 1e-3
    for _ in range(max_passes):
        if np.allclose(fit.month_sums, target_totals, rtol=tolerance, atol=0):
            return log_factors
        step = np.linalg.solve(
            fit.curvature + damping * np.diag(target_totals),
            target_totals - fit.month_sums,
        )
        trial_fit = evaluate(log_factors + step)
        # A small step always improves the fit, even when the gain is too small to show in the loss.
        if np.ptp(step) < 0.1 or trial_fit.loss - fit.loss < target_totals @ step:
            log_factors = log_factors + step
            fit = trial_fit
            damping = max(damping / 10, 1e-13)
        else:
            damping *= 10
    raise RuntimeError(f"The month factors did not settle within {max_passes} passes.")
