"""Ridge regression from Gram matrices, computed for all cross-validation folds in a single pass."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexastat.functions.expressions import double_literal


def compute_moments(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    fold: str = "0",
    num_folds: int = 1,
) -> np.ndarray:
    """Compute the Gram matrix (sums of pairwise products) of `(1, *features, target)` for each fold.

    `features`, `target` and the zero-based `fold` must be non-null SQL expressions. The result size depends only on
    the number of features and folds. Summing the matrices of several folds gives the matrix of their union.
    """
    num_terms = len(features) + 2

    def accumulate_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_folds, num_terms, num_terms))
        for batch in batches:
            fold_ids, *columns = (column.to_numpy() for column in batch.columns)
            values = np.column_stack(columns)
            for fold_id in range(num_folds):
                rows = values[fold_ids == fold_id]
                sums[fold_id] += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(sums.size), "product": sums.ravel()})

    terms = (
        f"double({term}) AS term_{index}"
        for index, term in enumerate(["1", *features, target])
    )
    partial_sums = df.selectExpr(f"{fold} AS fold", *terms).mapInArrow(
        accumulate_products, "cell bigint, product double"
    )
    totals = np.zeros(num_folds * num_terms * num_terms)
    for flat_index, total in (
        partial_sums.groupBy("cell").sum("product").take(totals.size)
    ):
        totals[flat_index] = total
    return totals.reshape(num_folds, num_terms, num_terms)


def fit_ridge(gram_matrix: np.ndarray, penalty: float = 0.1) -> list[float]:
    """Fit the intercept and coefficients from one `compute_moments` matrix; all are 0 for an empty training set."""
    penalty_matrix = np.diag([0.0] + [penalty] * (len(gram_matrix) - 2))
    return np.linalg.lstsq(
        gram_matrix[:-1, :-1] + penalty_matrix, gram_matrix[:-1, -1]
    )[0].tolist()


def prediction_sql(coefficients: Sequence[float], features: Sequence[str]) -> str:
    """Return the SQL expression for the fitted value."""
    terms = (
        f"{double_literal(coefficient)} * ({term})"
        for coefficient, term in zip(coefficients, ["1", *features], strict=True)
    )
    return f"({' + '.join(terms)})"


def log_ratio(value: str, baseline: float) -> str:
    """Return SQL for the feature `ln(value / baseline)`, defaulting to 0 for null or non-positive values."""
    return f"coalesce(ln(double({value}) / {double_literal(baseline)}), 0)"
