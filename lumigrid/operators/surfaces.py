"""Scalable fitting of smooth polynomial surfaces by robust least squares."""

import itertools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumigrid.functions.binning import Axis

# Regularisation keeps the fit stable when the data cover only part of the axis ranges.
_RIDGE_PENALTY = 0.01
_IRLS_ITERATIONS = 6


@dataclass(frozen=True)
class PolynomialSurface:
    """A polynomial of total ``degree`` in the ``inputs`` columns, each clamped to its axis range."""

    inputs: dict[str, Axis]
    degree: int

    @property
    def _powers(self) -> list[tuple[int, ...]]:
        all_powers = itertools.product(range(self.degree + 1), repeat=len(self.inputs))
        return [powers for powers in all_powers if sum(powers) <= self.degree]

    def _scaled(self) -> dict[str, Column]:
        """Rescale each input from its axis range to [-1, 1], clamping out-of-range values."""
        scaled_cols = {}
        for name, axis in self.inputs.items():
            normalised = 2 * (F.col(name) - axis.low) / (axis.high - axis.low) - 1
            scaled_cols[f"scaled_{name}"] = F.least(
                F.greatest(normalised, F.lit(-1.0)), F.lit(1.0)
            )
        return scaled_cols

    def fit(self, df: DataFrame, key_col: str, target_col: str) -> DataFrame:
        """Fit one ``model`` per value of the integer ``key_col``, plus a pooled one with a null key.

        Rows are pre-aggregated into the bins of the axes, which bounds the memory used by each fit.
        """
        scaled_cols = self._scaled()
        powers = np.array(self._powers)
        feature_cols = list(scaled_cols)
        bins = [
            F.floor(F.col(name) * axis.bins / 2)
            for name, axis in zip(feature_cols, self.inputs.values(), strict=True)
        ]
        means = [F.avg(name).alias(name) for name in [*feature_cols, target_col]]
        binned = (
            df.withColumns(scaled_cols)
            .groupBy(key_col, *bins)
            .agg(F.count("*").alias("n"), *means)
        )

        def fit_group(keys: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            design_matrix = np.prod(
                pdf[feature_cols].to_numpy()[:, None, :] ** powers, axis=2
            )
            targets = pdf[target_col].to_numpy()
            penalty = np.diag(_RIDGE_PENALTY * powers.any(axis=1))
            coefficients = _fit_huber(design_matrix, targets, pdf.n.to_numpy(), penalty)
            model = {
                "coefficients": coefficients,
                "low": targets.min(),
                "high": targets.max(),
            }
            return pd.DataFrame({key_col: pd.array(keys, "Int64"), "model": [model]})

        schema = f"{key_col} long, model struct<coefficients: array<double>, low: double, high: double>"
        rollup_key = F.explode(F.array(key_col, F.lit(None))).alias(key_col)
        grouped = binned.select(rollup_key, "n", *feature_cols, target_col).groupBy(
            key_col
        )
        return grouped.applyInPandas(fit_group, schema)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace the ``model`` column with its prediction, clamped to the fitted target range."""
        scaled_cols = self._scaled()
        terms = []
        for index, powers in enumerate(self._powers):
            factors = [
                name
                for name, k in zip(scaled_cols, powers, strict=True)
                for _ in range(k)
            ]
            terms.append(" * ".join([f"model.coefficients[{index}]", *factors]))
        prediction = F.expr(
            f"least(greatest({' + '.join(terms)}, model.low), model.high)"
        )
        return (
            df.withColumns(scaled_cols)
            .withColumn(output_col, prediction)
            .drop("model", *scaled_cols)
        )


def _fit_huber(
    design_matrix: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Fit a Huber regression, down-weighting bins with an absolute residual over twice the median."""
    weights = counts
    for _ in range(_IRLS_ITERATIONS):
        weighted = design_matrix.T * weights
        coefficients = np.linalg.solve(
            weighted @ design_matrix + penalty, weighted @ targets
        )
        abs_residuals = np.abs(targets - design_matrix @ coefficients)
        threshold = 2 * np.median(abs_residuals) + np.finfo(float).eps
        weights = counts * threshold / np.maximum(abs_residuals, threshold)
    return coefficients
