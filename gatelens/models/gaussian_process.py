"""Gaussian process regression on overlapping tiles, with cost linear in the row count at every length scale.

The RBF kernel is ``amplitude * exp(-distance**2 / (2 * length_scale**2))``, so rows many length scales apart are almost
uncorrelated. Inputs are divided by the length scale and partitioned into fixed-size tiles, and the rows in each tile
and its surrounding halo are averaged on a fine grid of cells. One fixed basis approximates the kernel on every tile.
This bounds the work per task regardless of the length scale, input range or row count.

The marginal likelihood is the product of the tile likelihoods, each conditioned on the preceding tiles in its halo
(Vecchia, 1988). Each prediction uses the posterior of its tile, including the full halo.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.numbers import double
from gatelens.operators.lookups import join_lookup
from gatelens.runtime import checkpoint, spread, repartition_for_compute

NOISE_VARIANCE = 0.1
ROWS_PER_TASK = 50_000

_LENGTHS_PER_DECADE = 6
_AMPLITUDES_PER_DECADE = 16
_ROWS_AT_ONCE = 2048


class Tiling(NamedTuple):
    """Tile ``side`` and ``halo`` in length scales, and the cells per length scale for the search and the final fit.

    The basis drops kernel eigenfunctions whose relative eigenvalue is below ``tolerance``.
    """

    side: int
    halo: int
    search_cells: int
    fit_cells: int
    tolerance: float


class Kernel(NamedTuple):
    """A length scale with its best amplitude, and their log marginal likelihood up to a constant."""

    evidence: float
    length_scale: float
    amplitude: float


class _Basis:
    """Tensor-product basis of per-axis eigenfunctions, whose feature inner products approximate a tile's kernel."""

    def __init__(self, tiling: Tiling, dimensions: int) -> None:
        self._nodes = np.arange(-tiling.halo - 0.8, tiling.side + tiling.halo + 1, 0.4)
        eigenvalues, eigenvectors = np.linalg.eigh(self._kernel(self._nodes))
        joint_eigenvalues = reduce(
            np.multiply.outer, [eigenvalues.clip(0) / eigenvalues.max()] * dimensions
        )
        retained, self._products = np.unique(
            np.nonzero(joint_eigenvalues >= tiling.tolerance), return_inverse=True
        )
        self._whitening = eigenvectors[:, retained] / np.sqrt(eigenvalues[retained])
        self.size = self._products.shape[1]

    def features(self, coords: np.ndarray) -> np.ndarray:
        axis_features = (self._kernel(axis) @ self._whitening for axis in coords.T)
        return math.prod(
            values[:, indices]
            for values, indices in zip(axis_features, self._products, strict=True)
        )

    def sums(self, cells: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the Gram matrix ``X.T @ X`` and moment vector ``X.T @ y``, weighting each cell by its row count."""
        gram = np.zeros((self.size, self.size))
        moments = np.zeros(self.size)
        for start in range(0, len(cells), _ROWS_AT_ONCE):
            features, targets = self.weighted(cells.slice(start, _ROWS_AT_ONCE))
            gram += features.T @ features
            moments += targets @ features
        return gram, moments

    def weighted(self, cells: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sqrt_weights = np.sqrt(cells["weight"].to_numpy())
        return (
            self.features(_places(cells)) * sqrt_weights[:, None],
            cells["y"].to_numpy() * sqrt_weights,
        )

    def _kernel(self, values: np.ndarray) -> np.ndarray:
        # Cap the exponent so distant pairs don't produce subnormal floats, which make arithmetic very slow.
        return np.exp(-np.minimum(np.square(values[:, None] - self._nodes) / 2, 100))


@dataclass(frozen=True)
class Regression:
    """Regression settings: input and target columns, amplitude and length scale search bounds, and tiling."""

    inputs: tuple[str, ...]
    target: str
    amplitudes: tuple[float, float]
    length_scales: tuple[float, float]
    tiling: Tiling


class GaussianProcesses:
    """One Gaussian process per ``training_set``, with standardised targets, all fitted in the same passes.

    Length scales are searched in descending order. The first pass evaluates all whose tile width is at least half the
    largest input standard deviation. The search continues while the shortest one evaluated is best for any set.
    """

    def __init__(self, training_df: DataFrame, regression: Regression) -> None:
        self.rows = training_df
        self._regression = regression
        self._basis = _Basis(regression.tiling, len(regression.inputs))
        target = regression.target
        stddevs_sql = ", ".join(f"stddev_pop({name})" for name in regression.inputs)
        moments = training_df.groupBy("training_set").agg(
            F.expr(
                f"IF(min({target}) = max({target}), min({target}), avg({target})) AS mean"
            ),
            F.expr(
                f"IF(min({target}) = max({target}), 1, stddev_pop({target})) AS std"
            ),
            F.expr(f"greatest(0, {stddevs_sql}) AS spread"),
        )
        stats = moments.collect()
        self._mean, self._std = (
            _case_by_training_set({row.training_set: row[name] for row in stats})
            for name in ("mean", "std")
        )
        self.kernels = self._search(max(row.spread for row in stats)) if stats else {}

    def try_lengths(self, length_scales: Sequence[float]) -> dict[str, list[Kernel]]:
        """Evaluate the given length scales and return their best-amplitude kernels, keyed by training set."""
        basis = self._basis
        amplitudes = _geometric_grid(
            self._regression.amplitudes, _AMPLITUDES_PER_DECADE
        )
        trial_keys = ["training_set", "length_scale"]

        def compute_conditional_evidence(cells: pa.Table) -> pa.Table:
            preceding = cells.filter(cells["is_earlier"])
            evidence = np.zeros(len(amplitudes))
            if len(preceding) < len(cells):
                evidence = _log_marginal_likelihood(
                    basis, cells, amplitudes
                ) - _log_marginal_likelihood(basis, preceding, amplitudes)
            return cells.select(trial_keys)[:1].append_column(
                "evidence", pa.array([evidence])
            )

        keys = [*trial_keys, "tile"]
        scales_sql = f"explode(array({', '.join(map(double, length_scales))}))"
        cells = self._cells(
            spread(self.rows), scales_sql, self._regression.tiling.search_cells
        ).where("home <= tile")
        tiles = repartition_for_compute(
            cells.withColumn("is_earlier", F.expr("home < tile")), *keys
        ).groupBy(*keys)
        schema = "training_set string, length_scale double, evidence array<double>"
        tile_evidence = tiles.applyInArrow(compute_conditional_evidence, schema)
        evidence_terms = tile_evidence.selectExpr(
            *trial_keys, "posexplode(evidence) AS (step, part)"
        )
        # Floating-point sums depend on row order, so round them to keep the selection deterministic.
        total_evidence = evidence_terms.groupBy(*trial_keys, "step").agg(
            F.expr("round(sum(part), 2) AS evidence")
        )
        best_trials = (
            total_evidence.toArrow()
            .to_pandas()
            .sort_values(["evidence", "step"])
            .groupby(trial_keys)
            .last()
        )
        kernels_by_set: dict[str, list[Kernel]] = {}
        for (name, scale), step, evidence in best_trials.itertuples():
            kernels_by_set.setdefault(name, []).append(
                Kernel(evidence, scale, float(amplitudes[step]))
            )
        return kernels_by_set

    def predict(self, df: DataFrame, size: int | None = None) -> DataFrame:
        """Add ``amplitude``, ``length_scale``, and the noise-free posterior mean (``prediction``) and ``std``.

        Each row's ``training_set`` selects its model; rows whose set had no training data are dropped.
        ``size`` is an optional upper bound on the input row count.
        """
        basis = self._basis
        tiling = self._regression.tiling
        keys = ["training_set", "tile"]

        def predict_tile(cells: pa.Table, rows: pa.Table) -> pa.Table:
            values = _posterior(basis, cells, rows) if len(rows) else np.empty((0, 2))
            return rows.append_column("shift", pa.array(values[:, 0])).append_column(
                "scatter", pa.array(values[:, 1])
            )

        amplitude_sql, length_scale_sql = (
            _case_by_training_set(
                {name: getattr(kernel, param) for name, kernel in self.kernels.items()}
            )
            for param in ("amplitude", "length_scale")
        )
        scaled = [f"{name} / length_scale" for name in self._regression.inputs]
        rows_with_model = df.where(F.col("training_set").isin(list(self.kernels)))
        rows = rows_with_model.selectExpr(
            "*", f"{amplitude_sql} AS amplitude", f"{length_scale_sql} AS length_scale"
        )
        rows = rows.selectExpr(
            "*",
            f"array({', '.join(f'floor({x} / {tiling.side})' for x in scaled)}) AS tile",
        )
        rows = rows.withColumn("place", F.expr(self._within_tile(scaled)))
        cells = self._cells(self.rows, length_scale_sql, tiling.fit_cells)
        if (df.count() if size is None else size) > ROWS_PER_TASK:
            salt_counts = checkpoint(
                rows.groupBy(keys).agg(
                    F.expr(f"ceil(count(*) / {ROWS_PER_TASK}) AS share")
                )
            )
            rows = join_lookup(rows, salt_counts, keys).selectExpr(
                "* EXCEPT (share)", "pmod(xxhash64(*), share) AS share"
            )
            cells = join_lookup(cells, salt_counts, keys).withColumn(
                "share", F.expr("explode(sequence(0, share - 1))")
            )
            keys = [*keys, "share"]
        # Both sides may share lineage, so re-alias one side with toDF to avoid ambiguous column references.
        cogrouped = (
            repartition_for_compute(cells.toDF(*cells.columns), *keys)
            .groupBy(keys)
            .cogroup(repartition_for_compute(rows, *keys).groupBy(keys))
        )
        return cogrouped.applyInArrow(
            predict_tile, rows.selectExpr("*", "0D AS shift", "0D AS scatter").schema
        ).selectExpr(
            *df.columns,
            f"{self._mean} + {self._std} * shift AS prediction",
            f"{self._std} * scatter AS std",
            "amplitude",
            "length_scale",
        )

    def describe(self) -> DataFrame:
        """Return one row per training set with its kernel hyperparameters and training mean squared error."""
        grouped_predictions = self.predict(self.rows).groupBy(
            "training_set", "amplitude", "length_scale"
        )
        return grouped_predictions.agg(
            F.expr(f"avg(pow(prediction - {self._regression.target}, 2)) AS mse")
        )

    def _search(self, max_input_std: float) -> dict[str, Kernel]:
        scales = _geometric_grid(
            self._regression.length_scales, _LENGTHS_PER_DECADE
        ).tolist()
        num_tried = max(
            2,
            sum(
                scale * self._regression.tiling.side >= max_input_std / 2
                for scale in scales
            ),
        )
        best = {
            name: max(kernels)
            for name, kernels in self.try_lengths(scales[:num_tried]).items()
        }
        while num_tried < len(scales) and any(
            kernel.length_scale == scales[num_tried - 1] for kernel in best.values()
        ):
            best = {
                name: max(best[name], *kernels)
                for name, kernels in self.try_lengths([scales[num_tried]]).items()
            }
            num_tried += 1
        return best

    def _cells(
        self, df: DataFrame, length_scales: str, cells_per_scale: int
    ) -> DataFrame:
        """Aggregate rows into grid cells and replicate each cell to every ``tile`` whose core or halo contains it.

        Each row holds the cell's row count (``weight``), mean ``y``, ``home`` tile and tile-relative ``place``.
        """
        inputs = self._regression.inputs
        tiling = self._regression.tiling
        axes = range(len(inputs))
        side = tiling.side * cells_per_scale
        halo = tiling.halo * cells_per_scale
        scaled = df.selectExpr("*", f"{length_scales} AS length_scale").selectExpr(
            "training_set",
            "length_scale",
            f"({self._regression.target} - {self._mean}) / {self._std} AS y",
            *(f"{name} / length_scale AS x{axis}" for axis, name in enumerate(inputs)),
        )
        indices = (
            F.expr(f"floor(x{axis} * {cells_per_scale}) AS cell{axis}") for axis in axes
        )
        means = (F.avg(name).alias(name) for name in scaled.columns[2:])
        cells = scaled.groupBy("training_set", "length_scale", *indices).agg(
            F.expr("count(*) AS weight"), *means
        )
        for axis in axes:
            tile_range = f"sequence(floor((cell{axis} - {halo}) / {side}), floor((cell{axis} + {halo}) / {side}))"
            cells = cells.selectExpr("*", f"explode({tile_range}) AS tile{axis}")
        return cells.selectExpr(
            *("training_set", "length_scale", "weight", "y"),
            f"array({', '.join(f'floor(cell{axis} / {side})' for axis in axes)}) AS home",
            f"array({', '.join(f'tile{axis}' for axis in axes)}) AS tile",
            f"{self._within_tile([f'x{axis}' for axis in axes])} AS place",
        )

    def _within_tile(self, scaled: Sequence[str]) -> str:
        side = self._regression.tiling.side
        return f"array({', '.join(f'{value} - tile[{axis}] * {side}' for axis, value in enumerate(scaled))})"


def _log_marginal_likelihood(
    basis: _Basis, cells: pa.Table, amplitudes: np.ndarray
) -> np.ndarray:
    """Compute the log marginal likelihood for each amplitude, omitting terms that don't depend on the kernel.

    ``X @ X.T`` and ``X.T @ X`` have the same nonzero eigenvalues, so only the smaller matrix is decomposed.
    """
    if not len(cells):
        return np.zeros(len(amplitudes))
    if len(cells) < basis.size:
        features, targets = basis.weighted(cells)
        eigenvalues, eigenvectors = np.linalg.eigh(features @ features.T)
        signal = eigenvalues * np.square(targets @ eigenvectors)
    else:
        gram, moments = basis.sums(cells)
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        signal = np.square(moments @ eigenvectors)
    signal_to_noise = amplitudes[:, None] / NOISE_VARIANCE
    variance_ratio = 1 + signal_to_noise * np.maximum(eigenvalues, 0)
    return (
        signal_to_noise * signal / NOISE_VARIANCE / variance_ratio
        - np.log(variance_ratio)
    ).sum(axis=1) / 2


def _posterior(basis: _Basis, cells: pa.Table, rows: pa.Table) -> np.ndarray:
    """Compute the standardised posterior mean and standard deviation for each row.

    Results are rounded to single precision so rows with identical coordinates get identical values.
    """
    amplitude = rows["amplitude"][0].as_py()
    gram, moments = basis.sums(cells)
    inv_cholesky = np.linalg.inv(
        np.linalg.cholesky(gram + NOISE_VARIANCE / amplitude * np.eye(basis.size))
    )
    unique_coords, inverse_indices = np.unique(
        _places(rows), axis=0, return_inverse=True
    )
    batches = []
    for start in range(0, len(unique_coords), _ROWS_AT_ONCE):
        features = basis.features(unique_coords[start : start + _ROWS_AT_ONCE])
        whitened = features @ inv_cholesky.T
        residual_variance = amplitude * np.maximum(
            1 - np.square(features).sum(axis=1), 0
        )
        variance = NOISE_VARIANCE * np.square(whitened).sum(axis=1) + residual_variance
        batches.append(
            np.column_stack([whitened @ (inv_cholesky @ moments), np.sqrt(variance)])
        )
    return (
        np.concatenate(batches)
        .round(9)
        .astype(np.float32)
        .astype(float)[inverse_indices]
    )


def _places(table: pa.Table) -> np.ndarray:
    return table["place"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _case_by_training_set(values: Mapping[str, float]) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN {double(value)}" for name, value in values.items()
    )
    return f"(CASE training_set {cases} END)" if values else "double(NULL)"


def _geometric_grid(bounds: tuple[float, float], per_decade: int) -> np.ndarray:
    """Return log-spaced values descending from the upper bound towards the lower bound."""
    low, high = bounds
    steps = np.arange(math.floor(per_decade * math.log10(high / low) + 1e-9) + 1)
    return (high / 10 ** (steps / per_decade)).clip(low, high)
