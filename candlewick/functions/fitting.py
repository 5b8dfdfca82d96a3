"""Linear algebra for fitting autoregressive models, which Spark SQL has no built-in functions for.

Spark aggregates the data into one small row per series. Each function is vectorised over an Arrow batch of
these rows, with no per-series loop.
"""

import sys

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, StructType

# Pickle this module by value so that executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAGS = 5

# Relative cutoffs below which singular values of the design and Gram matrices are treated as rounding noise.
_DESIGN_RANK_TOLERANCE = 1e-11
_GRAM_RANK_TOLERANCE = 1e-13

_MAX_NEWTON_STEPS = 100
_MAX_STEP_HALVINGS = 30
_CONVERGENCE_TOLERANCE = 1e-9
# The likelihood is not evaluated within this margin of a unit root or a perfect fit.
_STATIONARITY_MARGIN = 1e-8

_DOUBLE_ARRAY = ArrayType(DoubleType())
_LEAST_SQUARES_FIT_SCHEMA = (
    StructType().add("coefficients", _DOUBLE_ARRAY).add("rss", "double")
)
_LIKELIHOOD_FIT_SCHEMA = (
    StructType()
    .add("coefficients", _DOUBLE_ARRAY)
    .add("noise_variance", "double")
    .add("log_likelihood", "double")
    .add("converged", "boolean")
)


@arrow_udf(_DOUBLE_ARRAY)
def fit_values(series: pa.Array) -> pa.Array:
    """Fit minimum-norm least-squares AR coefficients to the first differences of each series."""
    differences, counts, _ = _scaled_differences(series)
    lag_matrix = sliding_window_view(differences, LAGS + 1, axis=1)[:, :, ::-1]
    valid_mask = np.arange(lag_matrix.shape[1]) + LAGS < counts[:, None]
    r_factor = np.linalg.qr(lag_matrix * valid_mask[:, :, None], mode="r")
    return _to_list_array(
        (
            np.linalg.pinv(r_factor[:, :, 1:], _DESIGN_RANK_TOLERANCE)
            @ r_factor[:, :, :1]
        )[:, :, 0]
    )


@arrow_udf(_LEAST_SQUARES_FIT_SCHEMA)
def fit_products(products: pa.Array) -> pa.Array:
    """Solve minimum-norm least squares for each flattened Gram matrix, whose first variable is the target."""
    coefficients, rss = _solve_normal_equations(_squares(products))
    return pa.StructArray.from_arrays(
        [_to_list_array(coefficients), pa.array(rss)], ["coefficients", "rss"]
    )


@arrow_udf(_DOUBLE_ARRAY)
def rss_per_order(products: pa.Array) -> pa.Array:
    """Return the minimum residual sum of squares for each AR order from zero to the matrix's number of lags."""
    gram = _squares(products)
    rss = [
        gram[:, 0, 0],
        *(
            _solve_normal_equations(gram[:, :size, :size])[1]
            for size in range(2, gram.shape[1] + 1)
        ),
    ]
    return _to_list_array(np.minimum.accumulate(np.stack(rss, axis=1), axis=1))


@arrow_udf(_LIKELIHOOD_FIT_SCHEMA)
def fit_exact_likelihood(series: pa.Array) -> pa.Array:
    """Fit a stationary Gaussian AR model to the first differences of each series by exact maximum likelihood."""
    differences, counts, scale = _scaled_differences(series)
    can_fit = differences.any(axis=1) & (counts >= 2 * LAGS)
    likelihood = _ExactLikelihood(differences, counts)
    polynomials, converged = likelihood.maximise(np.flatnonzero(can_fit))
    all_indices = np.arange(len(counts))
    with np.errstate(all="ignore"):
        variance = likelihood.squares(all_indices, polynomials) / counts * scale**2
        constant = counts * (np.log(2 * np.pi / counts) / 2 + 0.5 + np.log(scale))
    fields = {
        "coefficients": _to_list_array(0 - polynomials[:, 1:]),
        "noise_variance": pa.array(variance),
        "log_likelihood": pa.array(
            likelihood.value(all_indices, polynomials) - constant, mask=~can_fit
        ),
        "converged": pa.array(converged),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class _ExactLikelihood:
    """Log-likelihoods of a batch of series as functions of their AR polynomials ``a = (1, -phi)``, up to a constant.

    With the noise variance profiled out, this is ``(log det M(a) - n log a'Da) / 2`` (Box and Jenkins, *Time
    Series Analysis*, appendix A7.4). ``D`` holds lagged products of the series. ``M``, the precision matrix of its
    initial values, is quadratic in ``a`` and positive definite if and only if the model is stationary.
    """

    def __init__(self, differences: np.ndarray, counts: np.ndarray) -> None:
        self._counts = counts
        self._products = np.empty((len(counts), LAGS + 1, LAGS + 1))
        for i, j in zip(*np.triu_indices(LAGS + 1)):
            span = differences.shape[1] - i - j
            terms = differences[:, i : i + span] * differences[:, j : j + span]
            valid_mask = np.arange(span) < (counts - i - j)[:, None]
            self._products[:, i, j] = self._products[:, j, i] = np.cumsum(
                terms * valid_mask, axis=1
            )[:, -1]
        shifts = np.stack([np.eye(LAGS, k=-lag) for lag in range(LAGS + 1)])
        shift_products = np.einsum("kim,ljm->klij", shifts, shifts)
        quadratic_form = shift_products - shift_products[::-1, ::-1]
        self._precision_form = (quadratic_form + quadratic_form.swapaxes(0, 1)) / 2

    def squares(self, indices: np.ndarray, a: np.ndarray) -> np.ndarray:
        return np.einsum("sk,skl,sl->s", a, self._products[indices], a)

    def value(self, indices: np.ndarray, a: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each selected series, or ``-inf`` outside the stationary region."""
        eigenvalues = np.linalg.eigvalsh(self._precision(a)[0])
        rss = self.squares(indices, a)
        feasible = (eigenvalues[:, 0] > _STATIONARITY_MARGIN) & (
            rss > _STATIONARITY_MARGIN * self._products[indices, 0, 0]
        )
        with np.errstate(all="ignore"):
            log_likelihood = (
                np.log(eigenvalues).sum(axis=1) - self._counts[indices] * np.log(rss)
            ) / 2
        return np.where(feasible, log_likelihood, -np.inf)

    def maximise(self, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Maximise the likelihood with damped Newton steps. A series that does not converge keeps its best iterate."""
        a = np.tile(np.eye(1, LAGS + 1), (len(self._counts), 1))
        # Start away from zero, which is a saddle point for some sparse series.
        a[active, 1:] = 0.01
        converged = np.zeros(len(a), dtype=bool)
        for _ in range(_MAX_NEWTON_STEPS):
            if not len(active):
                break
            step, at_maximum = self._newton_step(active, a[active])
            converged[active[at_maximum]] = True
            improved = self._advance(active, a, step)
            active = active[improved & ~at_maximum]
        return a, converged

    def _precision(self, a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the precision matrix ``M`` and half its derivative with respect to each entry of ``a``."""
        half_derivatives = np.einsum("klij,sl->skij", self._precision_form, a)
        return np.einsum("skij,sk->sij", half_derivatives, a), half_derivatives

    def _newton_step(
        self, indices: np.ndarray, a: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        precision, half_derivatives = self._precision(a)
        covariance = np.linalg.inv(precision)
        scaled_derivatives = covariance[:, None] @ half_derivatives
        scaled_products = (
            self._products[indices] / self.squares(indices, a)[:, None, None]
        )
        half_log_rss_grad = np.einsum("skl,sl->sk", scaled_products, a)
        counts = self._counts[indices, None]

        gradient = (
            np.einsum("skii->sk", scaled_derivatives) - counts * half_log_rss_grad
        )
        hessian = np.einsum("sij,klji->skl", covariance, self._precision_form)
        hessian -= 2 * np.einsum(
            "skij,slji->skl", scaled_derivatives, scaled_derivatives
        )
        hessian -= counts[:, None] * (
            scaled_products
            - 2 * half_log_rss_grad[:, :, None] * half_log_rss_grad[:, None, :]
        )

        # Dividing by the absolute eigenvalues gives an ascent direction even where the objective is not concave.
        eigenvalues, eigenvectors = np.linalg.eigh(-hessian[:, 1:, 1:])
        projected_grad = np.einsum("ski,sk->si", eigenvectors, gradient[:, 1:])
        projected_step = projected_grad / np.maximum(
            np.abs(eigenvalues), _STATIONARITY_MARGIN
        )
        at_maximum = (eigenvalues[:, 0] > 0) & (
            (projected_grad * projected_step).sum(axis=1) < _CONVERGENCE_TOLERANCE
        )
        return (
            np.pad(
                np.einsum("ski,si->sk", eigenvectors, projected_step), ((0, 0), (1, 0))
            ),
            at_maximum,
        )

    def _advance(
        self, indices: np.ndarray, a: np.ndarray, step: np.ndarray
    ) -> np.ndarray:
        """Update ``a`` in place by backtracking line search and return a mask of the series that improved."""
        current = self.value(indices, a[indices])
        improved = np.zeros(len(indices), dtype=bool)
        for halvings in range(_MAX_STEP_HALVINGS):
            pending = np.flatnonzero(~improved)
            candidate = a[indices[pending]] + step[pending] / 2**halvings
            accepted = self.value(indices[pending], candidate) > current[pending]
            a[indices[pending[accepted]]] = candidate[accepted]
            improved[pending[accepted]] = True
            if improved.all():
                break
        return improved


def _solve_normal_equations(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficients and residual sums of squares for a batch of Gram matrices."""
    yty = products[:, 0, 0]
    xty = products[:, 1:, :1]
    xtx = products[:, 1:, 1:]
    # Normalise the lags before estimating rank, so that a spike in some lags does not mask the others.
    scale = np.sqrt(np.einsum("sii->si", xtx))[:, :, None]
    scale[scale == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(xtx / scale / scale.swapaxes(1, 2))
    rank_mask = (eigenvalues > _GRAM_RANK_TOLERANCE * eigenvalues[:, -1:])[:, :, None]
    basis = eigenvectors / scale
    projections = basis.swapaxes(1, 2) @ xty
    weights = np.divide(
        projections,
        eigenvalues[:, :, None],
        out=np.zeros_like(projections),
        where=rank_mask,
    )
    solution = basis @ weights

    null_basis = (
        basis * ~rank_mask.swapaxes(1, 2) / np.linalg.norm(basis, axis=1, keepdims=True)
    )
    min_norm_solution = solution - null_basis @ (
        np.linalg.pinv(null_basis, _GRAM_RANK_TOLERANCE) @ solution
    )
    rss = yty - (projections * weights).sum(axis=(1, 2))
    return min_norm_solution[:, :, 0], np.where(
        rss > _GRAM_RANK_TOLERANCE * yty, rss, 0.0
    )


def _squares(products: pa.Array) -> np.ndarray:
    """Reshape flattened square matrices into a stack, zeroing any that overflowed so they do not fail the batch."""
    flat = products.flatten().to_numpy().reshape(len(products), -1)
    size = round(flat.shape[1] ** 0.5)
    return np.where(np.isfinite(flat).all(axis=1, keepdims=True), flat, 0.0).reshape(
        -1, size, size
    )


def _scaled_differences(series: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the scaled, zero-padded first differences, their count and the power-of-two divisor for each series."""
    lengths = series.value_lengths().to_numpy()
    valid_mask = np.arange(lengths.max(initial=2 * LAGS + 2)) < lengths[:, None]
    values = np.zeros(valid_mask.shape)
    values[valid_mask] = series.flatten().to_numpy()
    scale = np.ldexp(0.5, np.frexp(np.abs(values).max(axis=1))[1])
    return (
        np.diff(values / scale[:, None], axis=1) * valid_mask[:, 1:],
        lengths - 1,
        scale,
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
