"""Training utilities shared by the small classifiers: bounded sampling and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from tastemill.llm.columns import hash_uniform

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def bounded_sample(
    df: DataFrame, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by hash, independently of partitioning.

    A map-side filter limits the shuffle to about twice the sample size. It needs the input row
    count, so ``df`` is counted unless ``row_count`` is given.
    """
    sample_key = hash_uniform(*df.columns)
    fraction = (2 * max_rows + 20) / max(row_count or df.count(), 1)
    return (
        df.where(sample_key < fraction).distinct().orderBy(sample_key).limit(max_rows)
    )


def collect_texts(sample_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect rows of a bounded sample to the driver, up to ``max_bytes`` of ``text`` in total."""
    text_size = octet_length("text")
    sort_key = xxhash64(*sample_df.columns)
    window = Window.orderBy(sort_key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_df = sample_df.where(text_size <= max_bytes).withColumn(
        "filled", F.sum(text_size).over(window)
    )
    return cumulative_df.where(col("filled") <= max_bytes).drop("filled").toArrow()


def minimize(
    objective: Objective, x0: np.ndarray, iterations: int, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. ``objective`` returns (loss, gradient)."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    for _ in range(iterations):
        step = -_newton_step(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(x + step)
            if new_loss <= loss + 1e-4 * _dot(gradient, step):
                break
            step /= 2
        else:
            break
        if _dot(step, grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        improvement = loss - new_loss
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            break
    return x


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.sqrt(_dot(gradient, gradient)), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product whose floating-point rounding is independent of the thread count."""
    return float(np.einsum("i,i", left, right))
