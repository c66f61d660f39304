"""Error metrics and helpers for handling floating-point noise in reported values."""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Floating-point sums vary in their last digits between runs. Scores are ranked at this precision, and
# smaller magnitudes are reported as zero, so that rounding error cannot break a tie or flip a sign.
DECIMALS = 9
ZERO_TOLERANCE = 1e-9

_SERIES_MIN_DEGREES = 500


def rmse(prediction: str = "prediction") -> Column:
    """Return an aggregate expression for the root mean squared error of ``prediction`` against ``rating``."""
    return expr(f"sqrt(avg((rating - ({prediction})) * (rating - ({prediction}))))")


def zero_small_values(df: DataFrame, *columns: str) -> DataFrame:
    """Set values in ``columns`` to zero where their magnitude is below ``ZERO_TOLERANCE``."""
    return df.withColumns(
        {
            name: expr(f"if(abs({name}) < {ZERO_TOLERANCE}, 0D, {name})")
            for name in columns
        }
    )


def student_t_critical(confidence: float, dof: int) -> float:
    """Return the two-sided critical value of Student's t-distribution with ``dof`` degrees of freedom.

    For small ``dof``, invert the exact distribution (Abramowitz and Stegun 26.7.3 and 26.7.4). For
    large ``dof``, use the asymptotic series (26.7.5), which is accurate to twelve digits in that range.
    """
    if dof < 1 or not 0 < confidence < 1:
        raise ValueError(
            "need at least one degree of freedom and a confidence between 0 and 1"
        )
    if dof >= _SERIES_MIN_DEGREES:
        z = NormalDist().inv_cdf((1 + confidence) / 2)
        terms = (
            z,
            (z**3 + z) / 4,
            (5 * z**5 + 16 * z**3 + 3 * z) / 96,
            (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
            (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
        )
        return sum(term / dof**power for power, term in enumerate(terms))
    low, high = 0.0, math.pi / 2
    while low < (angle := (low + high) / 2) < high:
        low, high = (
            (angle, high)
            if _central_probability(angle, dof) < confidence
            else (low, angle)
        )
    return math.sqrt(dof) * math.tan(angle)


def _central_probability(angle: float, dof: int) -> float:
    """Return the probability that |T| is below ``sqrt(dof) * tan(angle)``."""
    is_odd = dof % 2
    term, total = math.cos(angle) ** is_odd, 0.0
    for power in range(is_odd, dof - 1, 2):
        total += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    mass = math.sin(angle) * total
    return (angle + mass) * 2 / math.pi if is_odd else mass
