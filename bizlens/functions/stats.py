"""Normal-distribution helpers for test statistics.

Quantiles depend only on parameters, so they are computed once in Python and
enter plans as literals. Tail probabilities depend on data and are computed per
row in the JVM with the complementary error function of Apache Commons Math,
which Spark ships, so tiny p-values keep their relative precision.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF_CLASS = "org.apache.commons.math3.special.Erf"


def normal_quantile(p: float) -> float:
    """Φ⁻¹(p) of the standard normal distribution."""
    return NormalDist().inv_cdf(p)


def two_sided_z(alpha: float) -> float:
    """The critical value z* = Φ⁻¹(1 − alpha/2)."""
    return normal_quantile(1 - alpha / 2)


def erfc(x: Column) -> Column:
    """Complementary error function of a DOUBLE column; null stays null."""
    return F.when(x.isNotNull(), F.reflect(F.lit(_ERF_CLASS), F.lit("erfc"), x.cast("double")).cast("double"))


def two_sided_p(z: Column) -> Column:
    """2·(1 − Φ(|z|)) = erfc(|z|/√2)."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))


def erfc_sql(x: str, terms: int = 80) -> str:
    """SQL for erfc(x), x ≥ 0, accurate to about 1e-15, for engines without an error function.

    Below 3 it uses erf(x) = 2/√π · x·e^(−x²) · Σ (2x²)^n / (1·3·…·(2n+1)), a series of
    positive terms; from 3 on, the continued fraction
    erfc(x) = e^(−x²)/√π / (x + (1/2)/(x + 1/(x + (3/2)/(x + …)))).
    Both are written out to a fixed depth, to state expected values in tests.
    """
    two_x2 = f"(2.0 * ({x}) * ({x}))"
    series = "1.0"
    for n in range(terms, 0, -1):
        series = f"(1.0 + {two_x2} / {2 * n + 1}.0 * {series})"
    erf = f"(1.1283791670955126 * ({x}) * exp(-({x}) * ({x})) * {series})"
    fraction = f"({x})"
    for k in range(terms, 0, -1):
        fraction = f"(({x}) + {k / 2!r} / {fraction})"
    tail = f"(exp(-({x}) * ({x})) / 1.7724538509055159 / {fraction})"
    return f"(CASE WHEN ({x}) < 3.0 THEN 1.0 - {erf} ELSE {tail} END)"
