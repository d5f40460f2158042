"""Linear regression from one pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COEFFICIENTS = "term string, coefficient double, std_error double, t_value double, r_squared double, n bigint"


def linear_regression(df: DataFrame, response: str, terms: Sequence[str]) -> DataFrame:
    """Ordinary least squares of ``response`` on an intercept and ``terms``: one row per term with
    its coefficient, classical standard error and t value, beside the fit's R squared and ``n``.

    Rows with a NULL in any of the columns are left out. One aggregation takes means and
    covariances, which do not lose digits to large values as sums of squares do; only that single
    row reaches the driver, whatever the number of rows. Where the terms depend on one another
    only ``n`` is given; standard errors need more rows than coefficients.
    """
    names = [response, *terms]
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in names]).dropna()
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    found = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"mean {c}") for c in names],
        *[F.covar_pop(a, b).alias(f"{a} {b}") for a, b in pairs],
    ).first()
    n, k = found["n"], len(terms) + 1
    labels = ["intercept", *terms]
    blank = [(label, None, None, None, None, n) for label in labels]
    if n == 0:
        return df.sparkSession.createDataFrame(blank, COEFFICIENTS)
    moments = np.empty((k, k))
    for a, b in pairs:
        i, j = names.index(a), names.index(b)
        moments[i, j] = moments[j, i] = found[f"{a} {b}"]
    spread = np.sqrt(np.diag(moments))[1:]
    if not spread.all() or np.linalg.matrix_rank(moments[1:, 1:] / np.outer(spread, spread), tol=1e-10) < k - 1:
        return df.sparkSession.createDataFrame(blank, COEFFICIENTS)
    means = np.array([found[f"mean {c}"] for c in terms])
    inverse = np.linalg.inv(moments[1:, 1:] / np.outer(spread, spread)) / np.outer(spread, spread)
    slopes = inverse @ moments[1:, 0]
    coefficients = [found[f"mean {response}"] - means @ slopes, *slopes]
    unexplained = max(moments[0, 0] - slopes @ moments[1:, 0], 0.0)
    r_squared = float(1 - unexplained / moments[0, 0]) if moments[0, 0] else None
    errors = [None] * k
    if n > k:
        variance = unexplained / (n - k)  # the sums are divided by n on both sides
        errors = [float(np.sqrt(variance * v)) for v in (1 + means @ inverse @ means, *np.diag(inverse))]
    fitted = [
        (label, float(c), error, float(c / error) if error else None, r_squared, n)
        for label, c, error in zip(labels, coefficients, errors, strict=True)
    ]
    return df.sparkSession.createDataFrame(fitted, COEFFICIENTS)
