"""Numeric feature expressions: thresholds, intervals, products and monomials."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def binarize(x: Column, threshold: float) -> Column:
    """1.0 when strictly above the threshold, else 0.0; NaN gives 0.0."""
    return F.when(~F.isnan(x) & (x > F.lit(threshold)), F.lit(1.0)).otherwise(F.lit(0.0))


def bucketize(x: Column, splits: Sequence[float]) -> Column:
    """Index of the interval ``[splits[i], splits[i+1])``; the last one includes its end.

    A value outside the splits (or NaN) raises an error, as an invalid bucket would.
    """
    if len(splits) < 3 or any(a >= b for a, b in zip(splits, splits[1:])):
        raise ValueError("splits must be strictly increasing with at least 3 entries")
    expr = None
    last = len(splits) - 2
    for i in range(last + 1):
        lo, hi = splits[i], splits[i + 1]
        cond = (x >= F.lit(lo)) & ((x < F.lit(hi)) if i < last else (x <= F.lit(hi)))
        expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
    return expr.otherwise(F.raise_error(F.concat(F.lit("value outside bucket splits: "), x.cast("string"))))


def interaction(*groups: Sequence[Column]) -> Column:
    """All products taking one element from each group, the last group varying fastest.

    A null anywhere makes the whole vector null.
    """
    products = []
    for combo in itertools.product(*groups):
        term = combo[0].cast("double")
        for c in combo[1:]:
            term = term * c.cast("double")
        products.append(term)
    any_null = None
    for c in itertools.chain(*groups):
        any_null = c.isNull() if any_null is None else (any_null | c.isNull())
    return F.when(any_null, F.lit(None)).otherwise(F.array(*products))


def polynomial_exponents(n_vars: int, degree: int) -> list[tuple[int, ...]]:
    """Exponent tuples of all monomials of degree 1..degree in the expansion order.

    The last variable is the outermost loop and the first the innermost, so for
    (x, y) and degree 3 the order is x, x^2, x^3, y, xy, x^2y, y^2, xy^2, y^3.
    """

    def expand(k: int, budget: int) -> list[tuple[int, ...]]:
        if k == 0:
            return [()]
        out = []
        for p in range(budget + 1):
            for head in expand(k - 1, budget - p):
                out.append(head + (p,))
        return out

    return [e for e in expand(n_vars, degree) if sum(e) > 0]


def polynomial_expand(xs: Sequence[Column], degree: int) -> Column:
    """Degree 1..d monomials of the given columns; a null input makes the vector null."""
    terms = []
    for exps in polynomial_exponents(len(xs), degree):
        term = F.lit(1.0)
        for x, p in zip(xs, exps):
            for _ in range(p):
                term = term * x.cast("double")
        terms.append(term)
    any_null = None
    for x in xs:
        any_null = x.isNull() if any_null is None else (any_null | x.isNull())
    return F.when(any_null, F.lit(None)).otherwise(F.array(*terms))
