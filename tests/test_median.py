"""The exact median against the standard library's, over ties, gaps, negative numbers and nulls."""

from __future__ import annotations

from statistics import median

import pytest

from marketlake.operators.median import exact_median


@pytest.mark.parametrize("values", [
    [], [None], [2.5], [1.25, 9.5], [3.0, 3.0, 3.0, 8.0], [-4.5, -4.25, None, 0.5, 0.75, 0.75],
    [k % 17 / 4 - 2 for k in range(100)]], ids=len)
def test_exact_median(spark, values):
    found = exact_median(spark.createDataFrame([(v,) for v in values], "h double"), "h", "m").collect()
    known = [v for v in values if v is not None]
    assert [r["m"] for r in found] == [median(known) if known else None]
