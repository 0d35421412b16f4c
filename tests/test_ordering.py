"""Positions and exact quantiles inside groups, with one group holding most rows."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cratedigger.operators.ordering import exact_quantiles, with_positions


@st.composite
def skewed_rows(draw):
    n_hot = draw(st.integers(50, 400))
    n_cold = draw(st.integers(0, 60))
    values = st.one_of(st.none(), st.integers(-5, 5).map(float),
                       st.floats(-1e3, 1e3, allow_nan=False, allow_infinity=False))
    rows = [("hot", draw(values)) for _ in range(n_hot)]
    rows += [(f"g{draw(st.integers(0, 9))}", draw(values)) for _ in range(n_cold)]
    return rows


@settings(max_examples=4, deadline=None, derandomize=True,
          suppress_health_check=list(HealthCheck))
@given(rows=skewed_rows())
def test_positions_and_quantiles_match_pandas(spark, rows):
    pdf = pd.DataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], columns=["g", "v", "id"])
    df = spark.createDataFrame(pdf, "g string, v double, id long").repartition(7)
    pos = with_positions(df, ["g"], [F.col("v").asc_nulls_last(), F.col("id").asc()]).toPandas()
    for g, grp in pos.groupby("g"):
        want = pdf[pdf["g"] == g].sort_values(["v", "id"], na_position="last")["id"].tolist()
        assert grp.sort_values("position")["id"].tolist() == want
        assert sorted(grp["position"]) == list(range(len(grp)))
    qs = exact_quantiles(df, ["g"], "v", {"q1": 0.25, "median": 0.5}).toPandas()
    for rec in qs.itertuples(index=False):
        vals = pdf[(pdf["g"] == rec.g) & pdf["v"].notna()]["v"].to_numpy()
        assert rec.n == len(vals)
        assert rec.median == pytest.approx(np.quantile(vals, 0.5), rel=1e-9, abs=1e-9)
        assert rec.q1 == pytest.approx(np.quantile(vals, 0.25), rel=1e-9, abs=1e-9)


def test_quantiles_when_most_rows_share_one_value(spark):
    rows = spark.range(200_000).selectExpr(
        "'hot' AS g", "IF(id % 10 < 9, 0.0D, id) AS v").unionByName(
        spark.range(3).selectExpr("'small' AS g", "CAST(id AS DOUBLE) AS v"))
    got = {r["g"]: r for r in exact_quantiles(rows, ["g"], "v", {"median": 0.5, "p95": 0.95}).collect()}
    values = np.array([0.0 if i % 10 < 9 else i for i in range(200_000)])
    assert (got["hot"]["n"], got["hot"]["min"], got["hot"]["median"]) == (200_000, 0.0, 0.0)
    assert got["hot"]["p95"] == pytest.approx(np.quantile(values, 0.95))
    assert tuple(got["small"]) == ("small", 3, 0.0, 1.0, 1.9, 2.0)
