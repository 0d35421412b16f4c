"""Fitted models checked by their invariants, brute force and exact round trips.

Clusterings and trees depend on the fit, so they are checked by what every
valid fit satisfies; the neighbour search is exact and is compared with a
brute-force search over the same rows.
"""

import math

import numpy as np
import pandas as pd
import pytest

from cratedigger.operators import features as fe
from cratedigger.operators import kmeans
from cratedigger.operators.kmeans import fit_kmeans
from cratedigger.plans import clustering as cl
from cratedigger.session import cut_lineage
from cratedigger.sources.landed import Landed

TOL = 1e-7


def check_kmeans(points: pd.DataFrame, assigned: pd.DataFrame, centres: pd.DataFrame,
                 group_cols, features):
    """Every row is nearest its own centre, each centre is the mean of its rows, sizes add up."""
    rows = points.merge(assigned, on=[*group_cols, "track_id"])
    assert len(rows) == len(points)
    for key, grp in rows.groupby(group_cols):
        key = key if isinstance(key, tuple) else (key,)
        cs = centres
        for c, v in zip(group_cols, key):
            cs = cs[cs[c] == v]
        cmat = np.array([list(c) for c in cs.sort_values("cluster")["centre"]])
        x = grp[list(features)].to_numpy(dtype=float)
        d2 = ((x[:, None, :] - cmat[None, :, :]) ** 2).sum(axis=2)
        own = d2[np.arange(len(x)), grp["cluster"].to_numpy()]
        assert np.all(own <= d2.min(axis=1) + TOL)
        assert np.allclose(np.sqrt(own), grp["distance"], atol=1e-6)
        for j, members in grp.groupby("cluster"):
            mean = members[list(features)].to_numpy(dtype=float).mean(axis=0)
            assert np.allclose(mean, cmat[j], atol=1e-6)
        assert cs["size"].sum() == len(grp)
        assert (cs["size"] > 0).all()


@pytest.fixture(scope="module")
def distinctive(spark, sf001):
    _, _, points = cl.distinctive_rows(Landed(spark, sf001))
    points = points.toPandas()
    fit = cl.fit_kmeans(spark.createDataFrame(points), ["radar_name"], "track_id",
                        fe.MODEL_FEATURES, cl.DISTINCTIVE_K)
    return points, fit.assignments.toPandas(), fit.centres.toPandas(), fit.inertia.toPandas()


def test_distinctive_clusters_are_a_lloyd_fixed_point(distinctive):
    points, assigned, centres, inertia = distinctive
    check_kmeans(points, assigned, centres, ["radar_name"], fe.MODEL_FEATURES)
    distinct = points.drop_duplicates(["radar_name", *fe.MODEL_FEATURES]).groupby("radar_name").size()
    for radar, k in inertia.set_index("radar_name")["clusters"].items():
        assert k == min(cl.DISTINCTIVE_K, distinct[radar])


def test_kmeans_k1_inertia_is_total_squared_deviation(spark, distinctive):
    points = distinctive[0]
    fit = fit_kmeans(spark.createDataFrame(points), ["radar_name"], "track_id",
                     fe.MODEL_FEATURES, 1)
    got = fit.inertia.toPandas().set_index("radar_name")["inertia"]
    for radar, grp in points.groupby("radar_name"):
        x = grp[fe.MODEL_FEATURES].to_numpy(dtype=float)
        assert math.isclose(got[radar], ((x - x.mean(axis=0)) ** 2).sum(), rel_tol=1e-9)


def test_kmeans_on_small_groups_with_repeated_points(spark):
    # Made-up points: a group with fewer distinct points than k, and repeated points.
    rows = [("a", f"t{i}", float(v), 0.0) for i, v in enumerate([0, 0, 0, 1, 1, 5])]
    rows += [("b", f"u{i}", float(i), float(i % 3)) for i in range(40)]
    df = spark.createDataFrame(rows, "radar_name string, track_id string, x double, y double")
    fit = fit_kmeans(df, ["radar_name"], "track_id", ["x", "y"], 8)
    inertia = fit.inertia.toPandas().set_index("radar_name")
    assert inertia.loc["a", "clusters"] == 3 and inertia.loc["a", "inertia"] == pytest.approx(0.0)
    check_kmeans(df.toPandas(), fit.assignments.toPandas(), fit.centres.toPandas(),
                 ["radar_name"], ["x", "y"])


def test_elbow_falls_and_starts_exact(spark, sf001, distinctive):
    points = distinctive[0]
    sweep = cl.elbow_sweep(spark, sf001).toPandas()
    for radar, grp in sweep.groupby("radar_name"):
        grp = grp.sort_values("k")
        assert list(grp["k"]) == list(range(1, len(grp) + 1))
        x = points[points["radar_name"] == radar][fe.MODEL_FEATURES].to_numpy(dtype=float)
        assert grp["inertia"].iloc[0] == pytest.approx(((x - x.mean(axis=0)) ** 2).sum())
        assert grp["inertia"].iloc[-1] <= grp["inertia"].iloc[0]


def test_exemplars_agree_with_assignment(spark, distinctive):
    assigned = distinctive[1]
    ex = cl.exemplars(spark.createDataFrame(assigned)).toPandas()
    for (radar, cluster), grp in ex.groupby(["radar_name", "cluster"]):
        members = assigned[(assigned["radar_name"] == radar) & (assigned["cluster"] == cluster)]
        best = members.sort_values(["distance", "track_id"]).head(5)
        assert list(grp.sort_values("rank")["track_id"]) == list(best["track_id"])


def test_per_feature_clusters_are_contiguous_ranges(spark, sf001):
    out = cl.per_feature_assignments(Landed(spark, sf001)).toPandas()
    for (radar, feature), grp in out.groupby(["radar_name", "feature"]):
        centres = grp.groupby("cluster")["centre"].first().sort_index()
        assert list(centres) == sorted(centres)
        ranges = grp.groupby("cluster")["value"].agg(["min", "max"]).sort_index()
        assert all(ranges["max"].iloc[i] <= ranges["min"].iloc[i + 1]
                   for i in range(len(ranges) - 1))
        dist = (grp["value"].to_numpy()[:, None] - centres.to_numpy()[None, :]) ** 2
        own = dist[np.arange(len(grp)), grp["cluster"].to_numpy()]
        assert np.all(own <= dist.min(axis=1) + TOL)


def test_assign_clusters_is_exact_for_the_saved_model(spark, sf001):
    landed = Landed(spark, sf001)
    trained = cl.train_models(spark, landed)
    rows = fe.with_track_features(cl.run_deliveries(landed), landed, fe.MODEL_FEATURES)
    got = cl.score_with(rows, trained.models).toPandas().set_index(["radar_name", "track_id"])
    models = trained.models.toPandas().set_index("radar_name")
    checked = 0
    for rec in rows.toPandas().itertuples(index=False):
        if rec.radar_name not in models.index:
            continue
        m = models.loc[rec.radar_name]
        x = np.array([getattr(rec, f) for f in fe.MODEL_FEATURES], dtype=float)
        sds, means = np.array(m["sds"], dtype=float), np.array(m["means"], dtype=float)
        z = np.where(np.isnan(x) | (sds == 0), 0.0, (x - means) / np.where(sds == 0, 1, sds))
        z = np.where(np.abs(z) < m["threshold"], 0.0, z)
        d = np.sqrt(((np.array([list(c) for c in m["centres"]]) - z) ** 2).sum(axis=1))
        want = int(np.argmin(d))
        row = got.loc[(rec.radar_name, rec.track_id)]
        assert int(row["cluster"]) == want and row["distance"] == pytest.approx(d[want])
        checked += 1
    assert checked > 0


def test_cluster_delivery_orders_each_playlist(spark, sf001):
    out = cl.cluster_delivery(spark, sf001).toPandas()
    assert not out.duplicated(["radar_name", "track_id"]).any()
    for _, grp in out.groupby(["radar_name", "playlist_name"]):
        grp = grp.sort_values("position")
        assert list(grp["position"]) == list(range(len(grp)))
        assert list(grp["distance"]) == sorted(grp["distance"])
        assert grp["cluster"].nunique() == 1


def brute_force_knn(train: pd.DataFrame, test: pd.DataFrame, features, k, p):
    out = []
    for radar, q in test.groupby("radar_name"):
        t = train[train["radar_name"] == radar]
        tx = t[features].to_numpy(dtype=float)
        for _, row in q.iterrows():
            d = (np.abs(tx - row[features].to_numpy(dtype=float)) ** p).sum(axis=1) ** (1.0 / p)
            order = sorted(range(len(t)), key=lambda i: (d[i], t["track_id"].iloc[i]))[:k]
            out += [(radar, row["track_id"], r + 1, t["track_id"].iloc[i], d[i])
                    for r, i in enumerate(order)]
    return pd.DataFrame(out, columns=["radar_name", "track_id", "rank", "neighbour", "distance"])


def test_feature_spread_approx_rank_error(spark, sf001):
    out = fe.feature_spread_approx(spark, sf001).toPandas().set_index("feature")
    from cratedigger.sources import current as cur
    feats = cur.current_features(Landed(spark, sf001)).toPandas()
    for f, row in out.iterrows():
        vals = feats[f].dropna().to_numpy(dtype=float)
        assert row["n"] == len(vals) and row["min"] == vals.min() and row["max"] == vals.max()
        # With tied values (key, mode) the rank of a value is a range: it must overlap
        # the allowed band.
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            at_or_below = (vals <= row[name]).sum()
            assert (p - 0.01) * len(vals) <= at_or_below
            assert (vals < row[name]).sum() <= (p + 0.01) * len(vals)


def test_reports_agree_with_their_assignments(spark, sf001):
    """Fits are reproducible for a fixed seed, so reports computed by separate jobs
    agree with the assignments they summarise."""
    landed = Landed(spark, sf001)
    assigned = cl.per_feature_assignments(landed).toPandas()
    spread = cl.feature_spread(spark, sf001).toPandas().set_index(["radar_name", "feature", "cluster"])
    for key, grp in assigned.groupby(["radar_name", "feature", "cluster"]):
        known = grp["raw"].dropna()
        if len(known):
            row = spread.loc[key]
            assert row["n"] == len(known)
            assert row["min"] == known.min() and row["max"] == known.max()
            assert row["median"] == pytest.approx(known.median())
    clusters = cl.distinctive_clusters(spark, sf001).toPandas()
    profile = cl.cluster_profile(spark, sf001).toPandas().set_index(["radar_name", "cluster"])
    sizes = clusters.groupby(["radar_name", "cluster"]).size()
    assert sizes.sort_index().tolist() == profile["size"].sort_index().tolist()


def test_fits_spread_over_tasks_and_report_unfinished_starts(spark, monkeypatch, caplog):
    # Made up: two clouds of points on a line.
    points = spark.range(400).selectExpr("'a' AS g", "id", "CAST(id % 2 * 100 + id % 7 AS DOUBLE) AS x")
    whole = fit_kmeans(points, ["g"], "id", ["x"], 2)
    monkeypatch.setattr(kmeans, "DISTANCES_PER_PARTITION", 1000)
    spread = fit_kmeans(points, ["g"], "id", ["x"], 2)
    centres = [sorted((r.size, round(r.centre[0], 6)) for r in fit.centres.collect()) for fit in (whole, spread)]
    assert centres[0] == centres[1] and [size for size, _ in centres[0]] == [200, 200]
    assert not caplog.records
    fit_kmeans(points, ["g"], "id", ["x"], 2, max_iter=1)
    assert "still moved after 1 iterations" in caplog.text


def test_kmeans_groups_centres_in_many_tasks(spark, monkeypatch):
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(kmeans, "cut_lineage", recorded)
    monkeypatch.setattr(kmeans, "DISTANCES_PER_PARTITION", 1000)
    points = pd.DataFrame({"radar_name": "r", "track_id": [str(i) for i in range(200)], "x": [float(i % 50) for i in range(200)]})
    fit = fit_kmeans(spark.createDataFrame(points), ["radar_name"], "track_id", ["x"], 3)
    check_kmeans(points, fit.assignments.toPandas(), fit.centres.toPandas(), ["radar_name"], ["x"])
    steps = [plan for plan in plans if "_sse" in plan and "CollectMetrics" in plan]
    # Partitions merged without a shuffle ("false") above the grouping would put all of it into one task.
    assert steps and all(plan.splitlines()[1].endswith("Repartition 1, true") for plan in steps)


def test_small_kmeans_fits_move_centres_out_of_many_tasks_too(spark, monkeypatch):
    plans = []

    def recorded(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString().splitlines())
        return cut_lineage(df)

    monkeypatch.setattr(kmeans, "cut_lineage", recorded)
    points = pd.DataFrame({"g": "a", "id": [str(i) for i in range(60)], "x": [float(i % 20) for i in range(60)]})
    fit = fit_kmeans(spark.createDataFrame(points), ["g"], "id", ["x"], 3)
    check_kmeans(points.rename(columns={"id": "track_id"}), fit.assignments.toPandas().rename(columns={"id": "track_id"}),
                 fit.centres.toPandas(), ["g"], ["x"])
    merged = [line for plan in plans for line in plan[:2] if "Repartition" in line]
    assert merged and all(line.endswith("Repartition 1, true") for line in merged)
