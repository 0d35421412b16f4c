"""Lookups of chosen tracks with chosen fields, and clusters of one playlist applied to another."""

import numpy as np

from cratedigger.operators.features import feature_rows, imputed
from cratedigger.operators.tracks import entity_lookup
from cratedigger.plans import clustering
from cratedigger.sources.landed import AUDIO_FEATURES, Landed


def test_lookup_returns_the_chosen_fields(spark, odd):
    whole = {r.track_id: r for r in entity_lookup(spark, odd).collect()}
    some = sorted(whole)[:3]
    ids = spark.createDataFrame([(i,) for i in [*some, some[0], "unknown", None]], "track_id string")
    for fields in (["name"], ["release_date", "name"], []):
        found = entity_lookup(spark, odd, ids, fields)
        assert found.columns == ["track_id", *fields]
        assert sorted(map(repr, found.collect())) == sorted(
            repr(r) for r in spark.createDataFrame([tuple(whole[i][c] for c in found.columns) for i in some], found.schema).collect())
    plan = entity_lookup(spark, odd, ids, ["name"])._jdf.queryExecution().optimizedPlan().toString()
    assert "release_date" not in plan


def test_tracks_join_the_nearest_cluster_of_the_other_playlist(spark, odd, monkeypatch):
    fits, fit = [], clustering.fit_kmeans
    monkeypatch.setattr(clustering, "fit_kmeans", lambda *args: fits.append(fit(*args, n_init=2)) or fits[-1])
    found = {(r.radar_name, r.track_id): r for r in clustering.cross_playlist_clusters(spark, odd).collect()}
    centres = {}
    for row in fits[0].centres.orderBy("cluster").collect():
        centres.setdefault(row.radar_name, []).append(row.centre)
    scored = imputed(feature_rows(Landed(spark, odd), "good_targets", AUDIO_FEATURES), ["radar_name"], AUDIO_FEATURES, "constant")
    asked = [r for r in scored.collect() if r.radar_name in centres]
    assert len(asked) == len(found) > 0
    for row in asked:
        distances = np.linalg.norm(np.array(centres[row.radar_name]) - [float(row[f]) for f in AUDIO_FEATURES], axis=1)
        got = found[row.radar_name, row.track_id]
        assert np.isclose(got.distance, distances.min()) and np.isclose(distances[got.cluster], distances.min())
