"""Preparing new tracks for modelling with the scaling that a radar learnt once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cratedigger.operators.features import MODEL_FEATURES, SQUASH_THRESHOLD, feature_rows, with_track_features
from cratedigger.operators.stages import GroupScaler, RoundedValues, SmallValues
from cratedigger.plans.clustering import run_deliveries
from cratedigger.session import scratch_path
from cratedigger.sources.landed import Landed


def learn_preparation(landed: Landed, path: str, columns: Sequence[str] = MODEL_FEATURES,
                      threshold: float = SQUASH_THRESHOLD) -> None:
    """Learn each radar's mean and deviation of ``columns`` from its good targets and save the preparation at ``path``."""
    columns = list(columns)
    stages = [GroupScaler(groupCols=["radar_name"], inputCols=columns), RoundedValues(inputCols=columns),
              SmallValues(inputCols=columns, threshold=threshold)]
    Pipeline(stages=stages).fit(feature_rows(landed, features=columns)).write().save(path)


def prepared(tracks: DataFrame, landed: Landed, path: str) -> DataFrame:
    """The features of ``tracks`` (radar_name, track_id), prepared as saved at ``path``.

    Radars that the preparation wasn't learnt for give no rows.
    """
    model = PipelineModel.load(path)
    scaler = model.stages[0]
    known = tracks.join(scaler.values, "radar_name", "left_semi").select("radar_name", "track_id")
    return model.transform(with_track_features(known, landed, scaler.getInputCols()))


def prepare_new_tracks(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The tracks of each radar's latest run, with features scaled as learnt from its good targets.

    The preparation is learnt and saved first, and the new tracks are prepared with the saved copy; later runs
    call :func:`prepared` with the same ``path``, so that tracks of different weeks stay comparable.
    """
    landed, path = Landed(spark, root), path or scratch_path(spark, "preparation")
    learn_preparation(landed, path)
    new = run_deliveries(landed).join(landed.track_payloads.select("track_id"), "track_id", "left_semi")
    return prepared(new, landed, path)


def _prepared_sql(columns: Sequence[str]) -> str:
    """SQL for the prepared ``columns`` of new tracks ``n`` by the learnt values ``s``."""
    scaled = "round((n.{0} - s.{0}_mean) / nullif(s.{0}_sd, 0), 9)"
    return ", ".join(f"CASE WHEN abs({scaled}) >= 1 THEN {scaled} ELSE 0 END AS {{0}}".format(c) for c in columns)


PREPARE_NEW_TRACKS_SQL = f"""
WITH tcur AS (SELECT track_id, CAST(duration_ms AS DOUBLE) AS duration_ms FROM track_payloads
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1),
fcur AS (SELECT * FROM feature_payloads WHERE coalesce(danceability, energy, key, loudness, mode, speechiness, acousticness,
    instrumentalness, liveness, valence, tempo, time_signature) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1),
latest AS (SELECT * FROM playlist_headers
  QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY collected_at DESC, snapshot_id DESC) = 1),
good AS (SELECT DISTINCT c.radar_name, i.track_id FROM radar_configs c JOIN latest l ON l.playlist_id = c.good_targets
  JOIN playlist_items i ON i.playlist_id = l.playlist_id AND i.snapshot_id = l.snapshot_id),
s AS (SELECT radar_name, {", ".join(f"avg({c}) AS {c}_mean, stddev_pop({c}) AS {c}_sd" for c in MODEL_FEATURES)}
  FROM good JOIN tcur USING (track_id) LEFT JOIN fcur USING (track_id) GROUP BY radar_name),
lrun AS (SELECT * FROM run_history QUALIFY row_number() OVER (PARTITION BY radar_name ORDER BY run_date DESC, run_id DESC) = 1),
n AS (SELECT * FROM (SELECT DISTINCT radar_name, unnest(radar_tracks) AS track_id FROM lrun) JOIN tcur USING (track_id)
  LEFT JOIN fcur USING (track_id))
SELECT n.radar_name, n.track_id, {_prepared_sql(MODEL_FEATURES)}
FROM n JOIN s USING (radar_name)
"""
