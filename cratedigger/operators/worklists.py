"""Work lists: what still needs collecting, so finished work is never redone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.dates import as_date
from cratedigger.operators.playlists import radar_playlists
from cratedigger.sources import current as cur
from cratedigger.sources.landed import Landed


def albums_missing_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Known albums that no landed track names (a partial track list counts as collected)."""
    landed = Landed(spark, root)
    albums = cur.current_albums(landed).select("album_id", "total_tracks")
    return albums.join(landed.track_payloads.select("album_id"), "album_id", "left_anti")


ALBUMS_MISSING_TRACKS_SQL = """
SELECT album_id, total_tracks FROM album_payloads
WHERE album_id NOT IN (SELECT album_id FROM track_payloads WHERE album_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY fetched_at DESC, fetched_for_artist) = 1
"""


def tracks_missing_features(spark: SparkSession, root: str) -> DataFrame:
    """Tracks never sent for features; failed fetches are not retried."""
    landed = Landed(spark, root)
    return (landed.track_payloads.select("track_id").distinct()
            .join(landed.feature_payloads.select("track_id"), "track_id", "left_anti"))


TRACKS_MISSING_FEATURES_SQL = """
SELECT DISTINCT track_id FROM track_payloads
WHERE track_id NOT IN (SELECT track_id FROM feature_payloads WHERE track_id IS NOT NULL)
"""


def tracks_missing_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Tracks never analysed, or whose latest analysis failed."""
    landed = Landed(spark, root)
    latest = cur.current_analysis(landed).select("track_id", F.col("track").isNull().alias("failed"))
    tracks = landed.track_payloads.select("track_id").distinct()
    joined = tracks.join(latest, "track_id", "left")
    return joined.filter(F.coalesce("failed", F.lit(True))).select(
        "track_id", F.coalesce("failed", F.lit(False)).alias("failed"))


TRACKS_MISSING_ANALYSIS_SQL = """
WITH a AS (SELECT * FROM analysis_payloads
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1)
SELECT t.track_id, a.track_id IS NOT NULL AS failed
FROM (SELECT DISTINCT track_id FROM track_payloads) t LEFT JOIN a USING (track_id)
WHERE a.track_id IS NULL OR a.track IS NULL
"""


def stale_artists(spark: SparkSession, root: str, run_date: str = "2024-06-30") -> DataFrame:
    """Input artists of each radar whose discography was never or not lately collected."""
    landed = Landed(spark, root)
    targets = radar_playlists(landed.radar_configs, extras="none").select(
        "radar_name", "playlist_id")
    credits = cur.current_tracks(landed).select("track_id", F.explode("artists").alias("artist_id"))
    inputs = (targets.join(cur.playlist_tracks(landed), "playlist_id").join(credits, "track_id")
              .select("radar_name", "artist_id").distinct())
    collected = landed.album_payloads.groupBy(F.col("fetched_for_artist").alias("artist_id")).agg(
        F.to_date(F.max("fetched_at")).alias("album_last_collected"))
    out = inputs.join(collected, "artist_id", "left")
    return out.filter(F.coalesce(F.col("album_last_collected") < F.lit(as_date(run_date)),
                                 F.lit(True))).select("radar_name", "artist_id",
                                                      "album_last_collected")


STALE_ARTISTS_SQL = """
WITH latest AS (SELECT * FROM playlist_headers
  QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY collected_at DESC, snapshot_id DESC) = 1),
pt AS (SELECT DISTINCT l.playlist_id, i.track_id FROM latest l JOIN playlist_items i USING (playlist_id, snapshot_id)
       WHERE i.track_id IS NOT NULL),
tc AS (SELECT track_id, list_transform(artists, lambda a: a.id) AS artists FROM track_payloads
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1),
tg AS (SELECT radar_name, great_targets AS playlist_id FROM radar_configs
       UNION SELECT radar_name, good_targets FROM radar_configs),
ia AS (SELECT DISTINCT tg.radar_name, unnest(tc.artists) AS artist_id
       FROM tg JOIN pt USING (playlist_id) JOIN tc USING (track_id)),
c AS (SELECT fetched_for_artist AS artist_id, CAST(max(fetched_at) AS DATE) AS d FROM album_payloads GROUP BY ALL)
SELECT ia.radar_name, ia.artist_id, c.d AS album_last_collected
FROM ia LEFT JOIN c USING (artist_id) WHERE c.d IS NULL OR c.d < DATE '2024-06-30'
"""
