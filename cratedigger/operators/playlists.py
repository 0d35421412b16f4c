"""Playlist records, snapshots, changelogs and orderings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedigger.functions.dates import as_date
from cratedigger.operators.ordering import with_positions
from cratedigger.sources import current as cur
from cratedigger.sources.landed import Landed

# The date a playlist that was never collected counts as collected on.
NEVER_COLLECTED = dt.date(2000, 1, 1)


def snapshot_contents(landed: Landed) -> DataFrame:
    """playlist_id, snapshot_id, tracks (sorted distinct non-null ids), n_entries."""
    return landed.playlist_items.groupBy("playlist_id", "snapshot_id").agg(
        F.array_sort(F.collect_set("track_id")).alias("tracks"),
        F.count(F.lit(1)).alias("n_entries"))


def ingest_playlists(spark: SparkSession, root: str) -> DataFrame:
    """One record per collected snapshot: metadata plus its sorted distinct track ids."""
    landed = Landed(spark, root)
    headers = landed.playlist_headers.select("playlist_id", "snapshot_id", "collected_at",
                                             "name", "description", "owner_id")
    contents = snapshot_contents(landed)
    return headers.join(contents, ["playlist_id", "snapshot_id"], "left").select(
        "playlist_id", "snapshot_id", "collected_at", "name", "description", "owner_id",
        F.coalesce("tracks", F.array().cast("array<string>")).alias("tracks"),
        F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries"))


INGEST_PLAYLISTS_SQL = """
WITH c AS (
  SELECT playlist_id, snapshot_id,
         list_sort(list_distinct(list(track_id) FILTER (WHERE track_id IS NOT NULL))) AS tracks,
         count(*) AS n_entries
  FROM playlist_items GROUP BY ALL)
SELECT h.playlist_id, h.snapshot_id, h.collected_at, h.name, h.description, h.owner_id,
       coalesce(c.tracks, []) AS tracks, coalesce(c.n_entries, 0) AS n_entries
FROM playlist_headers h LEFT JOIN c USING (playlist_id, snapshot_id)
"""

_LATEST_SNAPSHOT_SQL = """
latest AS (SELECT * FROM playlist_headers
  QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY collected_at DESC, snapshot_id DESC) = 1),
ptracks AS (SELECT DISTINCT l.playlist_id, l.snapshot_id, i.track_id
  FROM latest l JOIN playlist_items i USING (playlist_id, snapshot_id) WHERE i.track_id IS NOT NULL),
tcur AS (SELECT track_id, album_id, name, list_transform(artists, lambda a: a.id) AS artists,
         duration_ms, fetched_at FROM track_payloads
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1)
"""


def playlist_current(spark: SparkSession, root: str) -> DataFrame:
    """One row per track of each playlist's current snapshot, with its credited artists."""
    landed = Landed(spark, root)
    tracks = cur.current_tracks(landed).select("track_id", "artists")
    return cur.playlist_tracks(landed).join(tracks, "track_id", "left").select(
        "playlist_id", "snapshot_id", "track_id", "artists")


PLAYLIST_CURRENT_SQL = f"""
WITH {_LATEST_SNAPSHOT_SQL}
SELECT p.playlist_id, p.snapshot_id, p.track_id, t.artists
FROM ptracks p LEFT JOIN tcur t USING (track_id)
"""


def artists_of_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct credited artists of each playlist's current tracks, with track counts."""
    landed = Landed(spark, root)
    credits = cur.current_tracks(landed).select(
        "track_id", F.explode("artists").alias("artist_id"))
    return (cur.playlist_tracks(landed).join(credits, "track_id")
            .groupBy("playlist_id", "artist_id")
            .agg(F.countDistinct("track_id").alias("n_tracks")))


ARTISTS_OF_TRACKS_SQL = f"""
WITH {_LATEST_SNAPSHOT_SQL}
SELECT p.playlist_id, a.artist_id, count(DISTINCT p.track_id) AS n_tracks
FROM ptracks p JOIN (SELECT track_id, unnest(artists) AS artist_id FROM tcur) a USING (track_id)
GROUP BY ALL
"""


def _daily_snapshots(headers: DataFrame) -> DataFrame:
    dated = headers.withColumn("snapshot_date", F.to_date("collected_at"))
    return cur.latest_row(dated.select("playlist_id", "snapshot_date", "collected_at",
                                       "snapshot_id"),
                          ["playlist_id", "snapshot_date"], ["collected_at", "snapshot_id"])


def playlist_changelog(spark: SparkSession, root: str) -> DataFrame:
    """One snapshot per playlist and collection day (the day's last), with its track count."""
    landed = Landed(spark, root)
    daily = _daily_snapshots(landed.playlist_headers)
    counts = cur.snapshot_tracks(landed).groupBy("playlist_id", "snapshot_id").agg(
        F.count(F.lit(1)).alias("n_tracks"))
    return daily.join(counts, ["playlist_id", "snapshot_id"], "left").select(
        "playlist_id", "snapshot_date", "snapshot_id",
        F.coalesce("n_tracks", F.lit(0)).cast("bigint").alias("n_tracks"))


PLAYLIST_CHANGELOG_SQL = """
WITH d AS (SELECT playlist_id, CAST(collected_at AS DATE) AS snapshot_date, snapshot_id
  FROM playlist_headers
  QUALIFY row_number() OVER (PARTITION BY playlist_id, CAST(collected_at AS DATE)
                             ORDER BY collected_at DESC, snapshot_id DESC) = 1)
SELECT d.playlist_id, d.snapshot_date, d.snapshot_id,
       (SELECT count(DISTINCT i.track_id) FROM playlist_items i
        WHERE i.playlist_id = d.playlist_id AND i.snapshot_id = d.snapshot_id) AS n_tracks
FROM d
"""


def current_playlists(landed: Landed, only: DataFrame | None = None) -> DataFrame:
    """playlist_id, last_collected, name, snapshot_id, tracks, artists of each playlist's
    current snapshot (or of the playlists listed in ``only``, a playlist_id column);
    tracks and artists are sorted distinct ids, possibly empty."""
    latest = cur.latest_snapshots(landed).select("playlist_id", "snapshot_id", "collected_at",
                                                 "name")
    ptracks = cur.playlist_tracks(landed, only)
    if only is not None:
        latest = latest.join(only.select("playlist_id").distinct(), "playlist_id", "left_semi")
    credits = cur.current_tracks(landed).select("track_id", F.explode("artists").alias("artist_id"))
    track_sets = ptracks.groupBy("playlist_id").agg(
        F.array_sort(F.collect_list("track_id")).alias("tracks"))
    artist_sets = (ptracks.join(credits, "track_id").select("playlist_id", "artist_id").distinct()
                   .groupBy("playlist_id")
                   .agg(F.array_sort(F.collect_list("artist_id")).alias("artists")))
    empty = F.array().cast("array<string>")
    return (latest.join(track_sets, "playlist_id", "left")
            .join(artist_sets, "playlist_id", "left")
            .select("playlist_id", F.to_date("collected_at").alias("last_collected"), "name",
                    "snapshot_id", F.coalesce("tracks", empty).alias("tracks"),
                    F.coalesce("artists", empty).alias("artists")))


PLAYLIST_COLLECTION_SQL = f"""
WITH {_LATEST_SNAPSHOT_SQL},
ts AS (SELECT playlist_id, list_sort(list(track_id)) AS tracks FROM ptracks GROUP BY ALL),
ars AS (SELECT playlist_id, list_sort(list(DISTINCT artist_id)) AS artists
        FROM ptracks JOIN (SELECT track_id, unnest(artists) AS artist_id FROM tcur) USING (track_id)
        GROUP BY ALL)
SELECT l.playlist_id, CAST(l.collected_at AS DATE) AS last_collected, l.name, l.snapshot_id,
       coalesce(ts.tracks, []) AS tracks, coalesce(ars.artists, []) AS artists
FROM latest l LEFT JOIN ts USING (playlist_id) LEFT JOIN ars USING (playlist_id)
"""


def playlist_track_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tracks added and removed between consecutive snapshots of each playlist.

    Each item counts for two comparisons: as a later track in that of its own snapshot with
    the one before, and as an earlier track in that of the next snapshot with its own.  One
    pass over the items therefore finds all changes, and no task gets a whole playlist.
    """
    landed = Landed(spark, root)
    headers = landed.playlist_headers.select("playlist_id", "snapshot_id", "collected_at").distinct()
    order = Window.partitionBy("playlist_id").orderBy("collected_at", "snapshot_id")
    own = F.struct(F.col("snapshot_id").alias("compared"), "collected_at",
                   F.lit(True).alias("later"))
    following = F.struct(F.lead("snapshot_id").over(order).alias("compared"),
                         F.lead("collected_at").over(order).alias("collected_at"),
                         F.lit(False).alias("later"))
    first = F.row_number().over(order) == 1
    comparisons = (headers.select("playlist_id", "snapshot_id", F.when(~first, own).alias("own"),
                                  following.alias("following"))
                   .select("playlist_id", "snapshot_id", F.inline(F.array("own", "following")))
                   .filter(F.col("compared").isNotNull()))
    items = landed.playlist_items.filter(F.col("track_id").isNotNull()).select(
        "playlist_id", "snapshot_id", "track_id")
    held = (items.join(comparisons, ["playlist_id", "snapshot_id"])
            .groupBy("playlist_id", "compared", "track_id", "collected_at")
            .agg(F.bool_or("later").alias("after"), F.bool_or(~F.col("later")).alias("before")))
    return held.filter(F.col("after") != F.col("before")).select(
        "playlist_id", F.col("compared").alias("snapshot_id"), "track_id",
        F.when(F.col("after"), "added").otherwise("removed").alias("change"), "collected_at")


PLAYLIST_TRACK_CHANGES_SQL = """
WITH pairs AS (SELECT * FROM (SELECT playlist_id, snapshot_id, collected_at,
    lag(snapshot_id) OVER (PARTITION BY playlist_id ORDER BY collected_at, snapshot_id) AS prev
    FROM playlist_headers) WHERE prev IS NOT NULL),
st AS (SELECT DISTINCT playlist_id, snapshot_id, track_id FROM playlist_items WHERE track_id IS NOT NULL),
later AS (SELECT p.playlist_id, p.snapshot_id, p.prev, p.collected_at, s.track_id
          FROM pairs p JOIN st s USING (playlist_id, snapshot_id)),
earlier AS (SELECT p.playlist_id, p.snapshot_id, p.prev, p.collected_at, s.track_id
          FROM pairs p JOIN st s ON s.playlist_id = p.playlist_id AND s.snapshot_id = p.prev)
SELECT playlist_id, snapshot_id, track_id, 'added' AS change, collected_at FROM
  (SELECT * FROM later l WHERE NOT EXISTS (SELECT 1 FROM earlier e WHERE e.playlist_id = l.playlist_id
    AND e.snapshot_id = l.snapshot_id AND e.track_id = l.track_id))
UNION ALL
SELECT playlist_id, snapshot_id, track_id, 'removed', collected_at FROM
  (SELECT * FROM earlier e WHERE NOT EXISTS (SELECT 1 FROM later l WHERE e.playlist_id = l.playlist_id
    AND e.snapshot_id = l.snapshot_id AND e.track_id = l.track_id))
"""


def sort_by_feature(spark: SparkSession, root: str, feature: str = "energy") -> DataFrame:
    """Each playlist's current tracks ordered by a feature ascending, nulls last."""
    landed = Landed(spark, root)
    feats = cur.current_features(landed).select("track_id", feature)
    rows = cur.playlist_tracks(landed).select("playlist_id", "track_id").join(
        feats, "track_id", "left")
    placed = with_positions(rows, ["playlist_id"],
                            [F.col(feature).asc_nulls_last(), F.col("track_id").asc()])
    return placed.select("playlist_id", "position", "track_id", feature)


_ANY_FEATURE_SQL = ("danceability IS NOT NULL OR energy IS NOT NULL OR key IS NOT NULL OR "
                    "loudness IS NOT NULL OR mode IS NOT NULL OR speechiness IS NOT NULL OR "
                    "acousticness IS NOT NULL OR instrumentalness IS NOT NULL OR "
                    "liveness IS NOT NULL OR valence IS NOT NULL OR tempo IS NOT NULL OR "
                    "time_signature IS NOT NULL")
CURRENT_FEATURES_SQL = f"""fcur AS (SELECT * FROM feature_payloads WHERE {_ANY_FEATURE_SQL}
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1)"""

SORT_BY_FEATURE_SQL = f"""
WITH {_LATEST_SNAPSHOT_SQL}, {CURRENT_FEATURES_SQL}
SELECT p.playlist_id,
       CAST(row_number() OVER (PARTITION BY p.playlist_id
            ORDER BY f.energy ASC NULLS LAST, p.track_id) - 1 AS INTEGER) AS position,
       p.track_id, f.energy
FROM ptracks p LEFT JOIN fcur f USING (track_id)
"""


def radar_playlists(configs: DataFrame, extras: str = "active",
                    outputs: bool = False) -> DataFrame:
    """(radar_name, role, playlist_id) of each radar's configured playlists.

    ``extras`` is 'active' (extra playlists only when extra_active is true), 'all' or
    'none'; ``outputs`` adds the delivery and rolling-good playlists.
    """
    roles = [F.struct(F.lit("great").alias("role"), F.col("great_targets").alias("playlist_id")),
             F.struct(F.lit("good").alias("role"), F.col("good_targets").alias("playlist_id"))]
    if outputs:
        roles += [F.struct(F.lit("delivery").alias("role"),
                           F.col("delivery_playlist").alias("playlist_id")),
                  F.struct(F.lit("rolling_good").alias("role"),
                           F.col("rolling_good").alias("playlist_id"))]
    base = configs.select("radar_name", F.explode(F.array(*roles)).alias("p")).select(
        "radar_name", "p.*")
    if extras == "none":
        return base.filter(F.col("playlist_id").isNotNull())
    extra = configs
    if extras == "active":
        extra = extra.filter(F.coalesce(F.col("extra_active"), F.lit(False)))
    extra = extra.select("radar_name", F.lit("extra").alias("role"),
                         F.explode(F.map_values("extra_playlists")).alias("playlist_id"))
    return base.unionByName(extra).filter(F.col("playlist_id").isNotNull())


def stale_playlists(spark: SparkSession, root: str, run_date: str = "2024-06-30") -> DataFrame:
    """Each radar playlist with its last collection date and whether it is stale."""
    landed = Landed(spark, root)
    wanted = radar_playlists(landed.radar_configs, extras="all", outputs=True).select(
        "radar_name", "playlist_id").distinct()
    collected = landed.playlist_headers.groupBy("playlist_id").agg(
        F.to_date(F.max("collected_at")).alias("last_collected"))
    out = wanted.join(collected, "playlist_id", "left").withColumn(
        "last_collected", F.coalesce("last_collected", F.lit(NEVER_COLLECTED)))
    return out.select("radar_name", "playlist_id", "last_collected",
                      (F.col("last_collected") < F.lit(as_date(run_date))).alias("stale"))


STALE_PLAYLISTS_SQL = """
WITH w AS (SELECT DISTINCT radar_name, playlist_id FROM (
   SELECT radar_name, great_targets AS playlist_id FROM radar_configs
   UNION ALL SELECT radar_name, good_targets FROM radar_configs
   UNION ALL SELECT radar_name, delivery_playlist FROM radar_configs
   UNION ALL SELECT radar_name, rolling_good FROM radar_configs
   UNION ALL SELECT radar_name, unnest(map_values(extra_playlists)) FROM radar_configs)
   WHERE playlist_id IS NOT NULL),
c AS (SELECT playlist_id, CAST(max(collected_at) AS DATE) AS lc FROM playlist_headers GROUP BY ALL)
SELECT w.radar_name, w.playlist_id, coalesce(c.lc, DATE '2000-01-01') AS last_collected,
       coalesce(c.lc, DATE '2000-01-01') < DATE '2024-06-30' AS stale
FROM w LEFT JOIN c USING (playlist_id)
"""


def snapshot_playlist(spark: SparkSession, root: str) -> DataFrame:
    """Daily playlist snapshots after replacing state in collection order.

    Snapshots of output playlists (any radar's delivery or rolling-good playlist)
    that hold no tracks are skipped, so a failed delivery never empties a record.
    """
    landed = Landed(spark, root)
    outputs = radar_playlists(landed.radar_configs, extras="none", outputs=True).filter(
        F.col("role").isin("delivery", "rolling_good")).select("playlist_id").distinct()
    contents = cur.snapshot_tracks(landed).groupBy("playlist_id", "snapshot_id").agg(
        F.array_sort(F.collect_list("track_id")).alias("tracks"))
    snaps = landed.playlist_headers.select("playlist_id", "snapshot_id", "collected_at").join(
        contents, ["playlist_id", "snapshot_id"], "left").withColumn(
        "tracks", F.coalesce("tracks", F.array().cast("array<string>")))
    empty_outputs = snaps.filter(F.size("tracks") == 0).join(outputs, "playlist_id", "left_semi")
    accepted = snaps.join(empty_outputs.select("playlist_id", "snapshot_id", "collected_at"),
                          ["playlist_id", "snapshot_id", "collected_at"], "left_anti")
    daily = cur.latest_row(accepted.withColumn("snapshot_date", F.to_date("collected_at")),
                           ["playlist_id", "snapshot_date"], ["collected_at", "snapshot_id"])
    newest = Window.partitionBy("playlist_id")
    return daily.select("playlist_id", "snapshot_date", "snapshot_id", "tracks",
                        (F.col("snapshot_date") == F.max("snapshot_date").over(newest))
                        .alias("is_current"))


SNAPSHOT_PLAYLIST_SQL = """
WITH outputs AS (SELECT delivery_playlist AS playlist_id FROM radar_configs
                 UNION SELECT rolling_good FROM radar_configs),
c AS (SELECT playlist_id, snapshot_id, list_sort(list(DISTINCT track_id)) AS tracks
      FROM playlist_items WHERE track_id IS NOT NULL GROUP BY ALL),
s AS (SELECT h.playlist_id, h.snapshot_id, h.collected_at, coalesce(c.tracks, []) AS tracks
      FROM playlist_headers h LEFT JOIN c USING (playlist_id, snapshot_id)),
a AS (SELECT * FROM s WHERE NOT (len(tracks) = 0 AND playlist_id IN (SELECT playlist_id FROM outputs))),
d AS (SELECT playlist_id, CAST(collected_at AS DATE) AS snapshot_date, snapshot_id, tracks FROM a
      QUALIFY row_number() OVER (PARTITION BY playlist_id, CAST(collected_at AS DATE)
                                 ORDER BY collected_at DESC, snapshot_id DESC) = 1)
SELECT playlist_id, snapshot_date, snapshot_id, tracks,
       snapshot_date = max(snapshot_date) OVER (PARTITION BY playlist_id) AS is_current
FROM d
"""
