"""Catalog jobs: refresh the artist, album and track tables from landed payloads,
and collect the current state and changelog of every playlist.

Both jobs write through the versioned table store.  The catalog refresh records
a fingerprint of its inputs (file names, sizes and modification times); a rerun
over unchanged inputs writes nothing.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.operators.playlists import current_playlists
from cratedigger.operators.upserts import (album_track_lists, feature_merge, link_albums,
                                           merge_artist_rows)
from cratedigger.session import scratch_path
from cratedigger.sources import current as cur
from cratedigger.sources.landed import AUDIO_FEATURES, Landed
from cratedigger.sources.store import TableStore

log = logging.getLogger(__name__)

CATALOG_INPUTS = ["artist_payloads", "album_payloads", "track_payloads", "feature_payloads",
                  "analysis_payloads"]


def input_fingerprint(spark: SparkSession, landed: Landed, names: list[str]) -> str:
    """A digest of the files behind the named landed tables."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(landed.path(name))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()


def has_track_ids() -> Column:
    """Whether a track payload row names both its track and its album."""
    return (F.coalesce(F.length("track_id"), F.lit(0)) > 0) & (F.coalesce(F.length("album_id"), F.lit(0)) > 0)


def valid_track_rows(payloads: DataFrame) -> DataFrame:
    return payloads.filter(has_track_ids())


def track_quarantine(payloads: DataFrame) -> DataFrame:
    """Track payload rows rejected by validation: null or empty track or album id."""
    return payloads.filter(~has_track_ids())


def catalog_tracks(landed: Landed) -> DataFrame:
    """The current tracks table: latest valid track row, merged features and flags."""
    raw = valid_track_rows(landed.track_payloads).select(
        "track_id", "album_id", "name", cur.credit_ids().alias("artists"), "duration_ms",
        "explicit", "track_number", "fetched_at")
    tracks = cur.latest_row(raw, ["track_id"], ["fetched_at"])
    feats = landed.feature_payloads
    ok = cur.feature_ok()
    feature_rows = cur.latest_row(
        feats.select("track_id", *AUDIO_FEATURES, "fetched_at", ok.alias("_ok")),
        ["track_id"], ["_ok", "fetched_at"])
    analysis = landed.analysis_payloads.select("track_id", "fetched_at",
                                               F.col("track").isNotNull().alias("_ok"))
    analysis_rows = cur.latest_row(analysis, ["track_id"], ["_ok", "fetched_at"])
    out = (tracks
           .join(feature_rows.select("track_id", *[F.when(F.col("_ok"), F.col(c)).alias(c)
                                                   for c in AUDIO_FEATURES],
                                     F.col("_ok").alias("audio_features"),
                                     F.col("fetched_at").alias("_f_at")), "track_id", "left")
           .join(analysis_rows.select("track_id", F.col("_ok").alias("audio_analysis_flag"),
                                      F.col("fetched_at").alias("_a_at")), "track_id", "left"))
    stamp = F.greatest("fetched_at", "_f_at", "_a_at")
    return out.select("track_id", "album_id", "name", "artists", "duration_ms", "explicit",
                      "track_number", *AUDIO_FEATURES, "audio_features", "audio_analysis_flag",
                      F.to_date(stamp).alias("last_updated"))


_ANY = " OR ".join(f"{c} IS NOT NULL" for c in AUDIO_FEATURES)
_FCOLS = ", ".join(f"CASE WHEN f.ok THEN f.{c} END AS {c}" for c in AUDIO_FEATURES)

CATALOG_REFRESH_SQL = f"""
WITH t AS (SELECT track_id, album_id, name, list_transform(artists, lambda a: a.id) AS artists,
    duration_ms, explicit, track_number, fetched_at FROM track_payloads
  WHERE track_id IS NOT NULL AND track_id <> '' AND album_id IS NOT NULL AND album_id <> ''
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1),
f AS (SELECT *, ({_ANY}) AS ok FROM feature_payloads
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY ({_ANY}) DESC, fetched_at DESC) = 1),
a AS (SELECT track_id, fetched_at, track IS NOT NULL AS ok FROM analysis_payloads
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY track IS NOT NULL DESC, fetched_at DESC) = 1)
SELECT t.track_id, t.album_id, t.name, t.artists, t.duration_ms, t.explicit, t.track_number, {_FCOLS},
  f.ok AS audio_features, a.ok AS audio_analysis_flag,
  CAST(greatest(t.fetched_at, coalesce(f.fetched_at, t.fetched_at), coalesce(a.fetched_at, t.fetched_at)) AS DATE) AS last_updated
FROM t LEFT JOIN f USING (track_id) LEFT JOIN a USING (track_id)
"""


def refresh_catalog(spark: SparkSession, root: str, warehouse: str) -> bool:
    """Write new versions of the artists, albums, tracks and quarantine tables.

    Returns False (and writes nothing) when the inputs are unchanged since the
    last refresh into this warehouse.
    """
    landed = Landed(spark, root)
    store = TableStore(spark, warehouse)
    fingerprint = input_fingerprint(spark, landed, CATALOG_INPUTS)
    if store.exists("catalog_inputs"):
        last = store.read("catalog_inputs").first()
        if last is not None and last["fingerprint"] == fingerprint:
            log.info("catalog inputs unchanged; nothing to refresh")
            return False

    artist_rows = landed.artist_payloads.filter(F.col("popularity").between(0, 100)).select(
        "artist_id", "name", "genres", "popularity",
        F.col("followers.total").alias("total_followers"), "fetched_at")
    artists = merge_artist_rows(artist_rows)
    collected = landed.album_payloads.groupBy(F.col("fetched_for_artist").alias("artist_id")).agg(
        F.to_date(F.max("fetched_at")).alias("album_last_collected"))
    tracks = catalog_tracks(landed)
    albums = cur.current_albums(landed).select(
        "album_id", "name", "album_type", "album_group", "release_date", "artists",
        "total_tracks", F.lit(None).cast("boolean").alias("added_to_artists"),
        F.to_date("fetched_at").alias("last_updated"))
    lists = album_track_lists(albums, tracks.select("track_id", "album_id", "track_number"))
    linked_artists, linked_albums = link_albums(
        artists.select("artist_id", F.lit(None).cast("array<string>").alias("albums")),
        albums)
    artists_table = (artists.join(linked_artists, "artist_id", "full")
                     .join(collected, "artist_id", "left")
                     .select("artist_id", "name", "genres", "popularity", "total_followers",
                             "albums", "album_last_collected",
                             F.to_date("fetched_at").alias("last_updated")))
    albums_table = linked_albums.join(lists.select("album_id", "tracks"), "album_id", "left")

    store.write("artists", artists_table)
    store.write("albums", albums_table)
    store.write("tracks", tracks)
    store.write("quarantine_tracks", track_quarantine(landed.track_payloads))
    store.write("quarantine_artists", landed.artist_payloads.filter(
        ~F.coalesce(F.col("popularity").between(0, 100), F.lit(False))))
    store.write("catalog_inputs", spark.createDataFrame([(fingerprint,)], "fingerprint string"))
    return True


def catalog_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Refresh the catalog and return the current tracks table."""
    warehouse = warehouse or scratch_path(spark, "catalog")
    refresh_catalog(spark, root, warehouse)
    return TableStore(spark, warehouse).read("tracks")


def daily_changelog(landed: Landed) -> DataFrame:
    """playlist_id, snapshot_date, snapshot_id, tracks: the day's last snapshot per playlist."""
    dated = landed.playlist_headers.select("playlist_id", "snapshot_id", "collected_at",
                                           F.to_date("collected_at").alias("snapshot_date"))
    daily = cur.latest_row(dated, ["playlist_id", "snapshot_date"], ["collected_at", "snapshot_id"])
    contents = cur.snapshot_tracks(landed).groupBy("playlist_id", "snapshot_id").agg(
        F.array_sort(F.collect_list("track_id")).alias("tracks"))
    return daily.join(contents, ["playlist_id", "snapshot_id"], "left").select(
        "playlist_id", "snapshot_date", "snapshot_id",
        F.coalesce("tracks", F.array().cast("array<string>")).alias("tracks"))


def collect_playlists(spark: SparkSession, root: str, warehouse: str) -> None:
    """Write the current playlists table and the dated changelog."""
    landed = Landed(spark, root)
    store = TableStore(spark, warehouse)
    store.write("playlists", current_playlists(landed))
    store.write("playlist_changelog", daily_changelog(landed))


def playlist_collection(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Collect every playlist and return its current state."""
    warehouse = warehouse or scratch_path(spark, "playlists")
    collect_playlists(spark, root, warehouse)
    return TableStore(spark, warehouse).read("playlists")
