"""Track identity: uids, the unique-track table, re-release groups, lookups."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.dates import as_date
from cratedigger.functions.uid import track_uid as uid_of
from cratedigger.sources import current as cur
from cratedigger.sources.landed import Landed

UID_SQL = ("replace(replace(replace(name, ',', ''), '.', ''), ' ', '') || 'T&A' || "
           "array_to_string(artists, 'A&A')")
_TCUR = """tcur AS (SELECT track_id, album_id, name, list_transform(artists, lambda a: a.id) AS artists,
    fetched_at FROM track_payloads
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1)"""


def track_uid(spark: SparkSession, root: str) -> DataFrame:
    """Each current track's uid."""
    tracks = cur.current_tracks(Landed(spark, root))
    return tracks.select("track_id", uid_of().alias("uid"))


TRACK_UID_SQL = f"""
WITH {_TCUR}
SELECT track_id, {UID_SQL} AS uid FROM tcur
"""


def unique_tracks(spark: SparkSession, root: str, since: str = "2023-01-01",
                  dedup_date: str = "2024-06-30") -> DataFrame:
    """Tracks updated since a date keyed by uid; the last write per uid wins."""
    tracks = cur.current_tracks(Landed(spark, root)).filter(
        F.to_date("fetched_at") >= F.lit(as_date(since)))
    keyed = tracks.select(uid_of().alias("uid"), F.struct(
        F.col("track_id").alias("old_id"), "name", "artists", "album_id").alias("t"),
        "fetched_at", "track_id")
    last = keyed.groupBy("uid").agg(F.max_by("t", F.struct("fetched_at", "track_id")).alias("t"))
    return last.select("uid", "t.*", F.lit(as_date(dedup_date)).alias("dedup_date"))


UNIQUE_TRACKS_SQL = f"""
WITH {_TCUR}
SELECT {UID_SQL} AS uid, track_id AS old_id, name, artists, album_id, DATE '2024-06-30' AS dedup_date
FROM tcur WHERE CAST(fetched_at AS DATE) >= DATE '2023-01-01'
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY fetched_at DESC, track_id DESC) = 1
"""


def rerelease_groups(spark: SparkSession, root: str) -> DataFrame:
    """Uids shared by two or more catalog tracks, with their albums and first release."""
    landed = Landed(spark, root)
    tracks = cur.current_tracks(landed).select("track_id", "album_id", uid_of().alias("uid"))
    albums = cur.current_albums(landed).select("album_id", "release_date")
    multi = (tracks.groupBy("uid").agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") >= 2).select("uid"))
    members = tracks.join(multi, "uid", "left_semi").join(albums, "album_id", "left")
    return members.groupBy("uid").agg(
        F.array_sort(F.collect_list("track_id")).alias("track_ids"),
        F.countDistinct("album_id").alias("n_albums"),
        F.min("release_date").alias("first_release"))


REREGROUPS_ALBUMS = """acur AS (SELECT album_id, release_date FROM album_payloads
  QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY fetched_at DESC, fetched_for_artist) = 1)"""

RERELEASE_GROUPS_SQL = f"""
WITH {_TCUR}, {REREGROUPS_ALBUMS},
u AS (SELECT track_id, album_id, {UID_SQL} AS uid FROM tcur)
SELECT uid, list_sort(list(track_id)) AS track_ids, count(DISTINCT album_id) AS n_albums,
       min(a.release_date) AS first_release
FROM u LEFT JOIN acur a USING (album_id)
GROUP BY uid HAVING count(*) >= 2
"""


# What a lookup returns unless told otherwise, and which of its fields belong to the album.
LOOKUP_FIELDS = ("name", "artists", "album_id", "album_name", "release_date")
ALBUM_FIELDS = {"album_name", "release_date"}


def largest_playlist_ids(landed: Landed) -> DataFrame:
    """Distinct track ids of the playlist with the most item rows (ties: smallest id)."""
    sizes = landed.playlist_items.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("n"))
    top = sizes.agg(F.min_by("playlist_id", F.struct(-F.col("n"), F.col("playlist_id")))
                    .alias("playlist_id"))
    return (landed.playlist_items.join(top, "playlist_id", "left_semi")
            .filter(F.col("track_id").isNotNull()).select("track_id").distinct())


def lookup_tracks(landed: Landed, ids: DataFrame, fields: Sequence[str] = LOOKUP_FIELDS) -> DataFrame:
    """track_id and the chosen ``fields`` of the current rows of ``ids`` (track_id).

    A field is a column of the current tracks, or album_name or release_date of the track's
    current album. Albums are read only if one of their fields is chosen. Unknown ids have no row.
    """
    tracks = cur.current_tracks(landed).join(ids, "track_id", "left_semi")
    if not ALBUM_FIELDS.isdisjoint(fields):
        albums = cur.current_albums(landed).select(
            "album_id", F.col("name").alias("album_name"), "release_date")
        tracks = tracks.join(albums, "album_id", "left")
    return tracks.select("track_id", *[f for f in fields if f != "track_id"])


def entity_lookup(spark: SparkSession, root: str, ids: DataFrame | None = None,
                  fields: Sequence[str] = LOOKUP_FIELDS) -> DataFrame:
    """Track rows with album fields for ``ids`` (track_id), by default the tracks of the largest playlist."""
    landed = Landed(spark, root)
    return lookup_tracks(landed, largest_playlist_ids(landed) if ids is None else ids, fields)


ENTITY_LOOKUP_SQL = f"""
WITH {_TCUR}, acur AS (SELECT album_id, name AS album_name, release_date FROM album_payloads
  QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY fetched_at DESC, fetched_for_artist) = 1),
top AS (SELECT playlist_id FROM playlist_items GROUP BY ALL ORDER BY count(*) DESC, playlist_id LIMIT 1),
ids AS (SELECT DISTINCT track_id FROM playlist_items WHERE playlist_id IN (SELECT playlist_id FROM top)
        AND track_id IS NOT NULL)
SELECT t.track_id, t.name, t.artists, t.album_id, a.album_name, a.release_date
FROM tcur t JOIN ids USING (track_id) LEFT JOIN acur a USING (album_id)
"""


def delete_albums(spark: SparkSession, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Current albums without those of ``ids`` (album_id), by default all whose release date is only a year.

    Only the album records are removed; tracks and artist album sets are not touched.
    """
    albums = cur.current_albums(Landed(spark, root)).select("album_id", "name", "release_date")
    if ids is None:
        return albums.filter(~F.coalesce(F.col("release_date").rlike(r"^[0-9]{4}$"), F.lit(False)))
    return albums.join(ids.select("album_id"), "album_id", "left_anti")


DELETE_ALBUMS_SQL = """
SELECT album_id, name, release_date FROM album_payloads
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY fetched_at DESC, fetched_for_artist) = 1
    AND NOT regexp_full_match(release_date, '[0-9]{4}')
"""


def config_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each radar's configuration resolved with its blacklist artists."""
    landed = Landed(spark, root)
    configs = landed.radar_configs
    entries = (landed.blacklist_entries.select(F.col("name").alias("blacklist"), "artist_id")
               .distinct().groupBy("blacklist")
               .agg(F.array_sort(F.collect_list("artist_id")).alias("_artists")))
    out = configs.join(entries, "blacklist", "left")
    found = F.when(F.col("blacklist").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("_artists").isNotNull())
    empty = F.array().cast("array<string>")
    return out.select("radar_name", "blacklist", found.alias("blacklist_found"),
                      F.coalesce("_artists", empty).alias("blacklist_artists"),
                      F.coalesce(F.array_sort(F.map_values("extra_playlists")), empty)
                      .alias("extra_playlist_ids"))


CONFIG_LOOKUP_SQL = """
WITH e AS (SELECT name, list_sort(list(DISTINCT artist_id)) AS a FROM blacklist_entries GROUP BY ALL)
SELECT r.radar_name, r.blacklist,
  CASE WHEN r.blacklist IS NULL THEN NULL ELSE e.a IS NOT NULL END AS blacklist_found,
  coalesce(e.a, []) AS blacklist_artists,
  coalesce(list_sort(map_values(r.extra_playlists)), []) AS extra_playlist_ids
FROM radar_configs r LEFT JOIN e ON e.name = r.blacklist
"""
