"""Ingestion of landed payloads into catalog records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.sources import current as cur
from cratedigger.sources.landed import AUDIO_FEATURES, Landed
from cratedigger.sources.store import open_store


def ingest_artists(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Current artist records: five fields, follower count flattened, fetch date.

    Rows without a popularity from 0 to 100 never become current; they are written to
    the table artist_quarantine of the warehouse.
    """
    landed = Landed(spark, root)
    open_store(spark, warehouse, "artists").write("artist_quarantine", artist_quarantine(landed))
    valid = landed.artist_payloads.filter(F.col("popularity").between(0, 100))
    raw = valid.select("artist_id", "name", "genres", "popularity",
                       F.col("followers.total").alias("total_followers"), "fetched_at")
    latest = cur.latest_row(raw, ["artist_id"], ["fetched_at"])
    return latest.select("artist_id", "name", "genres", "popularity", "total_followers",
                         F.to_date("fetched_at").alias("last_updated"))


def artist_quarantine(landed: Landed) -> DataFrame:
    """Artist payloads rejected by ingestion (popularity missing or outside 0-100)."""
    return landed.artist_payloads.filter(~F.coalesce(F.col("popularity").between(0, 100),
                                                     F.lit(False)))


INGEST_ARTISTS_SQL = """
SELECT artist_id, name, genres, popularity, followers.total AS total_followers,
       CAST(fetched_at AS DATE) AS last_updated
FROM artist_payloads
WHERE popularity BETWEEN 0 AND 100
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC) = 1
"""


def ingest_albums(spark: SparkSession, root: str) -> DataFrame:
    """One record per album from its latest discography fetch, artists as ordered ids."""
    albums = cur.current_albums(Landed(spark, root))
    return albums.select("album_id", "name", "album_type", "album_group", "release_date",
                         "artists", "total_tracks", F.to_date("fetched_at").alias("last_updated"))


INGEST_ALBUMS_SQL = """
SELECT album_id, name, album_type, album_group, release_date,
       list_transform(artists, lambda a: a.id) AS artists, total_tracks,
       CAST(fetched_at AS DATE) AS last_updated
FROM album_payloads
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY fetched_at DESC, fetched_for_artist) = 1
"""


def ingest_tracks(spark: SparkSession, root: str) -> DataFrame:
    """One record per track from its latest fetch, stamped with its album."""
    tracks = cur.current_tracks(Landed(spark, root))
    return tracks.select("track_id", "album_id", "name", "artists", "duration_ms", "explicit",
                         "track_number", F.to_date("fetched_at").alias("last_updated"))


INGEST_TRACKS_SQL = """
SELECT track_id, album_id, name, list_transform(artists, lambda a: a.id) AS artists, duration_ms,
       explicit, track_number, CAST(fetched_at AS DATE) AS last_updated
FROM track_payloads
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1
"""


def ingest_features(spark: SparkSession, root: str) -> DataFrame:
    """The twelve audio features of each track's latest successful fetch."""
    return cur.current_features(Landed(spark, root)).select("track_id", *AUDIO_FEATURES)


_FEATURE_LIST = ", ".join(AUDIO_FEATURES)
_ANY_FEATURE = " OR ".join(f"{c} IS NOT NULL" for c in AUDIO_FEATURES)

INGEST_FEATURES_SQL = f"""
SELECT track_id, {_FEATURE_LIST}
FROM feature_payloads
WHERE {_ANY_FEATURE}
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1
"""


def ingest_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The latest audio analysis per track, with summaries and the nested value as JSON."""
    latest = cur.current_analysis(Landed(spark, root))
    ok = F.col("track").isNotNull()
    return latest.select(
        "track_id",
        ok.alias("ok"),
        F.when(ok, F.size(F.coalesce("sections", F.array()))).cast("int").alias("n_sections"),
        F.col("track.tempo").alias("tempo"),
        F.col("track.duration").alias("duration"),
        F.when(ok, F.array_max(F.transform("sections", lambda s: s["loudness"])))
        .alias("max_section_loudness"),
        F.when(ok, F.to_json(F.struct("track", "sections"),
                             {"ignoreNullFields": "false"})).alias("analysis"),
    )


def catalog_ids(spark: SparkSession, root: str) -> DataFrame:
    """Known track, artist and playlist ids with the name on their latest row."""
    landed = Landed(spark, root)

    def listing(df: DataFrame, kind: str, key: str, ts: str) -> DataFrame:
        named = df.select(F.col(key).alias("id"), "name", F.col(ts).alias("ts"))
        latest = cur.latest_row(named, ["id"], ["ts"], ["name"])
        return latest.select(F.lit(kind).alias("kind"), "id", "name")

    return (listing(landed.track_payloads, "track", "track_id", "fetched_at")
            .unionByName(listing(landed.artist_payloads, "artist", "artist_id", "fetched_at"))
            .unionByName(listing(landed.playlist_headers, "playlist", "playlist_id",
                                 "collected_at")))


CATALOG_IDS_SQL = """
SELECT 'track' AS kind, track_id AS id, name FROM track_payloads
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, name) = 1
UNION ALL
SELECT 'artist', artist_id, name FROM artist_payloads
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC, name) = 1
UNION ALL
SELECT 'playlist', playlist_id, name FROM playlist_headers
QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY collected_at DESC, name) = 1
"""
