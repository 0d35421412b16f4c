"""Current-state views over the landed payloads.

A payload table holds every fetch of an entity.  The current row of a key is the
one with the latest fetch time, picked with ``max_by``/``min_by``,
so the choice is a partial (map-side) aggregation: a key fetched a million
times is reduced inside each input partition before anything is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratedigger.session import cut_lineage
from cratedigger.sources.landed import AUDIO_FEATURES, Landed

# Most snapshots that are sent to every task to pick their items.
BROADCAST_SNAPSHOTS = 200_000


def _descending(df: DataFrame, name: str) -> Column:
    """A sort key that orders ``name`` descending under ``min``."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(F.col(name))
    if isinstance(dtype, T.DateType):
        return -F.unix_date(F.col(name))
    return -F.col(name)


def latest_row(df: DataFrame, keys: Sequence[str], desc: Sequence[str],
               asc: Sequence[str] = ()) -> DataFrame:
    """One row per key: greatest ``desc`` columns first, then smallest ``asc``.

    Rows tied on every ordering column must be copies of each other.  Each column is an
    aggregate of its own, so those that a query does not use are neither kept nor read.
    """
    rest = [c for c in df.columns if c not in keys]
    if asc:
        pick, order = F.min_by, F.struct(*[_descending(df, c) for c in desc], *asc)
    else:
        pick, order = F.max_by, F.struct(*desc)
    return df.groupBy(*keys).agg(*[pick(c, order).alias(c) for c in rest])


def credit_ids(column: str = "artists") -> Column:
    """Credited artist ids, in credit order, from an array of {id, name} structs."""
    return F.transform(F.col(column), lambda a: a["id"])


def current_tracks(landed: Landed) -> DataFrame:
    """track_id, album_id, name, artists (ids in credit order), duration_ms, explicit,
    disc_number, track_number, fetched_at: the latest fetch of each track."""
    raw = landed.track_payloads.select(
        "track_id", "album_id", "name", credit_ids().alias("artists"), "duration_ms",
        "explicit", "disc_number", "track_number", "fetched_at")
    return latest_row(raw, ["track_id"], ["fetched_at"])


@contextmanager
def gathered_tracks(landed: Landed) -> Iterator[DataFrame]:
    """The latest payload of each track, as a working table in buckets by track_id.

    A job that asks for current tracks many times puts this in place of the landed payloads.  The catalog is
    then shuffled once: grouping by track_id and joins on it find all rows of a track in one bucket.
    The table is dropped in the end.
    """
    spark, payloads = landed.spark, landed.track_payloads
    name = f"current_tracks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    latest = latest_row(payloads, ["track_id"], ["fetched_at"]).select(payloads.columns)
    try:
        latest.write.bucketBy(buckets, "track_id").saveAsTable(name)
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def current_albums(landed: Landed) -> DataFrame:
    """The latest fetch of each album; ties go to the smallest fetched_for_artist."""
    raw = landed.album_payloads.select(
        "album_id", "fetched_for_artist", "name", "album_type", "album_group", "release_date",
        "release_date_precision", credit_ids().alias("artists"), "total_tracks", "fetched_at")
    return latest_row(raw, ["album_id"], ["fetched_at"], ["fetched_for_artist"])


def current_artists(landed: Landed) -> DataFrame:
    """The latest fetch of each artist with the follower count flattened."""
    raw = landed.artist_payloads.select(
        "artist_id", "name", "genres", "popularity",
        F.col("followers.total").alias("total_followers"), "fetched_at")
    return latest_row(raw, ["artist_id"], ["fetched_at"])


def feature_ok() -> Column:
    """A feature payload with at least one non-null feature; the rest are failed fetches."""
    cond = F.col(AUDIO_FEATURES[0]).isNotNull()
    for c in AUDIO_FEATURES[1:]:
        cond = cond | F.col(c).isNotNull()
    return cond


def current_features(landed: Landed) -> DataFrame:
    """track_id plus the twelve features of its latest non-failed fetch, and fetched_at."""
    raw = landed.feature_payloads.filter(feature_ok()).select("track_id", *AUDIO_FEATURES,
                                                               "fetched_at")
    return latest_row(raw, ["track_id"], ["fetched_at"])


def current_analysis(landed: Landed) -> DataFrame:
    """The latest analysis fetch of each track (possibly a failed one)."""
    return latest_row(landed.analysis_payloads, ["track_id"], ["fetched_at"])


def latest_snapshots(landed: Landed) -> DataFrame:
    """playlist_id, snapshot_id, collected_at, name, description, owner_id, total_tracks
    of each playlist's latest snapshot (ties: greater snapshot_id)."""
    return latest_row(landed.playlist_headers, ["playlist_id"], ["collected_at", "snapshot_id"])


def snapshot_tracks(landed: Landed) -> DataFrame:
    """Distinct (playlist_id, snapshot_id, track_id) of items with a track id.

    The key includes the track, so the one very large shared playlist spreads
    over many shuffle partitions instead of landing in one task.
    """
    return (landed.playlist_items.filter(F.col("track_id").isNotNull())
            .select("playlist_id", "snapshot_id", "track_id").distinct())


def playlist_tracks(landed: Landed, only: DataFrame | None = None) -> DataFrame:
    """playlist_id, snapshot_id, track_id for the distinct tracks of each latest snapshot, or of those of
    the playlists listed in ``only`` (a playlist_id column).

    Listed playlists are mostly few among all that are collected.  Then the items of all others are dropped
    where they are read, and only the rest is shuffled.
    """
    headers = landed.playlist_headers.select("playlist_id", "snapshot_id", "collected_at")
    if only is not None:
        headers = headers.join(only.select("playlist_id").distinct(), "playlist_id", "left_semi")
    latest = latest_row(headers, ["playlist_id"], ["collected_at", "snapshot_id"]).select(
        "playlist_id", "snapshot_id")
    if only is not None:
        latest = cut_lineage(latest)
        if latest.count() <= BROADCAST_SNAPSHOTS:
            return (landed.playlist_items.filter(F.col("track_id").isNotNull())
                    .join(F.broadcast(latest), ["playlist_id", "snapshot_id"], "left_semi")
                    .select("playlist_id", "snapshot_id", "track_id").distinct())
    return snapshot_tracks(landed).join(latest, ["playlist_id", "snapshot_id"], "left_semi")


def latest_runs(landed: Landed, ties_to_larger_id: bool = True) -> DataFrame:
    """Each radar's latest run: greatest run_date, ties by run_id (larger by default)."""
    runs = landed.run_history
    if ties_to_larger_id:
        return latest_row(runs, ["radar_name"], ["run_date", "run_id"])
    return latest_row(runs, ["radar_name"], ["run_date"], ["run_id"])
