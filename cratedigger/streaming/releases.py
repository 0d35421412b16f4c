"""Report new releases by the artists that radars follow as soon as their album payloads land.

Albums are kept in hash buckets of their ids.  Each micro-batch merges its payloads into the buckets that they
touch and lists anew which of these albums are releases for a radar.  The newest payload of an album decides,
whatever the order of arrival, so a late payload never replaces a newer one, an album whose date
is corrected leaves the list, and merging a batch twice changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratedigger.functions.dates import day_string
from cratedigger.session import scratch_path
from cratedigger.sources import current as cur
from cratedigger.sources.landed import Landed
from cratedigger.sources.store import TableStore
from cratedigger.streaming.features import payload_stream

ALBUMS_TABLE = "watched_albums"
RELEASES_TABLE = "new_releases"
ALBUM_BUCKETS = 64
ALBUM_COLUMNS = ["album_id", "fetched_for_artist", "name", "release_date", "artists", "fetched_at", "first_seen"]


def followed_artists(landed: Landed) -> DataFrame:
    """(radar_name, artist_id, since): the artists of each radar's latest run, and that run's date as a string."""
    return cur.latest_runs(landed).select("radar_name", day_string(F.col("run_date")).alias("since"),
                                          F.explode(F.array_distinct("radar_artists")).alias("artist_id"))


def releases_of(albums: DataFrame, followed: DataFrame) -> DataFrame:
    """One row per radar and album that credits an artist it follows and came out after its latest run."""
    credited = albums.withColumn("artist_id", F.explode(F.array_distinct("artists")))
    hits = credited.join(followed, "artist_id").filter(F.col("release_date") > F.col("since"))
    return hits.groupBy("radar_name", "album_id", "name", "release_date", "first_seen", "bucket").agg(
        F.array_sort(F.collect_set("artist_id")).alias("artists")).select(
        "radar_name", "album_id", "name", "release_date", "artists", "first_seen", "bucket")


def merge_albums(store: TableStore, payloads: DataFrame, followed: DataFrame) -> None:
    """Merge album payloads into the stored albums and list the releases among them anew."""
    bucket = F.pmod(F.xxhash64("album_id"), F.lit(ALBUM_BUCKETS)).cast("int").alias("bucket")
    new = payloads.withColumns({"artists": cur.credit_ids(), "first_seen": F.col("fetched_at")}).select(*ALBUM_COLUMNS, bucket)
    new.persist()
    touched = new.select("bucket").distinct()
    rows = new
    if store.exists(ALBUMS_TABLE):
        rows = new.unionByName(store.read(ALBUMS_TABLE).join(touched, "bucket", "left_semi"))
    key = ["album_id", "bucket"]
    newest = cur.latest_row(rows.drop("first_seen"), key, ["fetched_at"], ["fetched_for_artist"])
    merged = newest.join(rows.groupBy(*key).agg(F.min("first_seen").alias("first_seen")), key)
    store.replace(ALBUMS_TABLE, merged.select(*ALBUM_COLUMNS, "bucket"), "bucket", touched)
    albums = store.read(ALBUMS_TABLE).join(touched, "bucket", "left_semi")
    store.replace(RELEASES_TABLE, releases_of(albums, followed), "bucket", touched)
    new.unpersist()


def start_release_watch(spark: SparkSession, source: str, followed: DataFrame, warehouse: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start watching the album payloads that land at ``source``; the table new_releases of ``warehouse`` holds the report."""
    store = TableStore(spark, warehouse)
    writer = (payload_stream(spark, source, max_files_per_trigger, "album_payloads").writeStream
              .foreachBatch(lambda batch, _: merge_albums(store, batch, followed)).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def release_watch(spark: SparkSession, root: str, warehouse: str | None = None, checkpoint: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch the album payloads landed under ``root`` until all are taken in, and return the reported releases."""
    store = TableStore(spark, warehouse or scratch_path(spark, "release-watch"))
    query = start_release_watch(spark, os.path.join(root, "album_payloads.parquet"), followed_artists(Landed(spark, root)), store.root,
                                checkpoint or scratch_path(spark, "release-watch-stream"), max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.read(RELEASES_TABLE).drop("bucket")


RELEASE_WATCH_SQL = """
WITH a AS (SELECT album_id, name, release_date, list_transform(artists, lambda x: x.id) AS artists,
    min(fetched_at) OVER (PARTITION BY album_id) AS first_seen
  FROM album_payloads QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY fetched_at DESC, fetched_for_artist) = 1),
r AS (SELECT * FROM run_history QUALIFY row_number() OVER (PARTITION BY radar_name ORDER BY run_date DESC, run_id DESC) = 1)
SELECT r.radar_name, a.album_id, a.name, a.release_date,
  list_sort(list_distinct(list_intersect(a.artists, r.radar_artists))) AS artists, a.first_seen
FROM r JOIN a ON list_has_any(a.artists, r.radar_artists) AND a.release_date > strftime(r.run_date, '%Y-%m-%d')
"""
