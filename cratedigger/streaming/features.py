"""Continuous merge of landed audio-feature payloads into the tracks table.

Feature payloads are read as a file stream.  Per track the payload with the greatest
(succeeded, fetched_at) counts: a successful fetch beats every failed one, a later
fetch beats an earlier one.  That choice is associative and commutative, so the result does
not depend on arrival order or on how rows are split into micro-batches, and a
late row never replaces a newer kept row.

The tracks table is kept in hash buckets of track ids.  Each micro-batch merges its payloads with
the tracks in the buckets they touch and writes these buckets alone.  Merging a batch twice
changes nothing, so a stream that restarts from its checkpoint neither loses nor doubles anything, and
the table needs no state beside it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratedigger.session import scratch_path
from cratedigger.sources.current import current_tracks
from cratedigger.sources.landed import AUDIO_FEATURES, SCHEMAS, Landed
from cratedigger.sources.store import TableStore

# What a merge sets on a track.
FEATURE_COLUMNS = [*AUDIO_FEATURES, "audio_features", "fetched_at"]
TRACK_COLUMNS = ["album_id", "name", "artists"]
TRACK_BUCKETS = 64
# Apart from the versioned table of upserts, so that both can share a warehouse.
TRACKS_TABLE = "featured_tracks"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()


def payload_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                   name: str = "feature_payloads") -> DataFrame:
    """A stream of feature payloads landing in the folder ``source`` (or, when ``source``
    is a single Parquet table file, that file)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, source):
        return reader.parquet(source)
    parent, leaf = os.path.split(source.rstrip("/"))
    # A one-character class turns the file name into a pattern the file source accepts.
    return reader.option("basePath", parent).parquet(os.path.join(parent, f"{leaf[:-1]}[{leaf[-1]}]"))


def best_payloads(payloads: DataFrame) -> DataFrame:
    """Per track the payload with the greatest (succeeded, fetched_at), as the feature
    table's columns; works on a stream or a batch."""
    ok = F.lit(False)
    for f in AUDIO_FEATURES:
        ok = ok | F.col(f).isNotNull()
    rows = payloads.select("track_id", F.struct(*AUDIO_FEATURES, ok.alias("audio_features"),
                                                "fetched_at").alias("_r"))
    best = rows.groupBy("track_id").agg(F.max_by("_r", F.struct(
        F.col("_r.audio_features"), F.col("_r.fetched_at"))).alias("_r"))
    return best.select("track_id", *[F.col(f"_r.{f}").alias(f) for f in AUDIO_FEATURES],
                       F.col("_r.audio_features").alias("audio_features"),
                       F.col("_r.fetched_at").alias("fetched_at"))


def track_bucket():
    return F.pmod(F.xxhash64("track_id"), F.lit(TRACK_BUCKETS)).cast("int").alias("bucket")


def create_tracks(store: TableStore, tracks: DataFrame) -> None:
    """Start the tracks table with the given current tracks, none of which has features yet."""
    types = SCHEMAS["feature_payloads"]
    empty = tracks.sparkSession.createDataFrame([], types).select(*AUDIO_FEATURES, F.lit(True).alias("audio_features"), "fetched_at").schema
    rows = tracks.select("track_id", *TRACK_COLUMNS, *[F.lit(None).cast(f.dataType).alias(f.name) for f in empty], track_bucket())
    store.replace(TRACKS_TABLE, rows, "bucket", rows.select("bucket"))


def merge_payloads(store: TableStore, payloads: DataFrame) -> None:
    """Merge feature payloads into the tracks table; a track that the table lacks is added with its features alone."""
    new = best_payloads(payloads).select("track_id", F.struct(*FEATURE_COLUMNS).alias("new"), track_bucket())
    new.persist()
    touched = new.select("bucket").distinct()
    old = store.read(TRACKS_TABLE).join(touched, "bucket", "left_semi").withColumn("old", F.struct(*FEATURE_COLUMNS))
    both = old.join(new, ["track_id", "bucket"], "full")
    better = F.col("new").isNotNull() & (F.col("old.fetched_at").isNull() | (
        F.struct("new.audio_features", "new.fetched_at") > F.struct("old.audio_features", "old.fetched_at")))
    rows = both.select("track_id", *TRACK_COLUMNS, F.when(better, F.col("new")).otherwise(F.col("old")).alias("best"), "bucket")
    store.replace(TRACKS_TABLE, rows.select("track_id", *TRACK_COLUMNS, "best.*", "bucket"), "bucket", touched)
    new.unpersist()


def start_feature_merge(spark: SparkSession, source: str, warehouse: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start merging the payloads landing at ``source`` into the tracks table of
    ``warehouse``; ``checkpoint`` holds the stream's offsets."""
    store = TableStore(spark, warehouse)
    writer = (payload_stream(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, _: merge_payloads(store, batch))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def track_features(store: TableStore) -> DataFrame:
    """The features of all tracks that payloads have landed for."""
    return store.read(TRACKS_TABLE).filter(F.col("fetched_at").isNotNull()).select("track_id", *FEATURE_COLUMNS)


def payload_stream_ingest(spark: SparkSession, root: str, warehouse: str | None = None,
                          checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every feature payload landed under ``root`` into the tracks table with the
    streaming job, run until the landed data is consumed, and return the tracks' features."""
    store = TableStore(spark, warehouse or scratch_path(spark, "track-features"))
    checkpoint = checkpoint or scratch_path(spark, "track-features-stream")
    if not store.exists(TRACKS_TABLE):
        create_tracks(store, current_tracks(Landed(spark, root)))
    query = start_feature_merge(spark, os.path.join(root, "feature_payloads.parquet"), store.root,
                                checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return track_features(store)


PAYLOAD_STREAM_INGEST_SQL = """
WITH p AS (SELECT *, (danceability IS NOT NULL OR energy IS NOT NULL OR key IS NOT NULL OR
      loudness IS NOT NULL OR mode IS NOT NULL OR speechiness IS NOT NULL OR acousticness IS NOT NULL OR
      instrumentalness IS NOT NULL OR liveness IS NOT NULL OR valence IS NOT NULL OR tempo IS NOT NULL OR
      time_signature IS NOT NULL) AS ok FROM feature_payloads)
SELECT track_id, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness,
       liveness, valence, tempo, time_signature, ok AS audio_features, fetched_at
FROM p QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY ok DESC, fetched_at DESC) = 1
"""
