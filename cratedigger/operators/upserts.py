"""Sinks: upserts into the catalog tables, feature and analysis merges, blacklist
refresh, album linking and playlist delivery.

An upsert is order-independent: for every field the value of the latest row
(by fetch time) that supplies it wins, so applying payloads again or in other
batch splits gives the same table.  Results are written through
:class:`~cratedigger.sources.store.TableStore` as new table versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.operators.ordering import with_positions
from cratedigger.sources import current as cur
from cratedigger.sources.landed import AUDIO_FEATURES, Landed
from cratedigger.sources.store import TableStore, open_store


def latest_supplied(value: Column | str, order: Column) -> Column:
    """The value of the latest row that supplies a non-null value."""
    value = F.col(value) if isinstance(value, str) else value
    return F.max_by(value, F.when(value.isNotNull(), order))


def merge_artist_rows(rows: DataFrame) -> DataFrame:
    """Fold artist rows (artist_id, name, genres, popularity, total_followers,
    fetched_at) into one record per artist, supplied non-null fields winning."""
    order = F.col("fetched_at")
    return rows.groupBy("artist_id").agg(
        latest_supplied("name", order).alias("name"),
        latest_supplied("genres", order).alias("genres"),
        latest_supplied("popularity", order).alias("popularity"),
        latest_supplied("total_followers", order).alias("total_followers"),
        F.max("fetched_at").alias("fetched_at"))


def upsert_artists(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The artists table after applying every artist payload in fetch order, written as a
    new version of the warehouse's table artists."""
    landed, store = Landed(spark, root), open_store(spark, warehouse, "artists")
    rows = landed.artist_payloads.select(
        "artist_id", "name", "genres", "popularity",
        F.col("followers.total").alias("total_followers"), "fetched_at")
    if store.exists("artists"):
        rows = rows.unionByName(store.read("artists"))
    store.write("artists", merge_artist_rows(rows))
    return store.read("artists").select("artist_id", "name", "genres", "popularity", "total_followers",
                         F.to_date("fetched_at").alias("last_updated"))


UPSERT_ARTISTS_SQL = """
SELECT artist_id,
  arg_max(name, fetched_at) FILTER (WHERE name IS NOT NULL) AS name,
  arg_max(genres, fetched_at) FILTER (WHERE genres IS NOT NULL) AS genres,
  arg_max(popularity, fetched_at) FILTER (WHERE popularity IS NOT NULL) AS popularity,
  arg_max(followers.total, fetched_at) FILTER (WHERE followers.total IS NOT NULL) AS total_followers,
  CAST(max(fetched_at) AS DATE) AS last_updated
FROM artist_payloads GROUP BY artist_id
"""


def upsert_albums(spark: SparkSession, root: str) -> DataFrame:
    """The albums table after applying album payloads in fetch order; rows without an
    album id are not album records and are skipped."""
    rows = Landed(spark, root).album_payloads.filter(
        F.col("album_id").isNotNull() & (F.length("album_id") > 0))
    order = F.struct("fetched_at", "fetched_for_artist")
    fields = ["name", "album_type", "album_group", "release_date", "total_tracks"]
    merged = rows.withColumn("artists", cur.credit_ids()).groupBy("album_id").agg(
        *[latest_supplied(c, order).alias(c) for c in fields],
        latest_supplied("artists", order).alias("artists"),
        F.max("fetched_at").alias("fetched_at"))
    return merged.select("album_id", "name", "album_type", "album_group", "release_date",
                         "artists", "total_tracks",
                         F.lit(None).cast("array<string>").alias("tracks"),
                         F.lit(None).cast("boolean").alias("added_to_artists"),
                         F.to_date("fetched_at").alias("last_updated"))


UPSERT_ALBUMS_SQL = """
SELECT album_id,
  arg_max(name, (fetched_at, fetched_for_artist)) FILTER (WHERE name IS NOT NULL) AS name,
  arg_max(album_type, (fetched_at, fetched_for_artist)) FILTER (WHERE album_type IS NOT NULL) AS album_type,
  arg_max(album_group, (fetched_at, fetched_for_artist)) FILTER (WHERE album_group IS NOT NULL) AS album_group,
  arg_max(release_date, (fetched_at, fetched_for_artist)) FILTER (WHERE release_date IS NOT NULL) AS release_date,
  arg_max(list_transform(artists, lambda a: a.id), (fetched_at, fetched_for_artist)) FILTER (WHERE artists IS NOT NULL) AS artists,
  arg_max(total_tracks, (fetched_at, fetched_for_artist)) FILTER (WHERE total_tracks IS NOT NULL) AS total_tracks,
  CAST(NULL AS VARCHAR[]) AS tracks, CAST(NULL AS BOOLEAN) AS added_to_artists,
  CAST(max(fetched_at) AS DATE) AS last_updated
FROM album_payloads WHERE album_id IS NOT NULL AND album_id <> '' GROUP BY album_id
"""


def album_track_lists(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """album_id, tracks (ids by track_number then id), n_tracks for every album known
    in ``albums`` or named by a current track; albums without tracks keep null."""
    lists = tracks.groupBy("album_id").agg(
        F.array_sort(F.collect_set(F.struct("track_number", "track_id"))).alias("_t"))
    keys = albums.select("album_id").unionByName(tracks.select("album_id")).distinct()
    out = keys.join(lists, "album_id", "left")
    ids = F.transform("_t", lambda s: s["track_id"])
    return out.select("album_id", ids.alias("tracks"),
                      F.when(F.col("_t").isNotNull(), F.size("_t")).cast("int").alias("n_tracks"))


def upsert_tracks(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the track payloads into the warehouse's table tracks, write each album's track
    ids to album_tracks and return the latter."""
    landed, store = Landed(spark, root), open_store(spark, warehouse, "tracks")
    tracks = cur.current_tracks(landed)
    if store.exists("tracks"):
        tracks = cur.latest_row(tracks.unionByName(store.read("tracks")), ["track_id"], ["fetched_at"])
    store.write("tracks", tracks)
    store.write("album_tracks", album_track_lists(
        landed.album_payloads.select("album_id"),
        store.read("tracks").select("track_id", "album_id", "track_number")))
    return store.read("album_tracks")


UPSERT_TRACKS_SQL = """
WITH t AS (SELECT track_id, album_id, track_number FROM track_payloads
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1),
l AS (SELECT album_id, list(track_id ORDER BY track_number, track_id) AS tracks FROM t GROUP BY ALL),
k AS (SELECT album_id FROM album_payloads UNION SELECT album_id FROM t)
SELECT k.album_id, l.tracks, CAST(len(l.tracks) AS INTEGER) AS n_tracks FROM k LEFT JOIN l USING (album_id)
"""


def feature_merge(tracks: DataFrame, payloads: DataFrame) -> DataFrame:
    """track_id, audio_features flag and the twelve features for ``tracks``."""
    ok = cur.feature_ok()
    flags = payloads.groupBy("track_id").agg(F.bool_or(ok).alias("audio_features"))
    good = cur.latest_row(payloads.filter(ok).select("track_id", *AUDIO_FEATURES, "fetched_at"),
                          ["track_id"], ["fetched_at"]).drop("fetched_at")
    return (tracks.join(flags, "track_id", "left").join(good, "track_id", "left")
            .select("track_id", "audio_features", *AUDIO_FEATURES))


def merge_features(spark: SparkSession, root: str) -> DataFrame:
    """Tracks with the latest successful features merged in and flagged."""
    landed = Landed(spark, root)
    tracks = landed.track_payloads.select("track_id").distinct()
    return feature_merge(tracks, landed.feature_payloads)


_FEATURE_COLS = ", ".join(f"g.{c}" for c in AUDIO_FEATURES)
_ANY = " OR ".join(f"{c} IS NOT NULL" for c in AUDIO_FEATURES)

MERGE_FEATURES_SQL = f"""
WITH t AS (SELECT DISTINCT track_id FROM track_payloads),
fl AS (SELECT track_id, bool_or({_ANY}) AS audio_features FROM feature_payloads GROUP BY ALL),
g AS (SELECT * FROM feature_payloads WHERE {_ANY}
      QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1)
SELECT t.track_id, fl.audio_features, {_FEATURE_COLS}
FROM t LEFT JOIN fl USING (track_id) LEFT JOIN g USING (track_id)
"""


def merge_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Tracks with their latest analysis flag and section count."""
    landed = Landed(spark, root)
    tracks = landed.track_payloads.select("track_id").distinct()
    latest = cur.current_analysis(landed)
    ok = F.col("track").isNotNull()
    flags = latest.select("track_id", ok.alias("audio_analysis_flag"),
                          F.when(ok, F.size(F.coalesce("sections", F.array())))
                          .cast("int").alias("n_sections"))
    return tracks.join(flags, "track_id", "left")


MERGE_ANALYSIS_SQL = """
WITH t AS (SELECT DISTINCT track_id FROM track_payloads),
a AS (SELECT * FROM analysis_payloads
      QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1)
SELECT t.track_id, CASE WHEN a.track_id IS NOT NULL THEN a.track IS NOT NULL END AS audio_analysis_flag,
  CASE WHEN a.track IS NOT NULL THEN CAST(len(coalesce(a.sections, [])) AS INTEGER) END AS n_sections
FROM t LEFT JOIN a USING (track_id)
"""


def mark_collected(spark: SparkSession, root: str) -> DataFrame:
    """Artists whose discographies were fetched, stamped with the collection date."""
    landed = Landed(spark, root)
    stamped = landed.album_payloads.groupBy(F.col("fetched_for_artist").alias("artist_id")).agg(
        F.to_date(F.max("fetched_at")).alias("album_last_collected"))
    known = landed.artist_payloads.select("artist_id").distinct().withColumn("known", F.lit(True))
    return stamped.join(known, "artist_id", "left").select(
        "artist_id", "album_last_collected", F.coalesce("known", F.lit(False)).alias("known"))


MARK_COLLECTED_SQL = """
SELECT fetched_for_artist AS artist_id, CAST(max(fetched_at) AS DATE) AS album_last_collected,
  fetched_for_artist IN (SELECT artist_id FROM artist_payloads WHERE artist_id IS NOT NULL) AS known
FROM album_payloads GROUP BY fetched_for_artist
"""


def artist_album_sets(albums: DataFrame) -> DataFrame:
    """artist_id, albums: sorted distinct ids of the given albums crediting each artist."""
    credits = albums.select("album_id", F.explode("artists").alias("artist_id")).distinct()
    return credits.groupBy("artist_id").agg(F.array_sort(F.collect_list("album_id")).alias("albums"))


def link_albums(artists: DataFrame, albums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold unlinked albums into the artists' album sets and flag them linked.

    ``artists`` has artist_id and albums (nullable); ``albums`` has album_id,
    artists and added_to_artists.  Returns the new artists and albums tables;
    credited artists missing from ``artists`` get a row.
    """
    pending = albums.filter(~F.coalesce(F.col("added_to_artists"), F.lit(False)))
    sets = artist_album_sets(pending).withColumnRenamed("albums", "_new")
    merged = artists.join(sets, "artist_id", "full").withColumn(
        "albums", F.array_sort(F.array_distinct(F.concat(
            F.coalesce("albums", F.array().cast("array<string>")),
            F.coalesce("_new", F.array().cast("array<string>")))))).drop("_new")
    flagged = albums.withColumn("added_to_artists", F.lit(True))
    return merged, flagged


def link_artist_albums(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Fold the current albums that are not linked yet into the warehouse's table
    artist_albums, then flag them in album_links."""
    store = open_store(spark, warehouse, "links")
    albums = cur.current_albums(Landed(spark, root)).select("album_id", "artists")
    if store.exists("album_links"):
        albums = albums.join(store.read("album_links"), "album_id", "left")
        artists = store.read("artist_albums")
    else:
        albums = albums.withColumn("added_to_artists", F.lit(False))
        artists = spark.createDataFrame([], "artist_id string, albums array<string>")
    artists, linked = link_albums(artists, albums)
    store.write("artist_albums", artists.select("artist_id", "albums"))
    store.write("album_links", linked.select("album_id", "added_to_artists"))
    return store.read("artist_albums")


LINK_ARTIST_ALBUMS_SQL = """
WITH a AS (SELECT album_id, list_transform(artists, lambda x: x.id) AS artists FROM album_payloads
  QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY fetched_at DESC, fetched_for_artist) = 1)
SELECT artist_id, list_sort(list(DISTINCT album_id)) AS albums
FROM (SELECT album_id, unnest(artists) AS artist_id FROM a) GROUP BY artist_id
"""


def playlist_artists(landed: Landed, only: DataFrame | None = None) -> DataFrame:
    """(playlist_id, artist_id): credited artists of each playlist's current tracks."""
    credits = cur.current_tracks(landed).select("track_id", F.explode("artists").alias("artist_id"))
    return cur.playlist_tracks(landed, only).join(credits, "track_id").select(
        "playlist_id", "artist_id").distinct()


def refresh_blacklists(entries: DataFrame, landed: Landed) -> DataFrame:
    """name, artist_id, origin after adding each feeding playlist's artists."""
    stored = entries.select("name", "artist_id").distinct().withColumn("origin", F.lit("stored"))
    feeds = (entries.filter(F.col("input_playlist").isNotNull())
             .select("name", F.col("input_playlist").alias("playlist_id")).distinct())
    added = (feeds.join(playlist_artists(landed, only=feeds), "playlist_id").select("name", "artist_id")
             .distinct().join(stored, ["name", "artist_id"], "left_anti")
             .withColumn("origin", F.lit("playlist")))
    return stored.unionByName(added)


def blacklist_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every blacklist after adding its feeding playlist's artists; nothing is removed."""
    landed = Landed(spark, root)
    return refresh_blacklists(landed.blacklist_entries, landed)


BLACKLIST_REFRESH_SQL = """
WITH latest AS (SELECT * FROM playlist_headers
  QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY collected_at DESC, snapshot_id DESC) = 1),
pt AS (SELECT DISTINCT l.playlist_id, i.track_id FROM latest l JOIN playlist_items i USING (playlist_id, snapshot_id)
       WHERE i.track_id IS NOT NULL),
tc AS (SELECT track_id, list_transform(artists, lambda a: a.id) AS artists FROM track_payloads
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1),
pa AS (SELECT DISTINCT pt.playlist_id, unnest(tc.artists) AS artist_id FROM pt JOIN tc USING (track_id)),
s AS (SELECT DISTINCT name, artist_id FROM blacklist_entries),
f AS (SELECT DISTINCT name, input_playlist AS playlist_id FROM blacklist_entries WHERE input_playlist IS NOT NULL)
SELECT name, artist_id, 'stored' AS origin FROM s
UNION ALL
SELECT DISTINCT f.name, pa.artist_id, 'playlist' FROM f JOIN pa USING (playlist_id)
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.name = f.name AND s.artist_id = pa.artist_id)
"""


def delivery_contents(deliveries: DataFrame) -> DataFrame:
    """playlist_id, position, track_id from (playlist_id, radar_name, tracks array):
    repeats keep their first position, and when radars share a playlist the greatest
    radar_name is written last and wins."""
    winner = cur.latest_row(deliveries.select("playlist_id", "radar_name", "tracks"),
                            ["playlist_id"], ["radar_name"])
    return winner.select("playlist_id", F.posexplode(F.array_distinct("tracks"))
                         .alias("position", "track_id")).select(
        "playlist_id", F.col("position").cast("int"), "track_id")


def deliver_playlists(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Deliver the tracks of each radar's latest run to its delivery playlist and return the
    contents of these playlists."""
    landed, store = Landed(spark, root), open_store(spark, warehouse, "deliveries")
    runs = cur.latest_runs(landed).select("radar_name", F.col("radar_tracks").alias("tracks"))
    targets = landed.radar_configs.select("radar_name",
                                          F.col("delivery_playlist").alias("playlist_id"))
    deliveries = targets.join(runs, "radar_name")
    playlists = deliveries.select("playlist_id").distinct()
    write_deliveries(store, playlists, delivery_contents(deliveries), landed.playlist_headers)
    return store.read("playlist_contents").drop("bucket").join(playlists, "playlist_id", "left_semi")


DELIVER_PLAYLISTS_SQL = """
WITH l AS (SELECT * FROM run_history
  QUALIFY row_number() OVER (PARTITION BY radar_name ORDER BY run_date DESC, run_id DESC) = 1),
d AS (SELECT c.delivery_playlist AS playlist_id, c.radar_name, l.radar_tracks FROM radar_configs c JOIN l USING (radar_name)
      QUALIFY row_number() OVER (PARTITION BY c.delivery_playlist ORDER BY c.radar_name DESC) = 1),
e AS (SELECT playlist_id, unnest(radar_tracks) AS track_id, generate_subscripts(radar_tracks, 1) AS i FROM d),
f AS (SELECT playlist_id, track_id, min(i) AS i FROM e GROUP BY ALL)
SELECT playlist_id, CAST(row_number() OVER (PARTITION BY playlist_id ORDER BY i) - 1 AS INTEGER) AS position, track_id FROM f
"""


# Playlist contents are kept in this many buckets of playlists.
PLAYLIST_BUCKETS = 64


def write_deliveries(store: TableStore, playlists: DataFrame, contents: DataFrame,
                     known: DataFrame) -> None:
    """Let ``playlists`` (playlist_id) hold exactly ``contents`` (playlist_id, position, track_id).

    Only the buckets of the table playlist_contents that hold these playlists are written.  A
    playlist without contents is emptied and playlists not named stay as they are.  Those
    missing from ``known`` are created: they are added to the table created_playlists.
    """
    bucket = F.pmod(F.xxhash64("playlist_id"), F.lit(PLAYLIST_BUCKETS)).cast("int").alias("bucket")
    touched = playlists.select(bucket).distinct()
    contents = contents.select("playlist_id", F.col("position").cast("int"), "track_id", bucket)
    if store.exists("playlist_contents"):
        beside = store.read("playlist_contents").join(touched, "bucket", "left_semi")
        contents = contents.unionByName(beside.join(playlists, "playlist_id", "left_anti"))
    store.replace("playlist_contents", contents, "bucket", touched)
    created = playlists.select("playlist_id").join(known, "playlist_id", "left_anti")
    if store.exists("created_playlists"):
        created = created.unionByName(store.read("created_playlists"))
    store.write("created_playlists", created.distinct())


def deliver_by_name(landed: Landed, store: TableStore, lists: DataFrame) -> DataFrame:
    """Let playlists hold the tracks that ``lists`` (user_id, name, position, track_id) has for them.

    A name means the playlist that its user owns under it by the latest snapshot; of several
    the one with the smallest id.  Names that the user has no playlist for are skipped: nothing is
    written or created for them.  Of repeated tracks the first stays.  Returns (user_id, name, playlist_id) of
    the playlists written.
    """
    owned = cur.latest_snapshots(landed).groupBy(F.col("owner_id").alias("user_id"), "name").agg(
        F.min("playlist_id").alias("playlist_id"))
    found = lists.join(owned, ["user_id", "name"])
    first = found.groupBy("playlist_id", "track_id").agg(F.min("position").alias("place"))
    contents = with_positions(first, ["playlist_id"], [F.col("place").asc(), F.col("track_id").asc()])
    targets = found.select("user_id", "name", "playlist_id").distinct()
    write_deliveries(store, targets.select("playlist_id"), contents, landed.playlist_headers)
    return targets
