"""Radar filters and joins: seeds, artist filters, release windows, track filters.

Everything is keyed by radar (or run) and joined on ids, so all radars are
handled by one plan.  Set-containment tests (genres, credits) are written as
equi-joins on the exploded element plus a count, never as pairwise checks.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.dates import day_string, released_within
from cratedigger.functions.rules import feature_map, passes_parsed, passes_rules, with_parsed_rules
from cratedigger.operators.playlists import radar_playlists
from cratedigger.session import cut_lineage
from cratedigger.sources import current as cur
from cratedigger.sources.landed import AUDIO_FEATURES, Landed

log = logging.getLogger(__name__)

# Upper bound on rows of a side that is broadcast after an explicit size check.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged
    (the planner then shuffles it)."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def albums_in_window(spark: SparkSession, root: str, start: str = "2024-01-01",
                     end: str = "2024-06-30") -> DataFrame:
    """Current albums with start < release_date <= end, compared as strings."""
    albums = cur.current_albums(Landed(spark, root))
    return albums.filter(released_within("release_date", start, end)).select(
        "album_id", "release_date")


CURRENT_ALBUMS_SQL = """acur AS (SELECT album_id, fetched_for_artist, name, album_type, album_group,
    release_date, list_transform(artists, lambda a: a.id) AS artists, total_tracks, fetched_at
  FROM album_payloads
  QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY fetched_at DESC, fetched_for_artist) = 1)"""

ALBUMS_IN_WINDOW_SQL = f"""
WITH {CURRENT_ALBUMS_SQL}
SELECT album_id, release_date FROM acur
WHERE release_date > '2024-01-01' AND release_date <= '2024-06-30'
"""


def genre_matches(configs: DataFrame, artists: DataFrame) -> DataFrame:
    """(radar_name, artist_id) of artists whose genres hold every genre of the radar's
    non-empty filter; exact string equality."""
    wanted = (configs.select("radar_name", F.explode(F.array_distinct("genre_filter"))
                             .alias("genre")).distinct())
    need = wanted.groupBy("radar_name").agg(F.count(F.lit(1)).alias("_need"))
    held = artists.select("artist_id", F.explode(F.array_distinct("genres")).alias("genre"))
    hits = wanted.join(held, "genre").groupBy("radar_name", "artist_id").agg(
        F.count(F.lit(1)).alias("_hits"))
    return hits.join(need, "radar_name").filter(F.col("_hits") == F.col("_need")).select(
        "radar_name", "artist_id")


def artists_by_genres(spark: SparkSession, root: str) -> DataFrame:
    """Current artists whose genres include all of a radar's filter genres."""
    landed = Landed(spark, root)
    return genre_matches(landed.radar_configs, cur.current_artists(landed))


CURRENT_ARTISTS_SQL = """arcur AS (SELECT * FROM artist_payloads
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at DESC) = 1)"""

ARTISTS_BY_GENRES_SQL = f"""
WITH {CURRENT_ARTISTS_SQL}
SELECT r.radar_name, a.artist_id
FROM radar_configs r JOIN arcur a
  ON len(r.genre_filter) > 0 AND a.genres IS NOT NULL
 AND list_bool_and(list_transform(r.genre_filter, lambda g: list_contains(a.genres, g)))
"""


def with_feature_map(tracks: DataFrame, features: DataFrame) -> DataFrame:
    """Add ``_features`` (name -> value) from the current features; missing tracks get nulls."""
    return tracks.join(features, "track_id", "left").withColumn("_features", feature_map())


def audio_filter(spark: SparkSession, root: str) -> DataFrame:
    """(radar, track) for every track in the catalog that passes all the radar's rules.

    The radar side is small and size-checked, and its rules are parsed once; each track is tested against
    each radar by plain comparisons in generated code, and only passing pairs are emitted.
    """
    landed = Landed(spark, root)
    tracks = landed.track_payloads.select("track_id").distinct()
    feats = cur.current_features(landed)
    values = tracks.join(feats, "track_id", "left").select("track_id", *[F.col(f).cast("double").alias(f) for f in AUDIO_FEATURES])
    # Parsed before the join, so that it isn't done again for each pair.
    radars = cut_lineage(with_parsed_rules(landed.radar_configs.select("radar_name", "audio_rules")))
    return values.join(bounded_broadcast(radars), passes_parsed()).select("radar_name", "track_id")


# The audio rules that each of the tracks t (track_id) fails, per radar.
AUDIO_FAILS_SQL = """f AS (SELECT * FROM feature_payloads WHERE danceability IS NOT NULL OR energy IS NOT NULL OR
      key IS NOT NULL OR loudness IS NOT NULL OR mode IS NOT NULL OR speechiness IS NOT NULL OR
      acousticness IS NOT NULL OR instrumentalness IS NOT NULL OR liveness IS NOT NULL OR
      valence IS NOT NULL OR tempo IS NOT NULL OR time_signature IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1),
tf AS (SELECT t.track_id, MAP {'danceability': f.danceability, 'energy': f.energy,
       'key': CAST(f.key AS DOUBLE), 'loudness': f.loudness, 'mode': CAST(f.mode AS DOUBLE),
       'speechiness': f.speechiness, 'acousticness': f.acousticness,
       'instrumentalness': f.instrumentalness, 'liveness': f.liveness, 'valence': f.valence,
       'tempo': f.tempo, 'time_signature': CAST(f.time_signature AS DOUBLE)} AS fm
       FROM t LEFT JOIN f USING (track_id)),
rules AS (SELECT radar_name, unnest(map_entries(audio_rules)) AS e FROM radar_configs),
r2 AS (SELECT radar_name, e.key AS feat, trim(split_part(e.value, '&&', 1)) AS op,
       CAST(trim(split_part(e.value, '&&', 2)) AS DOUBLE) AS v FROM rules),
fails AS (SELECT DISTINCT r2.radar_name, tf.track_id FROM r2, tf
  WHERE NOT coalesce(CASE r2.op WHEN 'gt' THEN tf.fm[r2.feat] > r2.v
    WHEN 'gte' THEN tf.fm[r2.feat] >= r2.v WHEN 'lt' THEN tf.fm[r2.feat] < r2.v
    WHEN 'lte' THEN tf.fm[r2.feat] <= r2.v WHEN 'eq' THEN tf.fm[r2.feat] = r2.v
    WHEN 'ne' THEN coalesce(tf.fm[r2.feat] <> r2.v, true) ELSE false END, false))"""

AUDIO_FILTER_SQL = f"""
WITH t AS (SELECT DISTINCT track_id FROM track_payloads), {AUDIO_FAILS_SQL}
SELECT r.radar_name, tf.track_id FROM radar_configs r, tf
WHERE NOT EXISTS (SELECT 1 FROM fails x WHERE x.radar_name = r.radar_name AND x.track_id = tf.track_id)
"""


def new_artists(spark: SparkSession, root: str) -> DataFrame:
    """Input artists of each radar's latest run that no artist payload names."""
    landed = Landed(spark, root)
    inputs = cur.latest_runs(landed).select(
        "radar_name", F.explode(F.array_distinct("input_artists")).alias("artist_id"))
    known = landed.artist_payloads.select("artist_id")
    return inputs.join(known, "artist_id", "left_anti").select("radar_name", "artist_id")


LATEST_RUN_SQL = """lrun AS (SELECT * FROM run_history
  QUALIFY row_number() OVER (PARTITION BY radar_name ORDER BY run_date DESC, run_id DESC) = 1)"""

NEW_ARTISTS_SQL = f"""
WITH {LATEST_RUN_SQL}
SELECT DISTINCT radar_name, artist_id FROM (SELECT radar_name, unnest(input_artists) AS artist_id FROM lrun)
WHERE artist_id NOT IN (SELECT artist_id FROM artist_payloads WHERE artist_id IS NOT NULL)
"""


def seeds(landed: Landed, configs: DataFrame, last_runs: DataFrame) -> DataFrame:
    """(radar_name, kind, id, from_last_run) of each radar's input tracks and artists.

    Tracks come from the latest snapshots of the great, good and (when active)
    extra playlists plus the last run's input tracks; artists are the credited
    artists of the playlist tracks plus the last run's radar artists.
    """
    playlists = radar_playlists(configs, extras="active").select("radar_name", "playlist_id")
    ptracks = playlists.join(cur.playlist_tracks(landed, only=playlists), "playlist_id").select(
        "radar_name", "track_id").distinct()
    credits = cur.current_tracks(landed).select("track_id", F.explode("artists").alias("id"))
    fresh_artists = ptracks.join(credits, "track_id").select("radar_name", "id").distinct()
    fresh = (ptracks.select("radar_name", F.lit("track").alias("kind"),
                            F.col("track_id").alias("id"))
             .unionByName(fresh_artists.select("radar_name", F.lit("artist").alias("kind"), "id"))
             .withColumn("_fresh", F.lit(True)))
    carried = (last_runs.select("radar_name", F.explode(F.array_distinct("input_tracks")).alias("id"))
               .withColumn("kind", F.lit("track"))
               .unionByName(last_runs.select("radar_name",
                                             F.explode(F.array_distinct("radar_artists")).alias("id"))
                            .withColumn("kind", F.lit("artist")))
               .withColumn("_fresh", F.lit(False)))
    both = fresh.unionByName(carried.select("radar_name", "kind", "id", "_fresh"))
    return both.groupBy("radar_name", "kind", "id").agg(
        (~F.bool_or("_fresh")).alias("from_last_run"))


def seed_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Each radar's input tracks and artists from its seed playlists and its last run."""
    landed = Landed(spark, root)
    return seeds(landed, landed.radar_configs, cur.latest_runs(landed))


CURRENT_TRACKS_SQL = """tcur AS (SELECT track_id, album_id, name,
    list_transform(artists, lambda a: a.id) AS artists, duration_ms, fetched_at
  FROM track_payloads
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1)"""

SEED_INPUTS_SQL = f"""
WITH {LATEST_RUN_SQL}, {CURRENT_TRACKS_SQL},
latest AS (SELECT playlist_id, snapshot_id FROM playlist_headers
  QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY collected_at DESC, snapshot_id DESC) = 1),
pls AS (SELECT radar_name, great_targets AS playlist_id FROM radar_configs
  UNION SELECT radar_name, good_targets FROM radar_configs
  UNION SELECT radar_name, unnest(map_values(extra_playlists)) FROM radar_configs WHERE extra_active),
fresh AS (SELECT DISTINCT radar_name, track_id FROM pls JOIN latest USING (playlist_id)
  JOIN playlist_items USING (playlist_id, snapshot_id) WHERE track_id IS NOT NULL),
ids AS (SELECT radar_name, 'track' AS kind, track_id AS id, true AS fresh FROM fresh
  UNION ALL SELECT radar_name, 'artist', unnest(t.artists), true FROM fresh JOIN tcur t USING (track_id)
  UNION ALL SELECT radar_name, 'track', unnest(input_tracks), false FROM lrun
  UNION ALL SELECT radar_name, 'artist', unnest(radar_artists), false FROM lrun)
SELECT radar_name, kind, id, NOT bool_or(fresh) AS from_last_run FROM ids GROUP BY radar_name, kind, id
"""


def removed_artists(configs: DataFrame, artists: DataFrame, blacklist: DataFrame) -> DataFrame:
    """(radar_name, artist_id): catalog artists matching the genre filter, plus the
    entries of the blacklist the radar names."""
    by_genre = genre_matches(configs, artists)
    listed = (configs.filter(F.col("blacklist").isNotNull())
              .select("radar_name", F.col("blacklist").alias("name"))
              .join(blacklist.select("name", "artist_id"), "name")
              .select("radar_name", "artist_id"))
    return by_genre.unionByName(listed).distinct()


def artist_filters(spark: SparkSession, root: str) -> DataFrame:
    """Each radar's input artists split into kept and removed, plus removed artists
    outside the input ('removed_other')."""
    landed = Landed(spark, root)
    runs = cur.latest_runs(landed)
    configs = landed.radar_configs.join(runs.select("radar_name"), "radar_name", "left_semi")
    removed = removed_artists(configs, cur.current_artists(landed), landed.blacklist_entries)
    inputs = runs.select("radar_name", F.explode(F.array_distinct("input_artists"))
                         .alias("artist_id")).withColumn("_in", F.lit(True))
    marked = inputs.join(removed.withColumn("_out", F.lit(True)), ["radar_name", "artist_id"],
                         "full")
    out = marked.select("radar_name", "artist_id",
                        F.when(F.col("_in") & F.col("_out").isNull(), "kept")
                        .when(F.col("_in"), "removed").otherwise("removed_other").alias("status"))
    if log.isEnabledFor(logging.INFO):
        # Totals over all radars: one row, however many radars there are.
        t = out.agg(F.count(F.when(F.col("status") == "kept", 1)).alias("kept"),
                    F.count(F.when(F.col("status") == "removed", 1)).alias("removed")).first()
        log.info("artist filters: input %d, kept %d, removed %d", t["kept"] + t["removed"],
                 t["kept"], t["removed"])
    return out


ARTIST_FILTERS_SQL = f"""
WITH {LATEST_RUN_SQL}, {CURRENT_ARTISTS_SQL},
cfg AS (SELECT * FROM radar_configs WHERE radar_name IN (SELECT radar_name FROM lrun)),
removed AS (
  SELECT r.radar_name, a.artist_id FROM cfg r JOIN arcur a
    ON len(r.genre_filter) > 0 AND a.genres IS NOT NULL
   AND list_bool_and(list_transform(r.genre_filter, lambda g: list_contains(a.genres, g)))
  UNION
  SELECT r.radar_name, b.artist_id FROM cfg r JOIN blacklist_entries b ON b.name = r.blacklist),
inp AS (SELECT DISTINCT radar_name, unnest(input_artists) AS artist_id FROM lrun)
SELECT coalesce(i.radar_name, x.radar_name) AS radar_name, coalesce(i.artist_id, x.artist_id) AS artist_id,
  CASE WHEN i.artist_id IS NOT NULL AND x.artist_id IS NULL THEN 'kept'
       WHEN i.artist_id IS NOT NULL THEN 'removed' ELSE 'removed_other' END AS status
FROM inp i FULL JOIN removed x ON i.radar_name = x.radar_name AND i.artist_id = x.artist_id
"""


def albums_of_artists(artists: DataFrame, albums: DataFrame, start: Column,
                      end: Column, keys: list[str]) -> DataFrame:
    """Distinct (keys..., album_id, release_date) of current albums crediting one of the
    ``artists`` (keys..., artist_id, plus the window columns) released in the window."""
    credits = albums.select("album_id", "release_date",
                            F.explode(F.array_distinct("artists")).alias("artist_id"))
    hits = artists.join(credits, "artist_id").filter(released_within("release_date", start, end))
    return hits.select(*keys, "album_id", "release_date").distinct()


def artist_albums_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Per run: distinct current albums of its radar artists released in its window."""
    landed = Landed(spark, root)
    runs = landed.run_history.select(
        "run_id", day_string(F.col("start_date")).alias("_start"),
        day_string(F.col("run_date")).alias("_end"),
        F.explode(F.array_distinct("radar_artists")).alias("artist_id"))
    return albums_of_artists(runs, cur.current_albums(landed), F.col("_start"), F.col("_end"),
                             ["run_id"])


ARTIST_ALBUMS_IN_WINDOW_SQL = f"""
WITH {CURRENT_ALBUMS_SQL},
ra AS (SELECT run_id, strftime(start_date, '%Y-%m-%d') AS s, strftime(run_date, '%Y-%m-%d') AS e,
       unnest(radar_artists) AS artist_id FROM run_history),
ca AS (SELECT album_id, release_date, unnest(artists) AS artist_id FROM acur)
SELECT DISTINCT ra.run_id, ca.album_id, ca.release_date
FROM ra JOIN ca USING (artist_id) WHERE ca.release_date > ra.s AND ca.release_date <= ra.e
"""


def eligible_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Per run: the distinct current tracks on the run's albums."""
    landed = Landed(spark, root)
    albums = landed.run_history.select(
        "run_id", F.explode(F.array_distinct("radar_albums")).alias("album_id"))
    tracks = cur.current_tracks(landed).select("track_id", "album_id")
    return albums.join(tracks, "album_id").select("run_id", "track_id", "album_id")


ELIGIBLE_TRACKS_SQL = f"""
WITH {CURRENT_TRACKS_SQL},
ra AS (SELECT DISTINCT run_id, unnest(radar_albums) AS album_id FROM run_history)
SELECT ra.run_id, t.track_id, t.album_id FROM ra JOIN tcur t USING (album_id)
"""


def credit_failures(candidates: DataFrame, tracks: DataFrame, allowed: DataFrame | None,
                    banned: DataFrame | None, keys: list[str]) -> DataFrame:
    """Distinct (keys..., track_id) of candidates failing a credit filter.

    With ``allowed`` (keys..., artist_id) a candidate fails when it credits an
    artist outside that set ('hard'); with ``banned`` it fails when it credits one
    inside it ('soft').  Tracks without credits never fail.
    """
    credited = candidates.select(*keys, "track_id").join(
        tracks.select("track_id", F.explode(F.array_distinct("artists")).alias("artist_id")),
        "track_id")
    if allowed is not None:
        bad = credited.join(allowed.select(*keys, "artist_id"), [*keys, "artist_id"], "left_anti")
    else:
        bad = credited.join(banned.select(*keys, "artist_id"), [*keys, "artist_id"], "left_semi")
    return bad.select(*keys, "track_id").distinct()


def _run_candidates(landed: Landed) -> DataFrame:
    return landed.run_history.select(
        "run_id", F.explode(F.array_distinct("eligible_tracks")).alias("track_id"))


def _run_artists(landed: Landed, column: str) -> DataFrame:
    return landed.run_history.select("run_id", F.explode(F.array_distinct(column))
                                     .alias("artist_id"))


def hard_artist_filter(spark: SparkSession, root: str) -> DataFrame:
    """Eligible tracks of each run whose every credited artist is a radar artist."""
    landed = Landed(spark, root)
    tracks = cur.current_tracks(landed)
    cands = _run_candidates(landed).join(tracks.select("track_id"), "track_id", "left_semi")
    bad = credit_failures(cands, tracks, _run_artists(landed, "radar_artists"), None, ["run_id"])
    return cands.join(bad, ["run_id", "track_id"], "left_anti").select("run_id", "track_id")


HARD_ARTIST_FILTER_SQL = f"""
WITH {CURRENT_TRACKS_SQL},
c AS (SELECT DISTINCT r.run_id, r.track_id, r.radar_artists FROM
      (SELECT run_id, radar_artists, unnest(eligible_tracks) AS track_id FROM run_history) r
      WHERE r.track_id IN (SELECT track_id FROM tcur))
SELECT c.run_id, c.track_id FROM c JOIN tcur t USING (track_id)
WHERE list_bool_and(list_transform(t.artists, lambda a: list_contains(c.radar_artists, a))) OR len(t.artists) = 0
"""


def soft_artist_filter(spark: SparkSession, root: str) -> DataFrame:
    """Eligible tracks of each run crediting none of the run's removed artists."""
    landed = Landed(spark, root)
    tracks = cur.current_tracks(landed)
    cands = _run_candidates(landed).join(tracks.select("track_id"), "track_id", "left_semi")
    bad = credit_failures(cands, tracks, None, _run_artists(landed, "removed_artists"), ["run_id"])
    return cands.join(bad, ["run_id", "track_id"], "left_anti").select("run_id", "track_id")


SOFT_ARTIST_FILTER_SQL = f"""
WITH {CURRENT_TRACKS_SQL},
c AS (SELECT DISTINCT r.run_id, r.track_id, r.removed_artists FROM
      (SELECT run_id, removed_artists, unnest(eligible_tracks) AS track_id FROM run_history) r
      WHERE r.track_id IN (SELECT track_id FROM tcur))
SELECT c.run_id, c.track_id FROM c JOIN tcur t USING (track_id)
WHERE NOT list_bool_or(list_transform(t.artists, lambda a: list_contains(c.removed_artists, a))) OR len(t.artists) = 0
"""


def screen_tracks(candidates: DataFrame, configs: DataFrame, tracks: DataFrame,
                 features: DataFrame, allowed: DataFrame, banned: DataFrame,
                 keys: list[str]) -> DataFrame:
    """Add ``kept`` to candidates (keys..., radar_name, track_id): the track passes the
    radar's audio rules and its artist filter ('hard' against ``allowed``, 'soft'
    against ``banned``; any other value applies none)."""
    rules = configs.select("radar_name", "audio_rules", "artist_filter")
    scored = with_feature_map(candidates.join(rules, "radar_name", "left"),
                              features.select("track_id", *[c for c in features.columns
                                                            if c not in ("track_id", "fetched_at")]))
    scored = scored.withColumn("_audio_ok", passes_rules("audio_rules", F.col("_features")))
    hard = credit_failures(scored.filter(F.col("artist_filter") == "hard"), tracks, allowed,
                           None, keys)
    soft = credit_failures(scored.filter(F.col("artist_filter") == "soft"), tracks, None,
                           banned, keys)
    failed = hard.unionByName(soft).distinct().withColumn("_credit_bad", F.lit(True))
    screened = scored.join(failed, [*keys, "track_id"], "left")
    return screened.select(*candidates.columns,
                         (F.col("_audio_ok") & F.col("_credit_bad").isNull()).alias("kept"))


def track_filters(spark: SparkSession, root: str) -> DataFrame:
    """Each run's distinct eligible tracks marked kept or removed by the radar's audio
    rules and artist filter."""
    landed = Landed(spark, root)
    runs = landed.run_history
    cands = runs.select("run_id", "radar_name",
                        F.explode(F.array_distinct("eligible_tracks")).alias("track_id"))
    screened = screen_tracks(cands, landed.radar_configs, cur.current_tracks(landed),
                          cur.current_features(landed), _run_artists(landed, "radar_artists"),
                          _run_artists(landed, "removed_artists"), ["run_id"])
    out = screened.select("run_id", "track_id", "kept")
    if log.isEnabledFor(logging.INFO):
        totals = out.agg(F.count(F.lit(1)).alias("n"),
                         F.sum(F.col("kept").cast("int")).alias("k")).first()
        log.info("eligible %d, kept %d", totals["n"], totals["k"] or 0)
    return out


TRACK_FILTERS_SQL = f"""
WITH t AS (SELECT DISTINCT unnest(eligible_tracks) AS track_id FROM run_history), {AUDIO_FAILS_SQL}, {CURRENT_TRACKS_SQL},
c AS (SELECT DISTINCT run_id, radar_name, radar_artists, removed_artists, unnest(eligible_tracks) AS track_id FROM run_history)
SELECT c.run_id, c.track_id,
  NOT EXISTS (SELECT 1 FROM fails x WHERE x.radar_name = c.radar_name AND x.track_id IS NOT DISTINCT FROM c.track_id)
  AND CASE r.artist_filter
    WHEN 'hard' THEN coalesce(list_bool_and(list_transform(tcur.artists, lambda a: list_contains(c.radar_artists, a))), true)
    WHEN 'soft' THEN NOT coalesce(list_bool_or(list_transform(tcur.artists, lambda a: list_contains(c.removed_artists, a))), false)
    ELSE true END AS kept
FROM c LEFT JOIN radar_configs r USING (radar_name) LEFT JOIN tcur USING (track_id)
"""
