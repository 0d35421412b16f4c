"""Looking back at runs: other filter settings, releases that no run delivered, and models that no longer fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.functions.dates import day_string
from cratedigger.functions.rules import passes_rules
from cratedigger.functions.uid import track_uid
from cratedigger.operators import radar as rd
from cratedigger.operators.features import IDENTIFIER_FEATURES, target_tracks, with_track_features
from cratedigger.plans.clustering import score_stored
from cratedigger.plans.discovery import DISCOVERY_BASE_SQL, WindowCandidates, week_ends, weekly_windows
from cratedigger.session import cut_lineage
from cratedigger.sources import current as cur
from cratedigger.sources.landed import Landed


def filter_trials(spark: SparkSession, root: str, first: str = "2023-07-02", last: str = "2024-06-30") -> DataFrame:
    """Try every artist filter, with and without the audio rules, on each week from ``first`` to ``last``.

    Counts the tracks, and the liked ones among them, that each radar would have delivered with each setting, so
    that a filter is chosen by what it lets through.  Every track is screened once; all settings and weeks
    are counted from the outcome.  Nothing is written.
    """
    landed = Landed(spark, root)
    found = WindowCandidates(landed, weekly_windows(spark, first, last))
    playlists = landed.radar_configs.select("radar_name", F.explode(F.array(
        "great_targets", "good_targets", "rolling_good")).alias("playlist_id"))
    liked = playlists.join(cur.playlist_tracks(landed), "playlist_id").select(
        "radar_name", "track_id", F.lit(True).alias("liked")).distinct()
    key = ["radar_name", "track_id"]
    hard = rd.credit_failures(found.eligible, found.tracks, found.artists, None, ["radar_name"])
    soft = rd.credit_failures(found.eligible, found.tracks, None, found.removed, ["radar_name"])
    scored = rd.with_feature_map(found.eligible.join(found.configs.select("radar_name", "audio_rules"), "radar_name"),
                                 cur.current_features(landed).drop("fetched_at"))
    screened = (scored.select(*key, "album_id", passes_rules("audio_rules", F.col("_features")).alias("in_rules"))
                .join(hard.withColumn("not_hard", F.lit(True)), key, "left")
                .join(soft.withColumn("not_soft", F.lit(True)), key, "left").join(liked, key, "left")
                .join(found.released, "album_id"))
    passes = {"hard": F.col("not_hard").isNull(), "soft": F.col("not_soft").isNull(), "none": F.lit(True)}
    trials = [(name, rules, passed & F.col("in_rules") if rules else passed)
              for name, passed in passes.items() for rules in (True, False)]
    counts = screened.groupBy("radar_name", "window_end").agg(*[
        F.struct(F.count_if(passed).alias("tracks"), F.count_if(passed & F.col("liked")).alias("liked")).alias(f"{name}_{rules}")
        for name, rules, passed in trials])
    every = found.configs.select("radar_name", F.explode(week_ends(first, last)).alias("week_end")).withColumn(
        "window_end", day_string(F.col("week_end")))
    rows = F.array(*[F.struct(
        F.lit(name).alias("artist_filter"), F.lit(rules).alias("audio_rules"),
        *[F.coalesce(F.col(f"{name}_{rules}.{c}"), F.lit(0)).cast("bigint").alias(c) for c in ("tracks", "liked")])
        for name, rules, _ in trials])
    return every.join(counts, ["radar_name", "window_end"], "left").select(
        "radar_name", "week_end", F.inline(rows))


FILTER_TRIALS_SQL = f"""
WITH {DISCOVERY_BASE_SQL},
weeks AS (SELECT strftime(e - INTERVAL 7 DAY, '%Y-%m-%d') AS s, strftime(e, '%Y-%m-%d') AS t, CAST(e AS DATE) AS week_end
  FROM (SELECT unnest(generate_series(DATE '2023-07-09', DATE '2024-06-30', INTERVAL 7 DAY)) AS e)),
removed AS (SELECT * FROM genre_hits UNION
  SELECT r.radar_name, b.artist_id FROM radar_configs r JOIN blacklist_entries b ON b.name = r.blacklist),
rart AS (SELECT DISTINCT radar_name, unnest(radar_artists) AS artist_id FROM lrun EXCEPT SELECT * FROM removed),
elig AS (SELECT DISTINCT w.week_end, r.radar_name, t.track_id FROM rart r
  JOIN (SELECT album_id, release_date, unnest(artists) AS artist_id FROM acur) a USING (artist_id)
  JOIN weeks w ON a.release_date > w.s AND a.release_date <= w.t JOIN tcur t ON t.album_id = a.album_id),
rule_bad AS (SELECT DISTINCT e.radar_name, e.track_id FROM elig e JOIN rules r USING (radar_name) LEFT JOIN tf USING (track_id)
  WHERE NOT coalesce(CASE r.op WHEN 'gt' THEN tf.fm[r.feat] > r.v
    WHEN 'gte' THEN tf.fm[r.feat] >= r.v WHEN 'lt' THEN tf.fm[r.feat] < r.v
    WHEN 'lte' THEN tf.fm[r.feat] <= r.v WHEN 'eq' THEN tf.fm[r.feat] = r.v
    WHEN 'ne' THEN coalesce(tf.fm[r.feat] <> r.v, true) ELSE false END, false)),
credits AS (SELECT DISTINCT e.radar_name, e.track_id, unnest(t.artists) AS artist_id FROM elig e JOIN tcur t USING (track_id)),
bad AS (SELECT DISTINCT 'hard' AS artist_filter, radar_name, track_id FROM credits c
    WHERE NOT EXISTS (SELECT 1 FROM rart x WHERE x.radar_name = c.radar_name AND x.artist_id = c.artist_id)
  UNION SELECT 'soft', radar_name, track_id FROM credits JOIN removed USING (radar_name, artist_id)),
liked AS (SELECT DISTINCT radar_name, track_id FROM (SELECT radar_name, unnest([great_targets, good_targets, rolling_good]) AS playlist_id
  FROM radar_configs) JOIN ptracks USING (playlist_id)),
trials AS (SELECT l.radar_name, week_end, artist_filter, audio_rules FROM (SELECT radar_name FROM lrun SEMI JOIN radar_configs USING (radar_name)) l, weeks,
  (SELECT unnest(['hard', 'soft', 'none']) AS artist_filter), (SELECT unnest([true, false]) AS audio_rules)),
kept AS (SELECT t.*, e.track_id FROM (SELECT radar_name, week_end, artist_filter, audio_rules FROM trials) t
  JOIN elig e USING (radar_name, week_end)
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.artist_filter = t.artist_filter AND b.radar_name = t.radar_name AND b.track_id = e.track_id)
  AND NOT (t.audio_rules AND EXISTS (SELECT 1 FROM rule_bad b WHERE b.radar_name = t.radar_name AND b.track_id = e.track_id)))
SELECT t.radar_name, t.week_end, t.artist_filter, t.audio_rules, count(k.track_id) AS tracks, count(l.track_id) AS liked
FROM trials t LEFT JOIN kept k USING (radar_name, week_end, artist_filter, audio_rules)
LEFT JOIN liked l ON l.radar_name = t.radar_name AND l.track_id = k.track_id GROUP BY ALL
"""


def missed_releases(spark: SparkSession, root: str) -> DataFrame:
    """Releases that fell into the window of one of a radar's runs and pass its filters, but that no run delivered.

    Each run is repeated on today's catalog with the artists it had.  ``landed_late`` tells releases whose
    payloads came after the run from those that the run passed over.
    """
    landed = Landed(spark, root)
    runs, tracks, albums = landed.run_history, cur.current_tracks(landed), cur.current_albums(landed)
    known = runs.join(landed.radar_configs, "radar_name", "left_semi")

    def artists(column: str) -> DataFrame:
        return known.select("run_id", "start_date", "run_date", F.explode(F.array_distinct(column)).alias("artist_id"))

    windows = artists("radar_artists").select("run_id", "artist_id", day_string(F.col("start_date")).alias("_start"),
                                              day_string(F.col("run_date")).alias("_end"))
    released = rd.albums_of_artists(windows, albums, F.col("_start"), F.col("_end"), ["run_id"])
    due = released.join(tracks.select("album_id", "track_id", track_uid().alias("track_uid")), "album_id").join(
        known.select("run_id", "radar_name", "run_date"), "run_id")
    delivered = (runs.select("radar_name", F.explode("radar_tracks").alias("track_id"))
                 .join(tracks.select("track_id", track_uid().alias("track_uid")), "track_id").select("radar_name", "track_uid")
                 .unionByName(runs.select("radar_name", F.explode("radar_tracks_uid").alias("track_uid"))).distinct())
    open_tracks = due.join(delivered, ["radar_name", "track_uid"], "left_anti")
    kept = rd.screen_tracks(cut_lineage(open_tracks), landed.radar_configs, tracks, cur.current_features(landed),
                            artists("radar_artists"), artists("removed_artists"), ["run_id"]).filter("kept")
    first = kept.groupBy("radar_name", "track_uid").agg(F.min(F.struct(
        "run_date", "track_id", "album_id", "release_date")).alias("first")).select("radar_name", "track_uid", "first.*")
    track_landed = landed.track_payloads.groupBy("track_id").agg(F.min("fetched_at").alias("track_landed"))
    album_landed = landed.album_payloads.groupBy("album_id").agg(F.min("fetched_at").alias("album_landed"))
    return first.join(track_landed, "track_id").join(album_landed, "album_id").select(
        "radar_name", "track_uid", "track_id", "album_id", "release_date", "run_date",
        (F.to_date(F.greatest("track_landed", "album_landed")) > F.col("run_date")).alias("landed_late"))


MISSED_RELEASES_SQL = f"""
WITH {DISCOVERY_BASE_SQL},
uids AS (SELECT *, replace(replace(replace(name, ',', ''), '.', ''), ' ', '') || 'T&A' || array_to_string(artists, 'A&A') AS uid FROM tcur),
runs AS (SELECT h.*, c.artist_filter FROM run_history h JOIN radar_configs c USING (radar_name)),
due AS (SELECT DISTINCT r.run_id, r.radar_name, r.run_date, r.artist_filter, r.radar_artists, r.removed_artists, t.track_id, t.artists, t.uid,
    a.album_id, a.release_date
  FROM runs r JOIN acur a ON list_has_any(a.artists, r.radar_artists) AND a.release_date > strftime(r.start_date, '%Y-%m-%d')
    AND a.release_date <= strftime(r.run_date, '%Y-%m-%d') JOIN uids t USING (album_id)),
rule_bad AS (SELECT DISTINCT e.radar_name, e.track_id FROM due e JOIN rules r USING (radar_name) LEFT JOIN tf USING (track_id)
  WHERE NOT coalesce(CASE r.op WHEN 'gt' THEN tf.fm[r.feat] > r.v
    WHEN 'gte' THEN tf.fm[r.feat] >= r.v WHEN 'lt' THEN tf.fm[r.feat] < r.v
    WHEN 'lte' THEN tf.fm[r.feat] <= r.v WHEN 'eq' THEN tf.fm[r.feat] = r.v
    WHEN 'ne' THEN coalesce(tf.fm[r.feat] <> r.v, true) ELSE false END, false)),
delivered AS (SELECT radar_name, uid FROM (SELECT radar_name, unnest(radar_tracks) AS track_id FROM run_history) JOIN uids USING (track_id)
  UNION SELECT radar_name, unnest(radar_tracks_uid) FROM run_history),
kept AS (SELECT * FROM due d
  WHERE NOT EXISTS (SELECT 1 FROM rule_bad b WHERE b.radar_name = d.radar_name AND b.track_id = d.track_id)
  AND NOT EXISTS (SELECT 1 FROM delivered b WHERE b.radar_name = d.radar_name AND b.uid = d.uid)
  AND (artist_filter IS DISTINCT FROM 'hard' OR list_has_all(radar_artists, artists))
  AND (artist_filter IS DISTINCT FROM 'soft' OR NOT list_has_any(removed_artists, artists))
  QUALIFY row_number() OVER (PARTITION BY radar_name, uid ORDER BY run_date, track_id) = 1)
SELECT radar_name, uid AS track_uid, track_id, album_id, release_date, run_date,
  CAST(greatest((SELECT min(fetched_at) FROM track_payloads p WHERE p.track_id = k.track_id),
    (SELECT min(fetched_at) FROM album_payloads p WHERE p.album_id = k.album_id)) AS DATE) > run_date AS landed_late
FROM kept k
"""


def model_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the tracks of each run lie from the clusters of the radar's stored model, compared with the
    tracks that the radar calls good.  A drift that rises from run to run says that the model needs a new fit."""
    landed = Landed(spark, root)
    models = landed.radar_configs.select("radar_name", "model_name").join(
        landed.models.withColumnRenamed("deviations", "sds"), "model_name")
    runs = landed.run_history.select("run_id", "radar_name", "run_date", "radar_tracks").join(
        models.select("radar_name"), "radar_name", "left_semi")
    delivered = runs.select("run_id", "radar_name", F.explode(F.array_distinct("radar_tracks")).alias("track_id"))
    good = target_tracks(landed, "good_targets").join(models.select("radar_name"), "radar_name", "left_semi")
    # A track that many runs delivered is scored once.
    tracks = delivered.select("radar_name", "track_id").unionByName(good).distinct().join(
        landed.track_payloads.select("track_id"), "track_id", "left_semi").select("radar_name", "track_id")
    scored = cut_lineage(score_stored(with_track_features(tracks, landed, IDENTIFIER_FEATURES, require_features=True), models).select(
        "radar_name", "track_id", "distance"))
    key = ["radar_name", "track_id"]
    base = good.join(scored, key).groupBy("radar_name").agg(F.avg("distance").alias("base_distance"))
    per_run = delivered.join(scored, key).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("tracks"), F.avg("distance").alias("run_distance"))
    return runs.join(per_run, "run_id", "left").join(base, "radar_name", "left").select(
        "run_id", "radar_name", "run_date", F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"), "run_distance",
        "base_distance", (F.col("run_distance") / F.nullif("base_distance", F.lit(0.0))).alias("drift"))


MODEL_DRIFT_SQL = f"""
WITH {DISCOVERY_BASE_SQL},
tdur AS (SELECT track_id, duration_ms FROM track_payloads QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1),
m AS (SELECT c.radar_name, c.good_targets, m.* FROM radar_configs c JOIN models m USING (model_name)),
runs AS (SELECT h.run_id, h.radar_name, h.run_date, h.radar_tracks FROM run_history h JOIN m USING (radar_name)),
d AS (SELECT DISTINCT run_id, radar_name, unnest(radar_tracks) AS track_id FROM runs),
g AS (SELECT DISTINCT m.radar_name, p.track_id FROM m JOIN ptracks p ON p.playlist_id = m.good_targets),
t AS (SELECT radar_name, track_id FROM d UNION SELECT radar_name, track_id FROM g),
v AS (SELECT t.radar_name, t.track_id, i, CASE m.features[i] WHEN 'valence' THEN f.valence WHEN 'danceability' THEN f.danceability
    WHEN 'acousticness' THEN f.acousticness WHEN 'energy' THEN f.energy WHEN 'tempo' THEN f.tempo WHEN 'loudness' THEN f.loudness
    WHEN 'instrumentalness' THEN f.instrumentalness WHEN 'duration_ms' THEN tdur.duration_ms END AS x, m.means[i] AS mean,
    m.deviations[i] AS sd, m.threshold
  FROM t JOIN m USING (radar_name) JOIN tdur USING (track_id) JOIN fcur f USING (track_id), range(1, 20) r(i) WHERE i <= len(m.features)),
z AS (SELECT radar_name, track_id, i, CASE WHEN x IS NULL OR sd = 0 OR abs((x - mean) / sd) < threshold THEN 0 ELSE (x - mean) / sd END AS z FROM v),
c AS (SELECT z.radar_name, z.track_id, c, sqrt(sum((z.z - m.centres[c][i]) ** 2)) AS distance
  FROM z JOIN m USING (radar_name), range(1, 100) r(c) WHERE c <= len(m.centres) GROUP BY ALL),
s AS (SELECT radar_name, track_id, min(distance) AS distance FROM c GROUP BY ALL),
b AS (SELECT radar_name, avg(distance) AS base_distance FROM g JOIN s USING (radar_name, track_id) GROUP BY ALL),
r AS (SELECT run_id, count(*) AS tracks, avg(distance) AS run_distance FROM d JOIN s USING (radar_name, track_id) GROUP BY ALL)
SELECT run_id, radar_name, run_date, coalesce(tracks, 0) AS tracks, run_distance, base_distance,
  run_distance / nullif(base_distance, 0) AS drift
FROM runs LEFT JOIN r USING (run_id) LEFT JOIN b USING (radar_name)
"""
