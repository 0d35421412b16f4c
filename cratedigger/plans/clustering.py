"""Track clustering jobs: distinctive clusterings per radar, their reports, and
the named cluster playlists a run delivers.

The distinctive clustering of a radar standardizes its good-target tracks'
features by population mean and deviation, sets missing values to the scaled
mean (0), keeps only distinctive values (|z| >= 1, the rest become 0) and runs
k-means with k = 8.  A fitted model is the scaling parameters, the threshold and
the centres; it is saved under ``<radar>_track_feature_<k>_<run token>`` and
scores new tracks with the same transform.  All radars are fitted, saved and
scored together, keyed by radar_name.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedigger.operators.features import (IDENTIFIER_FEATURES, MODEL_FEATURES, SQUASH_THRESHOLD, feature_rows,
                                            imputed, population_stats, scale_with, squashed,
                                            with_track_features)
from cratedigger.operators.kmeans import KMeansFit, assign_to_centres, fit_kmeans
from cratedigger.operators.ordering import exact_quantiles, with_positions
from cratedigger.operators.upserts import write_deliveries
from cratedigger.session import cut_lineage, scratch_path
from cratedigger.sources import current as cur
from cratedigger.sources.landed import AUDIO_FEATURES, Landed
from cratedigger.sources.models import ModelStore, new_run_token
from cratedigger.sources.store import TableStore, open_store

log = logging.getLogger(__name__)

# Clusters of the distinctive clustering and of the cross-playlist clustering.
DISTINCTIVE_K = 8
CROSS_PLAYLIST_K = 6
# Groups of the one-feature clusterings.
PER_FEATURE_K = 4
PER_FEATURE_SEED = 43
# Cluster counts tried by the elbow sweep.
ELBOW_KS = list(range(1, 10))
# Tracks listed per cluster as exemplars.
EXEMPLARS = 5
# Model kind in the model store, and the placeholder a playlist name format holds.
TRACK_FEATURE_KIND = "track_feature"
CLUSTER_PLACEHOLDER = "{cluster_number}"
# What scoring tracks with a stored model needs.
MODEL_COLUMNS = ["model_name", "features", "threshold", "means", "sds", "centres"]


# Fitting.

def distinctive_rows(landed: Landed, features: Sequence[str] = MODEL_FEATURES,
                     require_features: bool = False, radars: DataFrame | None = None
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(raw rows, scaling statistics, squashed rows) of each radar's good-target tracks;
    only the radars listed in ``radars`` (a radar_name column) when given."""
    rows = feature_rows(landed, "good_targets", features, require_features)
    if radars is not None:
        rows = rows.join(radars.select("radar_name").distinct(), "radar_name", "left_semi")
    # Materialized once: the statistics and the scaled rows both read them.
    rows = cut_lineage(rows)
    stats = population_stats(rows, ["radar_name"], features)
    scaled = scale_with(rows, stats, ["radar_name"], features)
    return rows, stats, squashed(scaled, features)


def fit_distinctive(landed: Landed, features: Sequence[str] = MODEL_FEATURES,
                    require_features: bool = False, radars: DataFrame | None = None
                    ) -> tuple[DataFrame, DataFrame, KMeansFit]:
    rows, stats, points = distinctive_rows(landed, features, require_features, radars)
    return rows, stats, fit_kmeans(points, ["radar_name"], "track_id", features, DISTINCTIVE_K)


def model_rows(stats: DataFrame, fit: KMeansFit, features: Sequence[str], token: str,
               threshold: float = SQUASH_THRESHOLD) -> DataFrame:
    """One row per radar describing its fitted model: name, scaling, threshold, centres."""
    centres = fit.centres.groupBy("radar_name").agg(
        F.array_sort(F.collect_list(F.struct("cluster", "size", "centre"))).alias("_cs"))
    return centres.join(stats, "radar_name").select(
        F.concat_ws("_", "radar_name", F.lit(TRACK_FEATURE_KIND),
                    F.size("_cs").cast("string"), F.lit(token)).alias("model_name"),
        "radar_name", F.size("_cs").alias("k"), F.lit(float(threshold)).alias("threshold"),
        F.array(*[F.lit(f) for f in features]).alias("features"),
        F.array(*[F.col(f"{f}_mean") for f in features]).alias("means"),
        F.array(*[F.col(f"{f}_sd") for f in features]).alias("sds"),
        F.transform("_cs", lambda c: c["centre"]).alias("centres"),
        F.transform("_cs", lambda c: c["size"]).alias("sizes"))


@dataclass
class TrainedModels:
    token: str
    models: DataFrame      # one row per radar, as saved
    fit: KMeansFit
    rows: DataFrame        # raw training rows


def train_models(spark: SparkSession, landed: Landed, features: Sequence[str] = MODEL_FEATURES,
                 store: ModelStore | None = None, radars: DataFrame | None = None
                 ) -> TrainedModels:
    """Fit every radar's (or every listed radar's) distinctive clustering on its
    good-target tracks that have features, and save the models as one training run."""
    rows, stats, fit = fit_distinctive(landed, features, require_features=True, radars=radars)
    token = new_run_token()
    models = model_rows(stats, fit, features, token)
    store = store or ModelStore(spark, TRACK_FEATURE_KIND)
    store.save(models, token)
    return TrainedModels(token, store.load_run(token), fit, rows)


def transform_with(rows: DataFrame, models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Apply each radar's saved scaling, zero-imputation and squash to raw ``rows``."""
    m = models.select("radar_name", "model_name", "threshold", "means", "sds")
    joined = rows.join(m, "radar_name")
    cols = []
    for i, f in enumerate(features):
        mean, sd = F.col("means")[i], F.col("sds")[i]
        z = (F.when(F.col(f).isNull(), F.lit(0.0)).when(sd == 0, F.lit(0.0))
             .otherwise((F.col(f) - mean) / sd))
        cols.append(F.when(F.abs(z) < F.col("threshold"), F.lit(0.0)).otherwise(z).alias(f))
    keep = [c for c in rows.columns if c not in features]
    return joined.select(*keep, "model_name", *cols)


def model_centres(models: DataFrame) -> DataFrame:
    return models.select("radar_name", F.posexplode("centres").alias("cluster", "centre")).select(
        "radar_name", F.col("cluster").cast("int"), "centre")


def score_with(rows: DataFrame, models: DataFrame, features: Sequence[str] = MODEL_FEATURES,
               k_max: int = DISTINCTIVE_K) -> DataFrame:
    """radar_name, model_name, track_id, cluster, distance of raw ``rows`` under each
    radar's model."""
    points = transform_with(rows, models, features)
    scored = assign_to_centres(points, model_centres(models), ["radar_name"], "track_id",
                               features, k_max)
    names = models.select("radar_name", "model_name")
    return scored.join(names, "radar_name").select(
        "radar_name", "model_name", "track_id", "cluster", "distance")


def score_stored(rows: DataFrame, models: DataFrame) -> DataFrame:
    """radar_name, model_name, track_id, cluster, distance of ``rows`` (radar_name, track_id and
    all features) under models of any features and number of clusters.

    ``models`` has a radar_name and MODEL_COLUMNS.  Missing values and features that did not
    vary count as the mean; ties go to the lower cluster.
    """
    values = F.create_map(*[x for f in IDENTIFIER_FEATURES for x in (F.lit(f), F.col(f))])

    def scaled(feature: Column, i: Column) -> Column:
        z = (F.col("_values")[feature] - F.get("means", i)) / F.nullif(F.get("sds", i), F.lit(0.0))
        return F.when(F.abs(z) >= F.col("threshold"), z).otherwise(0.0)

    def distance(centre: Column) -> Column:
        squares = F.zip_with("_point", centre, lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b))

    scored = (rows.select("radar_name", "track_id", values.alias("_values"))
              .join(models.select("radar_name", *MODEL_COLUMNS), "radar_name")
              .withColumn("_point", F.transform("features", scaled))
              .withColumn("_distances", F.transform("centres", distance))
              .withColumn("distance", F.array_min("_distances")))
    return scored.select("radar_name", "model_name", "track_id", (
        F.array_position("_distances", F.col("distance")) - 1).cast("int").alias("cluster"), "distance")


def run_deliveries(landed: Landed) -> DataFrame:
    """(radar_name, track_id) of the tracks each radar's latest run delivered."""
    return cur.latest_runs(landed).select(
        "radar_name", F.explode(F.array_distinct("radar_tracks")).alias("track_id"))


def name_playlists(placed: DataFrame, configs: DataFrame) -> DataFrame:
    """Add playlist_name: the radar's name format with the cluster number filled in."""
    fmt = configs.select("radar_name", "playlist_name_format")
    return placed.join(fmt, "radar_name").withColumn(
        "playlist_name", F.replace(F.col("playlist_name_format"), F.lit(CLUSTER_PLACEHOLDER),
                                   F.col("cluster").cast("string"))).drop("playlist_name_format")


def ordered_playlists(assigned: DataFrame, configs: DataFrame) -> DataFrame:
    """radar_name, playlist_name, position, track_id, cluster, distance: one playlist per
    cluster that has tracks, nearest first (ties by track id)."""
    named = name_playlists(assigned, configs)
    return with_positions(named, ["radar_name", "playlist_name"],
                          [F.col("distance").asc(), F.col("track_id").asc()]).select(
        "radar_name", "playlist_name", "position", "track_id", "cluster", "distance")


# Queries.

def distinctive_clusters(spark: SparkSession, root: str,
                         features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """k-means (k = 8) on each radar's squashed, standardized good-target features
    (pass ``WIDE_MODEL_FEATURES`` for the eight-feature variant)."""
    _, _, fit = fit_distinctive(Landed(spark, root), features)
    return fit.assignments.select("radar_name", "track_id", "cluster", "distance")


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size and mean raw feature values per cluster of each radar's distinctive clustering."""
    rows, _, fit = fit_distinctive(Landed(spark, root))
    joined = fit.assignments.join(rows, ["radar_name", "track_id"])
    return joined.groupBy("radar_name", "cluster").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(f).alias(f) for f in MODEL_FEATURES])


def exemplars(assignments: DataFrame, n: int = EXEMPLARS) -> DataFrame:
    """The ``n`` rows nearest each cluster's centre, ranked from 1 (ties by track id)."""
    rank = F.row_number().over(Window.partitionBy("radar_name", "cluster").orderBy(
        F.col("distance").asc(), F.col("track_id").asc()))
    return assignments.withColumn("rank", rank).filter(F.col("rank") <= n).select(
        "radar_name", "cluster", F.col("rank").cast("int"), "track_id", "distance")


def cluster_exemplars(spark: SparkSession, root: str) -> DataFrame:
    """The five tracks nearest the centre of each distinctive cluster."""
    _, _, fit = fit_distinctive(Landed(spark, root))
    return exemplars(fit.assignments)


def elbow_sweep(spark: SparkSession, root: str, ks: Sequence[int] = tuple(ELBOW_KS)) -> DataFrame:
    """k-means inertia for each k (up to the radar's distinct rows) to choose k."""
    _, _, points = distinctive_rows(Landed(spark, root))
    distinct = points.select("radar_name", *MODEL_FEATURES).distinct().groupBy(
        "radar_name").agg(F.count(F.lit(1)).alias("_nd"))
    swept = points.join(distinct, "radar_name").select(
        "*", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")).filter(
        F.col("k") <= F.col("_nd"))
    fit = fit_kmeans(swept, ["radar_name", "k"], "track_id", MODEL_FEATURES, "k", k_max=max(ks))
    return fit.inertia.select("radar_name", F.col("k").cast("int"), "inertia")


def cross_playlist_clusters(spark: SparkSession, root: str) -> DataFrame:
    """k-means (k = 6) on each radar's great-target tracks (twelve raw audio features,
    missing values 0.5), scoring its good-target tracks."""
    landed = Landed(spark, root)
    fit_rows = imputed(feature_rows(landed, "great_targets", AUDIO_FEATURES), ["radar_name"],
                       AUDIO_FEATURES, "constant")
    fit = fit_kmeans(fit_rows, ["radar_name"], "track_id", AUDIO_FEATURES, CROSS_PLAYLIST_K)
    scored_rows = imputed(feature_rows(landed, "good_targets", AUDIO_FEATURES), ["radar_name"],
                          AUDIO_FEATURES, "constant")
    return assign_to_centres(scored_rows, fit.centres, ["radar_name"], "track_id",
                             AUDIO_FEATURES, CROSS_PLAYLIST_K)


def per_feature_assignments(landed: Landed) -> DataFrame:
    """radar_name, track_id, feature, value, raw, cluster, centre: one-dimensional k-means
    (k = 4) of each feature over each radar's good-target tracks with features; cluster 0
    has the lowest centre.  ``value`` is what was clustered: ``raw``, or the radar's most
    frequent value where that is null.  A feature without any value has no rows."""
    def long(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("radar_name", "track_id", F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).alias(name)) for f in IDENTIFIER_FEATURES]))
            .alias("_p")).select("radar_name", "track_id", "_p.*")

    rows = long(cut_lineage(feature_rows(landed, "good_targets", IDENTIFIER_FEATURES, require_features=True)), "raw")
    counts = rows.filter(F.col("raw").isNotNull()).groupBy("radar_name", "feature", "raw").count()
    fills = counts.groupBy("radar_name", "feature").agg(
        F.max_by("raw", F.struct("count", -F.col("raw"))).alias("fill"))
    points = cut_lineage(rows.join(fills, ["radar_name", "feature"]).withColumn(
        "value", F.coalesce("raw", "fill")).drop("fill"))
    fit = fit_kmeans(points, ["radar_name", "feature"], "track_id", ["value"], PER_FEATURE_K, seed=PER_FEATURE_SEED)
    order = Window.partitionBy("radar_name", "feature").orderBy(F.col("centre")[0], "cluster")
    renumber = fit.centres.select("radar_name", "feature", "cluster",
                                  F.col("centre")[0].alias("centre"),
                                  (F.row_number().over(order) - 1).cast("int").alias("_new"))
    return (fit.assignments.join(points, ["radar_name", "feature", "track_id"])
            .join(renumber, ["radar_name", "feature", "cluster"])
            .select("radar_name", "track_id", "feature", "value", "raw",
                    F.col("_new").alias("cluster"), "centre"))


def per_feature_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each audio feature and the duration clustered on its own into four groups per radar."""
    return per_feature_assignments(Landed(spark, root)).select(
        "radar_name", "track_id", "feature", "cluster", "centre")


def feature_spread(spark: SparkSession, root: str) -> DataFrame:
    """Exact box statistics of the known values in each radar's one-feature clusters."""
    assigned = cut_lineage(per_feature_assignments(Landed(spark, root)))
    keys = ["radar_name", "feature", "cluster"]
    box = exact_quantiles(assigned, keys, "raw", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return box.select(*keys, "n", "min", "q1", "median", "q3", "max")


def train_radar_model(spark: SparkSession, root: str,
                      features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Fit and save every radar's distinctive clustering; one row per radar and cluster."""
    trained = train_models(spark, Landed(spark, root), features)
    return trained.models.select(
        "radar_name", "model_name",
        F.posexplode(F.arrays_zip(F.col("sizes").alias("size"), F.col("centres").alias("centre")))
        .alias("cluster", "_c")).select(
        "radar_name", "model_name", F.col("cluster").cast("int"),
        F.col("_c.size").cast("bigint").alias("size"), F.col("_c.centre").alias("centre"))


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Score the tracks each radar's latest run delivered against its fitted model."""
    landed = Landed(spark, root)
    trained = train_models(spark, landed)
    delivered = with_track_features(
        run_deliveries(landed).join(landed.track_payloads.select("track_id"), "track_id",
                                    "left_semi"), landed, MODEL_FEATURES)
    return score_with(delivered, trained.models).select(
        "radar_name", "track_id", "cluster", "distance")


def cluster_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Named cluster playlists of each radar's scored deliveries, nearest first."""
    landed = Landed(spark, root)
    return ordered_playlists(assign_clusters(spark, root), landed.radar_configs).select(
        "radar_name", "playlist_name", "position", "track_id")


def deliver_cluster_playlists(spark: SparkSession, landed: Landed, placed: DataFrame,
                              warehouse: str) -> None:
    """Write each cluster playlist's contents in position order, creating playlists that
    the radar's owner does not have yet under that name."""
    users = landed.radar_configs.select("radar_name", "user_id")
    known = cur.latest_snapshots(landed).select(
        "playlist_id", F.col("name").alias("playlist_name"), F.col("owner_id").alias("user_id"))
    existing = known.groupBy("user_id", "playlist_name").agg(F.min("playlist_id").alias("_pid"))
    targets = (placed.select("radar_name", "playlist_name").distinct()
               .join(users, "radar_name").join(existing, ["user_id", "playlist_name"], "left")
               .withColumn("playlist_id", F.coalesce("_pid", F.substring(F.sha2(
                   F.concat_ws("/", "user_id", "playlist_name"), 256), 1, 22))))
    contents = placed.join(targets.select("radar_name", "playlist_name", "playlist_id"),
                           ["radar_name", "playlist_name"]).select(
        "playlist_id", "position", "track_id")
    write_deliveries(TableStore(spark, warehouse), contents.select("playlist_id").distinct(),
                     contents, known)


def cluster_delivery(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Cluster each radar's delivered tracks that have features with its fitted model and
    write one named playlist per cluster, nearest tracks first."""
    landed = Landed(spark, root)
    trained = train_models(spark, landed)
    delivered = with_track_features(run_deliveries(landed), landed, MODEL_FEATURES,
                                    require_features=True)
    scored = score_with(delivered, trained.models)
    placed = ordered_playlists(scored, landed.radar_configs).checkpoint(eager=True)
    deliver_cluster_playlists(spark, landed, placed, warehouse or scratch_path(spark, "clusters"))
    return placed


def stored_model_delivery(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Score the tracks of each radar's latest run with the landed model that the radar names, and
    write one playlist per cluster, nearest tracks first.

    Nothing is fitted.  Tracks without features are placed too, as average ones.  Radars whose model is
    missing get no playlist and are listed in the warehouse's table missing_models.
    """
    landed, store = Landed(spark, root), open_store(spark, warehouse, "stored-models")
    named = landed.radar_configs.filter(F.col("model_name").isNotNull()).select("radar_name", "model_name")
    store.write("missing_models", named.join(landed.models, "model_name", "left_anti"))
    missing = store.read("missing_models").count()
    if missing:
        log.warning("%d radars name a model that is missing; see missing_models in %s", missing, store.root)
    models = named.join(landed.models.withColumnRenamed("deviations", "sds"), "model_name")
    tracks = run_deliveries(landed).join(landed.track_payloads.select("track_id"), "track_id", "left_semi").select(
        "radar_name", "track_id").join(models.select("radar_name"), "radar_name", "left_semi")
    scored = score_stored(with_track_features(tracks, landed, IDENTIFIER_FEATURES), models)
    placed = cut_lineage(ordered_playlists(scored, landed.radar_configs).join(named, "radar_name"))
    deliver_cluster_playlists(spark, landed, placed, store.root)
    return placed.select("radar_name", "model_name", "playlist_name", "position", "track_id", "cluster", "distance")


STORED_MODEL_DELIVERY_SQL = """
WITH lrun AS (SELECT * FROM run_history QUALIFY row_number() OVER (PARTITION BY radar_name ORDER BY run_date DESC, run_id DESC) = 1),
tcur AS (SELECT track_id, duration_ms FROM track_payloads QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1),
fcur AS (SELECT * FROM feature_payloads WHERE coalesce(danceability, energy, key, loudness, mode, speechiness, acousticness,
    instrumentalness, liveness, valence, tempo, time_signature) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1),
m AS (SELECT c.radar_name, c.playlist_name_format, m.* FROM radar_configs c JOIN models m USING (model_name)),
t AS (SELECT DISTINCT radar_name, track_id FROM (SELECT radar_name, unnest(radar_tracks) AS track_id FROM lrun) JOIN tcur USING (track_id)),
v AS (SELECT t.radar_name, t.track_id, i, CASE m.features[i] WHEN 'valence' THEN f.valence WHEN 'danceability' THEN f.danceability
    WHEN 'acousticness' THEN f.acousticness WHEN 'energy' THEN f.energy WHEN 'tempo' THEN f.tempo WHEN 'loudness' THEN f.loudness
    WHEN 'instrumentalness' THEN f.instrumentalness WHEN 'duration_ms' THEN tcur.duration_ms END AS x, m.means[i] AS mean,
    m.deviations[i] AS sd, m.threshold
  FROM t JOIN m USING (radar_name) JOIN tcur USING (track_id) LEFT JOIN fcur f USING (track_id), range(1, 20) r(i) WHERE i <= len(m.features)),
z AS (SELECT radar_name, track_id, i, CASE WHEN x IS NULL OR sd = 0 OR abs((x - mean) / sd) < threshold THEN 0 ELSE (x - mean) / sd END AS z FROM v),
d AS (SELECT z.radar_name, z.track_id, c - 1 AS cluster, sqrt(sum((z.z - m.centres[c][i]) ** 2)) AS distance
  FROM z JOIN m USING (radar_name), range(1, 100) r(c) WHERE c <= len(m.centres) GROUP BY ALL),
b AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY radar_name, track_id ORDER BY distance, cluster) = 1)
SELECT b.radar_name, m.model_name, replace(m.playlist_name_format, '{cluster_number}', CAST(cluster AS VARCHAR)) AS playlist_name,
  CAST(row_number() OVER (PARTITION BY b.radar_name, playlist_name ORDER BY distance, track_id) - 1 AS INTEGER) AS position,
  track_id, CAST(cluster AS INTEGER) AS cluster, distance
FROM b JOIN m USING (radar_name)
"""


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save each radar's fitted clustering, load it back by name and score the training
    rows again; same_as_fitted says the loaded model agrees with the fitted one."""
    landed = Landed(spark, root)
    trained = train_models(spark, landed)
    store = ModelStore(spark, TRACK_FEATURE_KIND)
    names = trained.models.select("model_name")
    loaded = store.load_run(trained.token).join(names, "model_name", "left_semi")
    rescored = score_with(trained.rows, loaded)
    fitted = trained.fit.assignments.select("radar_name", "track_id",
                                            F.col("cluster").alias("_fc"),
                                            F.col("distance").alias("_fd"))
    return rescored.join(fitted, ["radar_name", "track_id"], "left").select(
        "radar_name", "model_name", "track_id", "cluster", "distance",
        F.coalesce((F.col("cluster") == F.col("_fc"))
                   & (F.abs(F.col("distance") - F.col("_fd")) <= F.lit(1e-9)),
                   F.lit(False)).alias("same_as_fitted"))

