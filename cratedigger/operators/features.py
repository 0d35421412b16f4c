"""Modelling feature rows: selection, population z-scores, imputation and squashing.

Every step is keyed by radar (or any group columns) and computed with grouped
aggregates joined back to the rows, so one plan prepares the features of all
radars.  The per-group statistics tables hold one row per group; adaptive
execution measures them once they are computed and broadcasts them when small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedigger.session import cut_lineage
from cratedigger.sources import current as cur
from cratedigger.sources.landed import AUDIO_FEATURES, Landed

# Features of the distinctive track clustering, in model order.
MODEL_FEATURES = ["valence", "danceability", "acousticness", "energy", "tempo", "duration_ms"]
# The eight-feature variant of the distinctive clustering.
WIDE_MODEL_FEATURES = MODEL_FEATURES + ["loudness", "instrumentalness"]
# Features of the liked-track identifiers: duration plus the twelve audio features.
IDENTIFIER_FEATURES = ["duration_ms"] + AUDIO_FEATURES
# Standardized values strictly inside +-SQUASH_THRESHOLD are set to zero.
SQUASH_THRESHOLD = 1.0
# The value the constant imputation strategy fills in.
FILL_CONSTANT = 0.5
IMPUTE_STRATEGIES = ["constant", "mean", "most_frequent"]


def target_tracks(landed: Landed, role: str = "good_targets") -> DataFrame:
    """(radar_name, track_id): distinct tracks of the latest snapshot of the playlist each
    radar names in ``role`` that have a current track row."""
    configs = landed.radar_configs.select("radar_name", F.col(role).alias("playlist_id")).filter(
        F.col("playlist_id").isNotNull())
    tracks = cur.playlist_tracks(landed, only=configs).select("playlist_id", "track_id")
    known = landed.track_payloads.select("track_id")
    return (configs.join(tracks, "playlist_id")
            .select("radar_name", "track_id").distinct()
            .join(known, "track_id", "left_semi").select("radar_name", "track_id"))


def with_track_features(rows: DataFrame, landed: Landed, features: Sequence[str],
                        require_features: bool = False) -> DataFrame:
    """Add ``features`` as doubles: audio features from the latest non-failed fetch (null
    when none, or the row is dropped with ``require_features``) and duration_ms from the
    current track row."""
    audio = [f for f in features if f != "duration_ms"]
    feats = cur.current_features(landed).select("track_id", *audio)
    out = rows.join(feats, "track_id", "inner" if require_features else "left")
    if "duration_ms" in features:
        dur = cur.current_tracks(landed).select("track_id", "duration_ms")
        out = out.join(dur, "track_id", "left")
    return out.select(*rows.columns, *[F.col(f).cast("double").alias(f) for f in features])


def feature_rows(landed: Landed, role: str = "good_targets",
                 features: Sequence[str] = MODEL_FEATURES,
                 require_features: bool = False) -> DataFrame:
    """radar_name, track_id and the feature columns of each radar's ``role`` playlist."""
    return with_track_features(target_tracks(landed, role), landed, features, require_features)


def population_stats(rows: DataFrame, group_cols: Sequence[str],
                     features: Sequence[str]) -> DataFrame:
    """Per group: ``<f>_mean`` and ``<f>_sd`` (population deviation) over non-null values."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}_mean"), F.stddev_pop(f).alias(f"{f}_sd")]
    return rows.groupBy(*group_cols).agg(*aggs)


def scale_with(rows: DataFrame, stats: DataFrame, group_cols: Sequence[str],
               features: Sequence[str]) -> DataFrame:
    """z = (x - mean) / sd per group; null stays null; a zero deviation gives 0."""
    joined = rows.join(stats, list(group_cols), "left")
    scaled = []
    for f in features:
        sd = F.col(f"{f}_sd")
        z = F.when(F.col(f).isNull(), F.lit(None).cast("double")).when(
            sd == 0, F.lit(0.0)).otherwise((F.col(f) - F.col(f"{f}_mean")) / sd)
        scaled.append(z.alias(f))
    keep = [c for c in rows.columns if c not in features]
    return joined.select(*keep, *scaled).select(*rows.columns)


def standardized(rows: DataFrame, group_cols: Sequence[str],
                 features: Sequence[str]) -> DataFrame:
    return scale_with(rows, population_stats(rows, group_cols, features), group_cols, features)


def squash(value: Column, threshold: float = SQUASH_THRESHOLD) -> Column:
    """0 when -threshold < value < threshold, else value."""
    return F.when(F.abs(value) < F.lit(threshold), F.lit(0.0)).otherwise(value)


def squashed(scaled: DataFrame, features: Sequence[str],
             threshold: float = SQUASH_THRESHOLD) -> DataFrame:
    """Nulls of standardized columns become 0 (the scaled mean), then small values 0."""
    cols = [squash(F.coalesce(F.col(c), F.lit(0.0)), threshold).alias(c) if c in features
            else F.col(c) for c in scaled.columns]
    return scaled.select(*cols)


def most_frequent(rows: DataFrame, group_cols: Sequence[str],
                  features: Sequence[str]) -> DataFrame:
    """Per group and feature the most common non-null value, ties to the smallest value:
    group columns, ``feature``, ``fill``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                         F.col(f).cast("double").alias("value"))
                                for f in features]))
    long = rows.select(*group_cols, pairs.alias("_p")).select(*group_cols, "_p.*").filter(
        F.col("value").isNotNull())
    counts = long.groupBy(*group_cols, "feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*group_cols, "feature").agg(
        F.max_by("value", F.struct(F.col("_n"), -F.col("value"))).alias("fill"))


def imputed(rows: DataFrame, group_cols: Sequence[str], features: Sequence[str],
            strategy: str) -> DataFrame:
    """Fill nulls of ``features``: 'constant' 0.5, 'mean' the group mean or
    'most_frequent' the group's most common value.  Non-null values stay."""
    return fill_with(rows, fill_values(rows, group_cols, features, strategy), group_cols, features)


def fill_values(rows: DataFrame, group_cols: Sequence[str], features: Sequence[str], strategy: str) -> DataFrame:
    """Per group: ``_fill_<f>``, the value that the strategy puts in place of a null."""
    if strategy == "constant":
        return rows.select(*group_cols).distinct().select(*group_cols, *[F.lit(FILL_CONSTANT).alias(f"_fill_{f}") for f in features])
    if strategy == "mean":
        return rows.groupBy(*group_cols).agg(*[F.avg(f).alias(f"_fill_{f}") for f in features])
    if strategy == "most_frequent":
        long = most_frequent(rows, group_cols, features)
        stats = long.groupBy(*group_cols).pivot("feature", list(features)).agg(F.first("fill"))
        return stats.select(*group_cols, *[F.col(f).alias(f"_fill_{f}") for f in features])
    raise ValueError(f"unknown imputation strategy {strategy!r}; use one of {IMPUTE_STRATEGIES}")


def fill_with(rows: DataFrame, fills: DataFrame, group_cols: Sequence[str], features: Sequence[str]) -> DataFrame:
    joined = rows.join(fills, list(group_cols), "left")
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) if c in features
                           else F.col(c) for c in rows.columns])


# Queries over each radar's good-target tracks.

def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The six modelling features of each radar's good-target tracks, one row per track."""
    return feature_rows(Landed(spark, root))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """The modelling features z-scored per radar by population mean and deviation."""
    # Materialized once: the statistics and the scaled rows both read them.
    rows = cut_lineage(select_features(spark, root))
    return standardized(rows, ["radar_name"], MODEL_FEATURES)


def impute(spark: SparkSession, root: str,
           strategies: Sequence[str] = tuple(IMPUTE_STRATEGIES)) -> DataFrame:
    """The modelling features with nulls filled by each strategy, one row per strategy."""
    rows = cut_lineage(select_features(spark, root))
    out = None
    for strategy in strategies:
        part = imputed(rows, ["radar_name"], MODEL_FEATURES, strategy).select(
            F.lit(strategy).alias("strategy"), *rows.columns)
        out = part if out is None else out.unionByName(part)
    return out


def mean_squash(spark: SparkSession, root: str,
                threshold: float = SQUASH_THRESHOLD) -> DataFrame:
    """Standardized features with nulls at 0 and values inside +-threshold set to 0."""
    return squashed(standardize(spark, root), MODEL_FEATURES, threshold)


_FEATURE_ROWS_SQL = """
latest AS (SELECT * FROM playlist_headers
  QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY collected_at DESC, snapshot_id DESC) = 1),
pt AS (SELECT DISTINCT i.playlist_id, i.track_id FROM latest l JOIN playlist_items i USING (playlist_id, snapshot_id)
       WHERE i.track_id IS NOT NULL),
rt AS (SELECT DISTINCT c.radar_name, pt.track_id FROM radar_configs c JOIN pt ON pt.playlist_id = c.good_targets
       WHERE pt.track_id IN (SELECT track_id FROM track_payloads)),
tcur AS (SELECT track_id, duration_ms FROM track_payloads
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1),
fcur AS (SELECT * FROM feature_payloads WHERE danceability IS NOT NULL OR energy IS NOT NULL OR
      key IS NOT NULL OR loudness IS NOT NULL OR mode IS NOT NULL OR speechiness IS NOT NULL OR
      acousticness IS NOT NULL OR instrumentalness IS NOT NULL OR liveness IS NOT NULL OR
      valence IS NOT NULL OR tempo IS NOT NULL OR time_signature IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC) = 1),
sel AS (SELECT rt.radar_name, rt.track_id, f.valence, f.danceability, f.acousticness, f.energy, f.tempo,
        CAST(t.duration_ms AS DOUBLE) AS duration_ms
        FROM rt LEFT JOIN fcur f USING (track_id) LEFT JOIN tcur t USING (track_id))"""

SELECT_FEATURES_SQL = f"WITH {_FEATURE_ROWS_SQL}\nSELECT * FROM sel"


def _z(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN stddev_pop({col}) OVER w = 0 THEN 0.0 "
            f"ELSE ({col} - avg({col}) OVER w) / stddev_pop({col}) OVER w END AS {col}")


_STANDARDIZED_SQL = (f"z AS (SELECT radar_name, track_id, {', '.join(_z(c) for c in MODEL_FEATURES)} "
                     "FROM sel WINDOW w AS (PARTITION BY radar_name))")

STANDARDIZE_SQL = f"WITH {_FEATURE_ROWS_SQL},\n{_STANDARDIZED_SQL}\nSELECT * FROM z"


def _squash_sql(col: str) -> str:
    return f"CASE WHEN abs(coalesce({col}, 0.0)) < 1.0 THEN 0.0 ELSE {col} END AS {col}"


MEAN_SQUASH_SQL = (f"WITH {_FEATURE_ROWS_SQL},\n{_STANDARDIZED_SQL}\n"
                   f"SELECT radar_name, track_id, {', '.join(_squash_sql(c) for c in MODEL_FEATURES)} FROM z")


def _mode_sql(col: str) -> str:
    return (f"m_{col} AS (SELECT radar_name, {col} AS v FROM sel WHERE {col} IS NOT NULL "
            f"GROUP BY radar_name, {col} QUALIFY row_number() OVER "
            f"(PARTITION BY radar_name ORDER BY count(*) DESC, {col}) = 1)")


IMPUTE_SQL = f"""WITH {_FEATURE_ROWS_SQL},
{", ".join(_mode_sql(c) for c in MODEL_FEATURES)}
SELECT 'constant' AS strategy, radar_name, track_id,
  {", ".join(f"coalesce({c}, 0.5) AS {c}" for c in MODEL_FEATURES)} FROM sel
UNION ALL
SELECT 'mean', radar_name, track_id,
  {", ".join(f"coalesce({c}, avg({c}) OVER (PARTITION BY radar_name)) AS {c}" for c in MODEL_FEATURES)} FROM sel
UNION ALL
SELECT 'most_frequent', sel.radar_name, track_id,
  {", ".join(f"coalesce(sel.{c}, m_{c}.v) AS {c}" for c in MODEL_FEATURES)} FROM sel
  {" ".join(f"LEFT JOIN m_{c} ON m_{c}.radar_name = sel.radar_name" for c in MODEL_FEATURES)}
"""


# Rank error of the approximate quartiles is about 1 / QUANTILE_ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000


def feature_spread_approx(spark: SparkSession, root: str,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """n, exact min and max, and approximate quartiles of each audio feature over the
    latest non-failed feature row of every track, in one pass over the catalog."""
    feats = cur.current_features(Landed(spark, root))
    aggs = []
    for f in AUDIO_FEATURES:
        x = F.col(f).cast("double")
        aggs += [F.count(x).alias(f"{f}__n"), F.min(x).alias(f"{f}__min"),
                 F.max(x).alias(f"{f}__max"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{f}__q")]
    wide = feats.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(
        F.lit(f).alias("feature"), F.col(f"{f}__n").alias("n"), F.col(f"{f}__min").alias("min"),
        F.col(f"{f}__q")[0].alias("q1"), F.col(f"{f}__q")[1].alias("median"),
        F.col(f"{f}__q")[2].alias("q3"), F.col(f"{f}__max").alias("max")) for f in AUDIO_FEATURES]))
    return wide.select(rows.alias("_r")).select("_r.*")
