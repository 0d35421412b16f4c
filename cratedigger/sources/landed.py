"""Landed payload tables: fixed schemas and a reader.

Payloads arrive as one Parquet table per kind of fetch.  They are read with a
fixed schema so that a drifted file fails loudly instead of changing types, and
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CREDIT = "array<struct<id:string,name:string>>"
_FEATURES_DDL = ("danceability double, energy double, key int, loudness double, mode int, "
                 "speechiness double, acousticness double, instrumentalness double, "
                 "liveness double, valence double, tempo double, time_signature int")

SCHEMAS = {
    "artist_payloads": "artist_id string, name string, genres array<string>, popularity int, "
                       "followers struct<href:string,total:bigint>, fetched_at timestamp",
    "album_payloads": "album_id string, fetched_for_artist string, name string, album_type string, "
                      "album_group string, release_date string, release_date_precision string, "
                      f"artists {_CREDIT}, total_tracks int, fetched_at timestamp",
    "track_payloads": f"track_id string, album_id string, name string, artists {_CREDIT}, "
                      "duration_ms bigint, explicit boolean, disc_number int, track_number int, "
                      "fetched_at timestamp",
    "feature_payloads": f"track_id string, {_FEATURES_DDL}, fetched_at timestamp",
    "analysis_payloads": "track_id string, track struct<duration:double,loudness:double,tempo:double,"
                         "tempo_confidence:double,key:int,mode:int,time_signature:int>, "
                         "sections array<struct<start:double,duration:double,confidence:double,"
                         "loudness:double,tempo:double,key:int,mode:int>>, fetched_at timestamp",
    "playlist_headers": "playlist_id string, snapshot_id string, collected_at timestamp, name string, "
                        "description string, owner_id string, total_tracks int",
    "playlist_items": "playlist_id string, snapshot_id string, position int, track_id string, "
                      "is_local boolean, added_at timestamp",
    "radar_configs": "radar_name string, user_id string, great_targets string, good_targets string, "
                     "extra_playlists map<string,string>, extra_active boolean, "
                     "delivery_playlist string, rolling_good string, genre_filter array<string>, "
                     "blacklist string, audio_rules map<string,string>, artist_filter string, "
                     "model_name string, playlist_name_format string, created_at timestamp",
    "blacklist_entries": "name string, artist_id string, input_playlist string, blacklist_type string",
    "run_history": "run_id bigint, radar_name string, run_date date, start_date date, model string, "
                   "playlists array<string>, input_tracks array<string>, input_artists array<string>, "
                   "radar_artists array<string>, removed_artists array<string>, "
                   "radar_albums array<string>, eligible_tracks array<string>, "
                   "radar_tracks array<string>, removed_tracks array<string>, "
                   "radar_tracks_uid array<string>",
    "models": "model_name string, features array<string>, means array<double>, deviations array<double>, "
              "threshold double, centres array<array<double>>, registered_at timestamp",
}

# The twelve audio features of a feature payload, in payload order.
AUDIO_FEATURES = ["danceability", "energy", "key", "loudness", "mode", "speechiness",
                  "acousticness", "instrumentalness", "liveness", "valence", "tempo",
                  "time_signature"]


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


class Landed:
    """The landed tables under one root folder (one ``<name>.parquet`` each)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._cache[name] = reader.parquet(self.path(name))
        return self._cache[name]

    def replace(self, name: str, rows: DataFrame) -> None:
        """Let ``rows`` stand for the landed table from now on."""
        self._cache[name] = rows

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
