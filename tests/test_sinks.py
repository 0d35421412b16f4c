"""Tables that the sinks write, read back; reruns that change nothing; and the columns that scans read."""

import re
import tempfile
from pathlib import Path

import pytest

from cratedigger.operators import ingest, radar, tracks, upserts
from cratedigger.sources.current import current_albums, latest_snapshots
from cratedigger.sources.landed import Landed
from cratedigger.sources.store import TableStore


@pytest.fixture
def warehouse():
    return tempfile.mkdtemp(prefix="sinks-", dir="/tmp")


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job, tables", [
    (upserts.upsert_artists, ["artists"]),
    (upserts.upsert_tracks, ["tracks", "album_tracks"]),
    (upserts.link_artist_albums, ["artist_albums", "album_links"]),
    (upserts.deliver_playlists, ["playlist_contents", "created_playlists"]),
])
def test_rerun_changes_nothing(spark, odd, warehouse, job, tables):
    store = TableStore(spark, warehouse)
    first = rows(job(spark, odd, warehouse))
    written = [rows(store.read(t)) for t in tables]
    assert all(written[:1])
    assert rows(job(spark, odd, warehouse)) == first
    assert [rows(store.read(t)) for t in tables] == written
    assert all(store.version(t) in (2, None) for t in tables)


def test_rejected_artists_are_quarantined(spark, odd, warehouse):
    ingest.ingest_artists(spark, odd, warehouse)
    payloads = spark.read.parquet(f"{odd}/artist_payloads.parquet")
    found = TableStore(spark, warehouse).read("artist_quarantine")
    assert found.count() == payloads.where("popularity IS NULL OR popularity < 0 OR popularity > 100").count()


def test_linked_albums_are_flagged(spark, odd, warehouse):
    upserts.link_artist_albums(spark, odd, warehouse)
    links = TableStore(spark, warehouse).read("album_links")
    assert links.where("NOT added_to_artists OR added_to_artists IS NULL").count() == 0
    assert links.count() == Landed(spark, odd).album_payloads.select("album_id").distinct().count()


def test_deliveries_replace_whole_playlists(spark, warehouse):
    # Made-up playlists: one is replaced, one emptied, one left alone, one created.
    store = TableStore(spark, warehouse)
    form = "playlist_id string, position int, track_id string"
    names = spark.createDataFrame([("a",), ("b",), ("c",)], "playlist_id string")
    upserts.write_deliveries(store, names, spark.createDataFrame([("a", 0, "x"), ("a", 1, "y"), ("b", 0, "x"), ("c", 0, "z")], form), names)
    assert store.read("created_playlists").count() == 0
    upserts.write_deliveries(store, spark.createDataFrame([("a",), ("b",), ("d",)], "playlist_id string"),
                             spark.createDataFrame([("a", 0, "w"), ("d", 0, "v")], form), names)
    found = {tuple(r) for r in store.read("playlist_contents").select("playlist_id", "position", "track_id").collect()}
    assert found == {("a", 0, "w"), ("c", 0, "z"), ("d", 0, "v")}
    assert [r[0] for r in store.read("created_playlists").collect()] == ["d"]


def test_names_deliver_to_the_users_own_playlists(spark, odd, warehouse):
    # Made-up lists: for a known name, for another user's name and for an unknown one.
    store, landed = TableStore(spark, warehouse), Landed(spark, odd)
    owned = latest_snapshots(landed).where("name IS NOT NULL AND owner_id IS NOT NULL").orderBy("playlist_id").first()
    lists = [(owned.owner_id, owned.name, 0, "x"), (owned.owner_id, owned.name, 3, "x"), (owned.owner_id, owned.name, 2, "y"),
             ("nobody", owned.name, 0, "x"), (owned.owner_id, "no such playlist", 0, "x")]
    found = upserts.deliver_by_name(landed, store, spark.createDataFrame(lists, "user_id string, name string, position int, track_id string")).collect()
    assert [(r.user_id, r.name) for r in found] == [(owned.owner_id, owned.name)]
    contents = store.read("playlist_contents").select("playlist_id", "position", "track_id").collect()
    assert {tuple(r) for r in contents} == {(found[0].playlist_id, 0, "x"), (found[0].playlist_id, 1, "y")}
    assert store.read("created_playlists").count() == 0


def test_partitions_are_replaced_alone_and_finished_later(spark, warehouse):
    # Made-up table of days.
    store, form = TableStore(spark, warehouse), "day int, x string"
    store.replace("days", spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], form), "day", spark.range(1, 4).toDF("day"))
    kept = {p.name: p.stat().st_mtime_ns for p in Path(warehouse, "days", "current", "day=1").iterdir()}
    store.replace("days", spark.createDataFrame([(3, "d")], form), "day", spark.range(2, 4).toDF("day"))
    assert {(r.day, r.x) for r in store.read("days").collect()} == {(1, "a"), (3, "d")}
    assert {p.name: p.stat().st_mtime_ns for p in Path(warehouse, "days", "current", "day=1").iterdir()} == kept
    # A job that died while it moved rows: a partition is gone, its rows still stand aside.
    Path(warehouse, "days", "next", "_MOVED").unlink()
    Path(warehouse, "days", "current", "day=3").rename(Path(warehouse, "lost"))
    assert {(r.day, r.x) for r in store.read("days").collect()} == {(1, "a"), (3, "d")}


def test_albums_are_deleted_by_id(spark, odd):
    albums = current_albums(Landed(spark, odd))
    gone = albums.select("album_id").orderBy("album_id").limit(3)
    found = tracks.delete_albums(spark, odd, gone)
    assert found.count() == albums.count() - 3 and found.join(gone, "album_id").count() == 0


@pytest.mark.parametrize("query, table, columns", [
    (radar.albums_in_window, "album_payloads", {"album_id", "fetched_for_artist", "fetched_at", "release_date"}),
    (radar.eligible_tracks, "track_payloads", {"track_id", "album_id", "fetched_at"}),
])
def test_scans_read_only_used_columns(spark, odd, query, table, columns):
    plan = query(spark, odd)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]
    assert scans
    for line in scans:
        assert set(re.findall(r"(\w+)#\d+", line)) == columns
