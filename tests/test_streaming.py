"""The streaming feature merge gives the batch answer for any arrival order and
batch split, and a restart from its checkpoint neither loses nor repeats rows."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq

from cratedigger.sources.current import current_tracks
from cratedigger.sources.landed import Landed
from cratedigger.sources.store import TableStore
from cratedigger.streaming import features as fs
from cratedigger.streaming import releases
from tests.oracle import assert_same


def land(rows, folder: str, parts: list[np.ndarray], start: int = 0):
    os.makedirs(folder, exist_ok=True)
    for i, idx in enumerate(parts):
        pq.write_table(rows.take(idx), os.path.join(folder, f"part-{start + i:04d}.parquet"))


def folders(table: str) -> list[str]:
    return sorted(os.listdir(os.path.join(table, fs.TRACKS_TABLE, "current")))


def run(spark, landing, warehouse, ckpt, files=None):
    query = fs.start_feature_merge(spark, landing, warehouse, ckpt, max_files_per_trigger=files)
    query.awaitTermination()
    assert query.exception() is None


def test_restart_and_arrival_order(spark, odd):
    rows = pq.read_table(os.path.join(odd, "feature_payloads.parquet"))
    # Late arrivals: rows land in a shuffled order, older fetches after newer ones.
    order = np.random.default_rng(7).permutation(rows.num_rows)
    parts = np.array_split(order, 4)
    work = tempfile.mkdtemp(prefix="feature-stream-", dir="/tmp")
    landing, warehouse, ckpt = (os.path.join(work, n) for n in ("landing", "warehouse", "ckpt"))
    store, tracks = TableStore(spark, warehouse), current_tracks(Landed(spark, odd))
    fs.create_tracks(store, tracks)

    land(rows, landing, parts[:2])
    run(spark, landing, warehouse, ckpt, 1)
    before = folders(warehouse)
    land(rows, landing, parts[2:], start=2)
    run(spark, landing, warehouse, ckpt, 1)
    assert_same(fs.track_features(store), odd, fs.PAYLOAD_STREAM_INGEST_SQL)
    assert folders(warehouse) == before
    # Tracks without features stay, and those that only payloads name are added.
    named = tracks.select("track_id").union(Landed(spark, odd).feature_payloads.select("track_id")).distinct()
    assert store.read(fs.TRACKS_TABLE).count() == named.count()

    # All rows once more, as after a lost checkpoint, change nothing.
    run(spark, landing, warehouse, ckpt + "-new")
    assert_same(fs.track_features(store), odd, fs.PAYLOAD_STREAM_INGEST_SQL)


def test_release_watch_in_any_order_and_after_a_restart(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "album_payloads.parquet"))
    parts = np.array_split(np.random.default_rng(3).permutation(rows.num_rows), 3)
    work = tempfile.mkdtemp(prefix="release-watch-", dir="/tmp")
    landing, warehouse, ckpt = (os.path.join(work, n) for n in ("landing", "warehouse", "ckpt"))
    followed = releases.followed_artists(Landed(spark, sf001))
    for checkpoint, landed, start in ((ckpt, parts[:2], 0), (ckpt, parts[2:], 2), (ckpt + "-lost", [], 3)):
        land(rows, landing, landed, start)
        query = releases.start_release_watch(spark, landing, followed, warehouse, checkpoint, 1)
        query.awaitTermination()
        assert query.exception() is None
    found = TableStore(spark, warehouse).read(releases.RELEASES_TABLE).drop("bucket")
    assert_same(found, sf001, releases.RELEASE_WATCH_SQL)
