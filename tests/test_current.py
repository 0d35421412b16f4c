"""Current-state views over landed payloads, on made-up rows."""

from cratedigger.sources import current as cur
from cratedigger.sources.landed import SCHEMAS, Landed


def test_tracks_of_listed_playlists_leave_other_items_where_they_are(spark):
    landed = Landed(spark, "unused")
    landed.replace("playlist_headers", spark.createDataFrame(
        [(p, s) for p in "abc" for s in ("s1", "s2")], "playlist_id string, snapshot_id string").selectExpr(
        "*", "timestamp'2024-01-01' AS collected_at"))
    items = [(p, s, i, t) for p in "abc" for s in ("s1", "s2") for i, t in enumerate([f"{p}{s}", f"{p}{s}", "shared", None])]
    landed.replace("playlist_items", spark.createDataFrame(items, "playlist_id string, snapshot_id string, position int, track_id string"))
    assert set(landed.playlist_items.columns) < {c.split()[0] for c in SCHEMAS["playlist_items"].split(", ")}
    listed = spark.createDataFrame([("a",), ("c",), ("c",), ("missing",), (None,)], "playlist_id string")
    found = cur.playlist_tracks(landed, only=listed)
    assert sorted(map(tuple, found.collect())) == [
        ("a", "s2", "as2"), ("a", "s2", "shared"), ("c", "s2", "cs2"), ("c", "s2", "shared")]
    everything = cur.playlist_tracks(landed)
    assert everything.count() == 6
    # The items meet the wanted snapshots before anything of them is shuffled.
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_gathered_tracks_are_current_and_need_no_further_shuffle(spark):
    # Made up: every track was fetched three times, under another name each time.
    fetches = spark.range(300).selectExpr(
        "concat('t', id % 100) AS track_id", "concat('album', id) AS album_id", "concat('name', id) AS name",
        "array(named_struct('id', concat('artist', id), 'name', 'x')) AS artists", "id AS duration_ms", "true AS explicit",
        "1 AS disc_number", "2 AS track_number", "timestamp_seconds(id) AS fetched_at")
    landed, kept = Landed(spark, "unused"), Landed(spark, "unused")
    landed.replace("track_payloads", fetches)
    with cur.gathered_tracks(landed) as tracks:
        name = tracks._jdf.queryExecution().analyzed().toString().split("current_tracks_")[1][:32]
        kept.replace("track_payloads", tracks)
        found = cur.current_tracks(kept)
        assert tracks.count() == 100
        assert sorted(found.collect()) == sorted(cur.current_tracks(landed).collect())
        wanted = spark.range(50).selectExpr("concat('t', id) AS track_id")
        plan = wanted.hint("merge").join(found, "track_id")._jdf.queryExecution().executedPlan().toString()
        # Only the wanted ids move.
        assert plan.count("Exchange") == 1
    assert not spark.catalog.tableExists(f"current_tracks_{name}")
