"""Rows that fail validation, and analyses with missing parts."""

import json
import os

from cratedigger.operators.ingest import ingest_analysis
from cratedigger.plans.catalog import track_quarantine, valid_track_rows


def test_quarantine_holds_exactly_the_bad_rows(spark, sf001):
    payloads = spark.read.parquet(os.path.join(sf001, "track_payloads.parquet"))
    assert track_quarantine(payloads).count() == 0
    # Made up: null and empty ids.
    rows = spark.createDataFrame([("t", "a", None), (None, "a", "x"), ("t", None, "x"), ("", "a", None), ("t", "", "x")],
                                 "track_id string, album_id string, name string")
    assert track_quarantine(rows).count() == 4 and valid_track_rows(rows).count() == 1


def test_analysis_json_has_both_keys(spark, odd):
    found = [r.analysis for r in ingest_analysis(spark, odd).where("ok").collect()]
    assert found and all({"track", "sections"} <= set(json.loads(text)) for text in found)
