"""Removal of repeated passages against a plain version that keeps every string of all documents."""

from collections import Counter

from pyspark.sql import functions as F

from cratedigger.llm import repeated_bytes


def plain_remains(rows, width):
    """Counter of (id, size, spans, kept bytes)."""
    least = {}
    place = {None: float("inf")}
    for name, text in rows:
        for i in range(len(text) - width + 1):
            part = text[i: i + width]
            least[part] = min(least.get(part, float("inf")), place.get(name, name))
    out = Counter()
    for name, text in rows:
        covered = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if least[text[i: i + width]] < place.get(name, name):
                covered[i: i + width] = b"\1" * width
        edges = [i for i in range(len(text) + 1) if (i < len(text) and covered[i]) != (i > 0 and covered[i - 1])]
        out[name, len(text), tuple(zip(edges[::2], edges[1::2])), bytes(b for b, gone in zip(text, covered) if not gone)] += 1
    return out


def check(docs, width=50):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    found = repeated_bytes.remove_repeated_bytes(docs, width=width).collect()
    assert Counter((r.doc_id, r.n_bytes, tuple(zip(r.starts, r.ends)), bytes(r.kept)) for r in found) == plain_remains(rows, width)


def test_removal_matches_plain_version(spark, odd, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(repeated_bytes, "BUCKET_BYTES", 30_000)
    check(spark.read.parquet(f"{odd}/documents.parquet").where(F.length("text").isNull() | (F.length("text") < 4000)).limit(400).cache())


def test_removal_of_odd_rows(spark, docs, nothing):
    # Made up: texts of exactly 49, 50 and 51 bytes, one cut inside a letter of two bytes, and one without an id.
    base = "".join(chr(97 + i * i % 23) for i in range(60))
    more = [(20, base[:49]), (21, base[:50]), (22, base[:51]), (23, base[:50]), (24, "é" * 40), (25, "xé" + "é" * 40), (-3, base[5:]), (None, base), (None, base)]
    check(docs.select("doc_id", "text").unionAll(spark.createDataFrame(more, "doc_id long, text string")).repartition(5).cache())
    check(docs, 29)
    assert repeated_bytes.remove_repeated_bytes(nothing).count() == 0


def test_cover_has_every_distance():
    period, cover = repeated_bytes.PERIOD, repeated_bytes.COVER
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
