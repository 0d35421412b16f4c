"""The whole corpus pipeline on documents with columns of many names, each stage against a plain version."""

from collections import Counter

import numpy as np

import corpus_pipeline
from cratedigger.llm.tokenizer import Tokenizer

QUESTION = "which river runs through the old town where seven bridges were built by a blind mason long ago"


def test_stages_keep_documents_as_they_are(spark, tmp_path):
    # Made up: own texts of 30 words, one of them with a near copy, one with a passage of the benchmark, and texts without letters.
    texts = [" ".join(f"w{(i * 37 + k * k) % 997}" for k in range(30)) for i in range(40)]
    texts += [texts[3] + " more", "so " + QUESTION + " indeed", "12 34", None, ""]
    rows = [(i, text, "en", f"s{i % 2}", 99.5, "mine", 7, "c", i, {"x": 1}) for i, text in enumerate(texts)]
    schema = ("doc_id long, text string, lang string, source string, score double, lang_pred string, copies int, copy string, "
              "mix_id long, document map<string,int>")
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {i for i, text in enumerate(texts) if text and any(c.isalpha() for c in text)}
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:-1], (set(), {40}, {41}, None), strict=True):
        docs = stage(spark, docs, str(tmp_path))
        found = Counter(r.doc_id for r in docs.collect())
        assert docs.columns == spark.read.parquet(f"{tmp_path}/documents.parquet").columns
        assert all(tuple(r) == rows[r.doc_id] for r in docs.collect()), name
        if gone is None:
            assert set(found) <= left and max(found.values()) <= 3
            sizes = {s: sum(len(texts[i].split()) * n for i, n in found.items() if i % 2 == s) for s in (0, 1)}
            assert abs(2 * sizes[0] - sizes[1]) <= 60
        else:
            left -= gone
            assert found == Counter(left), name
    tokenizer, kept = Tokenizer.from_file(), []
    for row in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect():
        ids = np.frombuffer(row.input_ids, "<u2")
        kept += [tokenizer.decode(ids[a:b - 1].tolist()) for a, b in zip(row.cu_seqlens, row.cu_seqlens[1:])]
    assert Counter(kept) == Counter(r.text for r in docs.collect())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= 1
