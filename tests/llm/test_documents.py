"""The document operators on rows with known results, against plain versions, and on empty tables."""

import math
import os
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from cratedigger.llm import decontamination, exact_duplicates, language, near_duplicates, packing, source_mix, superminhash, text_scores
from cratedigger.llm.tokenizer import Tokenizer
from tests.oracle import assert_same


def words(text):
    return (text or "").encode().lower().split()


def shingles(text):
    found = words(text)
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_exact_groups_match_sql(spark, odd):
    assert_same(exact_duplicates.document_groups(spark, odd), odd, exact_duplicates.DOCUMENT_GROUPS_SQL)


def test_exact_groups_of_odd_rows(docs, nothing):
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates.exact_duplicates(docs).collect()}
    assert found[4] == found[5] == found[6] == (6, 3)
    assert found[8] == (8, 2) and found[1] == (1, 1)
    assert exact_duplicates.exact_duplicates(nothing).count() == 0


def test_near_duplicates_match_all_pairs(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id < 300")
    sets = {r.doc_id: shingles(r.text) for r in documents.collect()}
    component = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    found = near_duplicates.near_duplicates(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), c, c == i) for i, c in component.items()}


def test_near_duplicates_of_odd_rows(docs, nothing):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert found[2].component_id == found[3].component_id == 1 and not found[2].kept
    assert found[4].kept and found[4].n_shingles == 0 and found[7].n_shingles == 1
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_signatures_estimate_similarity():
    left, right = np.arange(1000, dtype=np.uint64), np.arange(200, 1200, dtype=np.uint64)
    a, b = superminhash.signatures(np.concatenate([left, right]), np.array([0, 1000, 2000]), 512)
    assert abs((a == b).mean() - 800 / 1200) < 0.08


def test_passages_survive_changed_words(spark, docs, nothing):
    benchmark = spark.createDataFrame([(1, "far away " + docs.first().text), (2, None), (3, "the old")], "item_id long, text string")
    found = {r.doc_id: r.words for r in decontamination.find_passages(docs, benchmark).collect()}
    assert set(found) == {1, 2, 3, 10} and found[1] == 22
    assert decontamination.find_passages(nothing, benchmark).count() == 0
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, sf001, docs):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.document_model(documents)
    test = documents.where(language.held_out(F.col("doc_id"), 4, 2))
    right = language.predict_languages(test, model).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(docs, model).collect()}
    assert all(found[i] == ("und", 0) for i in (4, 5, 6, 9)) and found[8][0] == "de"
    unknown = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.predict_languages(docs, unknown).collect()} == {"und"}


def test_language_sample_holds_different_texts(spark):
    # Made up: every text stands there 40 times.
    texts = spark.range(2000).selectExpr("concat('text ', id % 50) AS text", "if(id % 2 = 0, 'en', 'de') AS lang")
    found = language.language_sample(texts, 20).collect()
    assert len(found) == len(set(found)) == 40 and Counter(r.lang for r in found) == {"en": 20, "de": 20}


def test_unlabelled_documents_are_kept(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 7, 8, 8, 10] and kept.columns == docs.columns


def test_long_texts_without_letters_have_no_language():
    model = language.LanguageModel(np.zeros((language.FEATURES, 1), np.float32), np.zeros(1), [["en"]], [])
    signs = ["\u2605" * 14, "\U0001f600" * 50, "\u0663" * 20, "\u2500" * 80 + "\n" + "12 " * 90, None, ""]
    names, scores = language.identify(pa.array([*signs, "\u2500" * 80 + "a", "\u00e9"]), model)
    assert names == ["und"] * 6 + ["en"] * 2 and scores.tolist() == [0] * 6 + [1] * 2


def test_mix_meets_targets(docs, nothing):
    found = source_mix.mix_sources(docs).collect()
    assert all(r.taken <= 3 * r["size"] for r in found)
    total = sum(r["size"] for r in found)
    targets = {r.source: (r.target, r.source_size) for r in found}
    assert math.isclose(sum(t for t, _ in targets.values()), total)
    assert math.isclose(targets["a"][0], 3 * targets["a"][1]) and math.isclose(targets["b"][0], 3 * targets["b"][1])
    assert source_mix.mix_sources(nothing).count() == 0


def test_mix_takes_its_targets_beside_a_very_long_document(spark):
    # Made up: in each source one document holds a third of all words, and one id stands in two rows.
    rows = [(1000 * k + i, "w " * (3000 if i == 0 else 1 + i * 7 % 59), f"s{k:02}") for k in range(24) for i in range(200)]
    rows += [(1000 * k + 5, "w " * 40, f"s{k:02}") for k in range(24)]
    found = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), (1, 2, 5)).collect()
    taken, target, copies = Counter(), {}, {}
    for r in found:
        taken[r.source] += r.taken
        target[r.source] = r.target
        copies.setdefault(r.doc_id, set()).add(r.copies)
    assert len(target) == 24 and all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)
    assert all(len(c) == 1 for c in copies.values())


def test_mix_takes_documents_by_their_odds(spark):
    # Made up: 400 sources of 20 equal documents each, half of them with four times the odds.
    rows = [(20 * k + i, "w w w", f"s{k:03}", 4.0 if i % 2 else 1.0) for k in range(400) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality double")
    found = source_mix.mix_sources(docs, (1, 2), favour_column="quality").collect()
    for weight in (0, 1):
        share, drawn = (2 / 3, 1 / 3)[weight], Counter()
        for r in found:
            if int(r.source[1:]) % 2 == weight:
                drawn[r.doc_id % 2] += r.copies - weight
        # The odds that let both kinds together take their share of the documents.
        level = next(x / 1000 for x in range(1, 10000) if x / (1000 + x) + 4 * x / (1000 + 4 * x) >= 2 * share)
        assert math.isclose(drawn[0] / 2000, level / (1 + level), abs_tol=0.04)
        assert math.isclose(drawn[1] / 2000, 4 * level / (1 + 4 * level), abs_tol=0.04)


def test_packed_rows_give_documents_back(docs, nothing):
    tokenizer, parts, held = Tokenizer.from_file(), Counter(), {}
    for row in packing.pack_documents(docs, tokenizer, row_tokens=64).collect():
        ids, places = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(places) == 64
        for name, offset, start, end in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            assert places[start:end].tolist() == list(range(end - start))
            parts[name] += offset == 0
            held.setdefault(name, {})[offset] = ids[start:end].tolist()
    for row in docs.collect():
        ids = [i for offset in sorted(held[row.doc_id]) for i in held[row.doc_id][offset]]
        assert tokenizer.decode(ids[:-1]) == (row.text or "") and ids[-1] == tokenizer.size
    assert parts[8] == 2
    assert packing.pack_documents(nothing, tokenizer).count() == 0


def test_best_fit_takes_the_fullest_row():
    rows, places, count = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert count == 2 and rows.tolist() == [0, 1, 0, 1, 1] and places.tolist() == [0, 0, 6, 5, 8]


def test_scores_match_counts_and_beat_them(spark, sf001, docs, nothing):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = {r.doc_id: r for r in text_scores.score_texts(documents, F.col("doc_id") % 5 != 1).collect()}
    texts = {r.doc_id: [*words(r.text), "end"] for r in documents.collect()}
    counts = Counter(w for i, text in texts.items() if i % 5 != 1 for w in text)
    total, distinct = sum(counts.values()), len(counts)
    for i, text in texts.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in text)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(text), sum(w in counts for w in text), total)
    odd = text_scores.score_texts(docs, F.lit(True)).collect()
    assert len(odd) == docs.count() and all(r.score < 0 for r in odd)
    assert text_scores.score_texts(nothing, F.lit(True)).count() == 0
    assert text_scores.score_texts(docs, F.lit(False)).where("score < 0").count() == docs.count()


def test_scores_use_rare_contexts_of_a_large_corpus(spark):
    from cratedigger.llm import ppm
    from cratedigger.llm.words import split_words
    # Made up: beside six million bytes of one word, a few texts stand once or twice.
    rare = ["seven old owls watch", "a grey owl watches the river", "seven old owls wait", "zebra", None]
    texts = ["word " * 60_000] * 20 + rare
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in text_scores.score_texts(rows, F.col("doc_id") != 22).collect()}
    learnt = ppm.text_grams(split_words(pa.array([t for i, t in enumerate(texts) if i != 22])))[0]
    trie = ppm.build_trie(*text_scores.levels(*np.unique(learnt, return_counts=True), range(1, ppm.ORDER + 2)))
    for i, text in enumerate(texts):
        assert math.isclose(found[i], trie.score(ppm.text_grams(split_words(pa.array([text], pa.string())))[0]).sum(), rel_tol=1e-6)


def test_trie_probabilities_sum_to_one():
    from cratedigger.llm import ppm
    from cratedigger.llm.words import split_words
    grams, counts = np.unique(ppm.text_grams(split_words(pa.array(["abra cadabra abracadabra", "a bad cab"])))[0], return_counts=True)

    def summed(keys):
        found, places = np.unique(np.concatenate(keys), return_inverse=True)
        return found, np.bincount(places, np.tile(counts, len(keys)))

    trie = ppm.build_trie(*summed([ppm.suffix(grams, k) for k in range(1, ppm.ORDER + 2)]),
                          *summed([ppm.context(grams, k) for k in range(ppm.ORDER + 1)]))
    for gram in [*grams[:20], np.uint64(0x7A7A7A7A7A7A7A)]:
        after = (gram & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        assert math.isclose((10 ** trie.score(after)).sum(), 1, rel_tol=1e-6)
