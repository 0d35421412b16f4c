"""Token alignment against a plain version that compares every two tokens of a text."""

import hashlib
import os
from bisect import bisect_left
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from cratedigger.llm.token_alignment import alignment_statistics, token_alignments
from cratedigger.llm.word_coder import TokenizerFile, byte_signs

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def files():
    return [TokenizerFile.read(name) for name in FILES]


@pytest.fixture(scope="module")
def plain():
    """For a text, the (id, start, end) of its tokens by each tokenizer, or none if they don't spell a blank and the text."""
    folder, signs = os.environ["TOKENIZER_DIR"], byte_signs()
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, FILES[0]))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, FILES[1]))

    def placed(pieces, text):
        spans, at = [], 0
        for name, piece in pieces:
            spans.append((name, at, at + len(piece)))
            at += len(piece)
        return spans if b"".join(piece for _, piece in pieces) == text else None

    def tokens(text):
        if not text:
            return [], []
        whole = f" {text}".encode()
        left = placed([(i, bytes(signs[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids], whole)
        right = placed([(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                        for i in b.encode(text)], whole)
        return (left, right) if left is not None and right is not None else ([], [])
    return tokens


def test_statistics_match_all_pairs_of_tokens(spark, odd, docs, files, plain):
    # Made up: special tokens in a text, a sign that pieces can't give back, blanks at the end, bytes outside the vocabulary.
    more = spark.createDataFrame([(900001, "</s><|endoftext|> it's  \n\n ok  "), (900002, "a ▁ b"), (900003, " "), (900004, "ẞ\U0001f9ff\0x　 y\x1c")],
                                 "doc_id long, text string")
    table = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").unionAll(more).unionAll(docs.select("doc_id", "text"))
    texts = [(r.doc_id, r.text) for r in table.collect()]
    found = {}
    pairs = Counter()
    for _, text in texts:
        found[text] = found.get(text) or plain(text)
        pairs.update(set(linked(*found[text])))
    best = {}
    for (i, _), n in pairs.items():
        best[i] = max(best.get(i, 0), n)
    expected = Counter()
    for name, text in texts:
        a, b = found[text]
        links = linked(a, b)
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [([], []) for _ in cuts]
        for side, tokens in enumerate((a, b)):
            for i, _, end in tokens:
                groups[bisect_left(cuts, end)][side].append(str(i))
        text = ";".join("|".join(map(",".join, group)) for group in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        expected[name, len(a), len(b), len(cuts), len(links), digest, sum(pairs[k] == best[k[0]] for k in links), sum(pairs[k] for k in links)] += 1
    rows = Counter(tuple(r) for r in alignment_statistics(table, *files).collect())
    assert rows == expected


def linked(a, b):
    """The id pair of every overlap, one for each two tokens."""
    links, j = [], 0
    for i, start, end in a:
        while b[j][2] <= start:
            j += 1
        k = j
        while k < len(b) and b[k][1] < end:
            links.append((i, b[k][0]))
            k += 1
    return links


def test_alignment_lists_give_tokens_and_links(docs, nothing, files, plain):
    for row in token_alignments(docs.where("doc_id <> 7"), *files).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        a, b = plain(row.text)
        assert (row.a_ids, row.b_ids) == ([i for i, *_ in a], [i for i, *_ in b])
        assert [(row.a_ids[i], row.b_ids[k]) for i, k in zip(row.linked_a, row.linked_b)] == linked(a, b)
        ends = [{end for (*_, end), g, after in zip(side, groups, [*groups[1:], None]) if g != after}
                for side, groups in ((a, row.a_groups), (b, row.b_groups))]
        assert ends[0] == ends[1] == {end for *_, end in a} & {end for *_, end in b}
    assert token_alignments(nothing, *files).count() == alignment_statistics(nothing, *files).count() == 0


def test_very_long_runs_are_aligned(spark, files):
    # Made up: runs that break recursive tokenizers.
    texts = spark.createDataFrame([(i, sign * 2_000_000) for i, sign in enumerate(" a!\n")], "doc_id long, text string")
    found = {r.doc_id: r for r in alignment_statistics(texts, *files).collect()}
    assert all(found[i].n_groups > 0 and found[i].n_links == found[i].n_a + found[i].n_b - found[i].n_groups for i in range(4))
