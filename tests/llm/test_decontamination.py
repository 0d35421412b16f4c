"""Benchmark passages against a plain comparison of every stretch of words."""

import random

import pytest

from cratedigger.llm.decontamination import find_passages


def longest_stretch(text, item):
    """Length and equal words of the longest stretch, at any place in both, of which four words in five are equal."""
    best = (0, 0)
    for shift in range(-len(item), len(text)):
        places = range(max(0, -shift), min(len(item), len(text) - shift))
        equal = [item[i] == text[i + shift] for i in places]
        for start in range(len(equal)):
            for end in range(start + 1, len(equal) + 1):
                same = sum(equal[start:end])
                if 5 * same >= 4 * (end - start):
                    best = max(best, (end - start, same))
    return best


@pytest.fixture(scope="module")
def planted(spark):
    """Items of 1 to 24 words, and for each length documents that hold one with some of its words changed. All made up."""
    draw = random.Random(5)
    items, texts = {}, {}
    for length in range(1, 25):
        for changes in range(length // 5 + 1):
            for _ in range(6):
                number = len(items)
                item = [f"w{number}x{i}" for i in range(length)]
                copy = list(item)
                for place in draw.sample(range(length), changes):
                    copy[place] = "other"
                items[number], texts[number] = item, ["so", "it", "said", *copy, "and", "went", "on"]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join(text).upper()) for i, text in texts.items()], "doc_id long, text string")
    found = {r.doc_id: r for r in find_passages(docs, benchmark).collect()}
    return items, texts, found


def test_passages_equal_a_plain_comparison(planted):
    items, texts, found = planted
    assert all(r.item_id == i for i, r in found.items())
    wanted = {}
    for i, item in items.items():
        words, equal = longest_stretch(texts[i], item)
        if len(item) >= 5 and words >= min(13, len(item)) and (len(item) >= 9 or equal == len(item)):
            wanted[i] = (words, equal)
    assert all((r.words, r.equal_words) == wanted[i] for i, r in found.items())
    missed = [len(items[i]) for i in wanted if i not in found]
    assert all(length >= 16 for length in missed) and len(missed) < 0.03 * len(wanted)


def test_short_items_must_be_unchanged(planted):
    items, texts, found = planted
    for i, item in items.items():
        if len(item) < 9:
            assert (i in found) == (len(item) >= 5 and "other" not in texts[i])
