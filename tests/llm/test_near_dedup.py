"""Near-duplicate classes against comparing every pair of documents."""

import random
import re
from collections import Counter

import numpy as np
from stationclimate.llm import near_dedup, textarrays


def _shingles(text):
    words = re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", (text or "").lower())
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def _classes(documents, least=0.8):
    root = {i: i for i, _ in documents}
    sets = {i: _shingles(t) for i, t in documents}
    for _ in documents:
        for a in sets:
            for b in sets:
                common = sum((sets[a] & sets[b]).values())
                total = sum(sets[a].values()) + sum(sets[b].values()) - common
                if common and common >= least * total:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_classes_equal_a_comparison_of_all_pairs(spark):
    random.seed(4)
    documents = []
    for group in range(6):
        words = [f"w{random.randrange(500)}" for _ in range(120)]
        for _ in range(8):
            changed = list(words)
            for _ in range(random.randrange(6)):
                changed[random.randrange(len(changed))] = f"n{random.randrange(500)}"
            documents.append((len(documents), " ".join(changed)))
    frame = spark.createDataFrame(documents, "doc_id bigint, text string")
    assert dict(near_dedup.near_duplicates(frame).collect()) == _classes(documents)


def test_signatures_estimate_weighted_similarity():
    shingles = textarrays.mix(np.arange(1, 301, dtype=np.uint64))
    a, b = np.arange(300) % 7, np.arange(300) % 5
    both = np.r_[np.repeat(shingles, a), np.repeat(shingles, b)]
    found = near_dedup.signatures(both, np.array([0, a.sum(), a.sum() + b.sum()]), 4000)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((found[0] == found[1]).mean() - expected) < 0.04


def test_odd_documents(odd_documents, no_documents):
    classes = near_dedup.near_duplicates(odd_documents).collect()
    assert len(classes) == odd_documents.count()
    found = dict(classes)
    assert found[1] == found[2] == 0
    assert all(found[i] == i for i in (3, 4, 5, 6, 7, 8))
    kept = near_dedup.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert not {1, 2} & {r.doc_id for r in kept.collect()}
    assert near_dedup.near_duplicates(no_documents).count() == 0


def test_dropping_keeps_columns_of_any_name_and_rows_without_an_id(spark):
    text = "one text of more than five words that stands here twice"
    docs = spark.createDataFrame([(1, text, 7), (2, text, 7), (None, text, 7), (1, text, 7), (3, "another text", 7)],
                                 "doc_id int, text string, copy_id int")
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 1, 3]
