import math
import random
import re
from collections import Counter

from stationclimate.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, most):
    texts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    texts = [(doc_id, counts) for doc_id, counts in texts if counts]
    total, holders = sum(c.total() for _, c in texts), Counter(t for _, c in texts for t in c)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(terms(text))
    rows = set()
    for item_id, wanted in asked.items():
        scores = []
        for doc_id, counts in texts:
            m = 50 + 50 * counts.total() * len(texts) // total
            score = sum(math.floor(1000 * math.log((2 * len(texts) + 2) / (2 * holders[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in wanted if t in counts)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:most], 1)}
    return rows


def test_equals_scoring_every_document(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "日本", "the", "THE"]
    pick = lambda n: " ".join(words[int(len(words) * draw.random() ** 2)] for _ in range(n))
    docs = [(i, pick(draw.choice([3, 20, 200]))) for i in range(900)]
    docs += [(2000 + i, docs[5][1]) for i in range(100)]
    docs += [(3000, None), (3001, ""), (3002, " -- "), (None, docs[7][1]), (7, docs[7][1]), (3003, "word " * 20_000)]
    items = [(i, pick(12)) for i in range(25)] + [(30, docs[5][1]), (31, None), (32, "?"), (None, "w1 w2"), (1, "w9")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id bigint, text string, score string").repartition(5)
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id bigint, text string, rank int")
    # Small tables and several passes, so that blocks are left out and results merge.
    for at_once in (1000, 12):
        got = search(table, queries, 20, at_once, table_size=20_000).collect()
        assert {tuple(r) for r in got} == brute_force(docs, items, 20)
        assert len(got) == len({tuple(r) for r in got})


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search(docs, queries.limit(0)).count() == 0
    assert search(docs.limit(0), queries).count() == 0
    # A term that every document has still counts.
    assert [tuple(r)[:3] for r in search(docs, queries).collect()] == [(1, 1, 1)]
