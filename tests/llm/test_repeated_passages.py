import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from stationclimate.llm import repeated_passages
from stationclimate.llm import textarrays as ta
from stationclimate.llm.repeated_passages import common_prefixes, drop_repeated_passages
from stationclimate.llm.suffix_array import suffix_array


def brute_force(texts, length):
    found = []
    seen = Counter(t[i: i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i: i + length]] > 1:
                gone[i: i + length] = [True] * length
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        found.append((len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g)))
    return found


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=80), st.integers(2, 5))
def test_suffix_array_is_sorted(symbols, spread):
    text = np.array([*[s * spread for s in symbols], 0], np.uint8)
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tobytes())
    shared = common_prefixes(text, order, np.array([0]), len(text) + 8)
    for x, y in zip(order[:-1], order[1:]):
        a, b = text[x:], text[y:]
        assert shared[y] == next(i for i in range(len(text)) if a[i] != b[i])


def texts_with_shared_passages():
    """Invented texts that share passages of many lengths, with small changes, odd rows and a very common ending."""
    draw = random.Random(2)
    words = [f"{a}{b}" for a in ("ha", "no", "ri", "é", "日") for b in ("to", "lum", "s", "")]
    write = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passages, common = [write(draw.randint(5, 80)) for _ in range(20)], write(30)
    texts = [" ".join(draw.choice(passages) if draw.random() < 0.3 else write(draw.randint(1, 40)) for _ in range(8))
             for _ in range(120)]
    texts += [write(20) + common for _ in range(60)]
    texts += [texts[3], texts[3], texts[4][:-3] + "x", None, "", "short", "a" * 500, "ab " * 300, "a" * 60]
    return texts


@pytest.mark.parametrize("length", [50, 200, 7])
def test_equals_counting_every_string(spark, length):
    texts = texts_with_shared_passages()
    rows = [(i if i % 50 else None, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start int").repartition(3)
    got = drop_repeated_passages(docs, length).collect()
    want = brute_force([(t or "").encode() for t in texts], length)
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got], key=key) == sorted(
        [(row[0], *found) for row, found in zip(rows, want)], key=key)


def test_anchors_with_very_many_stretches_are_counted_string_by_string(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MAX_STRETCHES", 3)
    texts = texts_with_shared_passages()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_passages(docs, 50).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force([(t or "").encode() for t in texts], 50)


@pytest.mark.parametrize("n", [0, 31, 32, 33, 500])
def test_hashes_of_windows_are_those_of_spans(n):
    data = np.frombuffer(random.Random(n).randbytes(n), np.uint8)
    starts = np.arange(max(n - 31, 0))
    assert ta.window_hashes(data, 32).tolist() == ta.span_hashes(data, starts, starts + 32).tolist()


def test_only_stretches_that_can_share_a_string_are_sorted(spark):
    draw = random.Random(5)
    write = lambda n: bytes(draw.choices(b"abcdefgh ", k=n))
    anchor, before, after = write(32), write(30), write(40)
    hashed = int(ta.span_hashes(np.frombuffer(anchor, np.uint8), np.array([0]), np.array([32])).view(np.int64)[0])
    # Invented stretches; strings of 100 bytes lie around the anchor with at least 34 bytes on one side.
    alike = [write(68) + anchor + write(10), before + anchor + after, write(60) + before + anchor + write(5), write(9) + anchor + after + write(20),
             write(50) + anchor + after[:20] + write(40)]
    data, bounds = np.frombuffer(b"".join(alike), np.uint8), np.append(0, np.cumsum([len(x) for x in alike]))
    assert repeated_passages._may_repeat(data, bounds, np.full(5, hashed), 100).tolist() == [False, True, False, True, False]


def test_very_long_texts(spark):
    draw = random.Random(8)
    # More than one piece of a text; the passage stands where two pieces meet.
    long = "".join(draw.choices("abcdefgh ", k=4 << 20))
    at = (4 << 20) - 150
    docs = spark.createDataFrame([(1, long + "tail " * 3), (2, long[at: at + 150] + "tail " * 3 + "!" * 40), (3, "word " * 1_000_000)],
                                 "doc_id bigint, text string")
    got = {r.doc_id: r for r in drop_repeated_passages(docs, 160).collect()}
    assert (got[1].n_removed, got[1].n_spans) == (165, 1) and bytes(got[1].kept) == long[:at].encode()
    assert (got[2].n_removed, bytes(got[2].kept)) == (165, b"!" * 40)
    assert got[3].n_removed == 5_000_000


def test_empty_table(spark, no_documents):
    assert drop_repeated_passages(no_documents).count() == 0
