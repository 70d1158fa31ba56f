"""Repeated lines against the edit distance of all pairs of lines."""

import random

import pytest
from stationclimate.llm import line_dedup


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _edited(text, edits):
    text = list(text)
    for _ in range(edits):
        at = random.randrange(len(text))
        text[at:at + random.randrange(2)] = random.choice(["", "a", "é"])
    return "".join(text).strip()


def _expected(documents, edits, min_chars):
    """Repeated lines by comparing all pairs of different lines and following every link."""
    lines = [(i, n, x) for i, t in documents for n, x in enumerate(t.split("\n")) if len(x) >= min_chars]
    first = {}
    for i, n, x in lines:
        first.setdefault(x, (i, n))
    root = dict(first)
    links = [(x, y) for x in first for y in first if x < y and _distance(x, y) <= edits]
    while any(root[x] != root[y] for x, y in links):
        for x, y in links:
            root[x] = root[y] = min(root[x], root[y])
    return {(i, n): root[x][0] for i, n, x in lines if root[x] < (i, n)}


def _found(spark, documents, edits, min_chars):
    frame = spark.createDataFrame(documents, "doc_id bigint, text string")
    return {(r.doc_id, r.line_no): r.like_doc_id for r in line_dedup.repeated_lines(frame, edits, min_chars).collect()}


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines_equal_a_comparison_of_all_lines(spark, edits):
    random.seed(edits)
    base = ["".join(random.choice("abcde ") for _ in range(12)).strip() for _ in range(8)]
    documents = [(i, "\n".join(_edited(random.choice(base), random.randrange(4)) for _ in range(4)))
                 for i in range(60)]
    assert _found(spark, documents, edits, 6) == _expected(documents, edits, 6)


def test_many_variants_of_one_line(spark):
    random.seed(3)
    base = "".join(random.choice("abcdefghij ") for _ in range(60)).strip()
    documents = [(i, _edited(base, random.randrange(7))) for i in range(300)]
    assert _found(spark, documents, 2, 40) == _expected(documents, 2, 40)


def test_documents_without_an_id_or_with_a_shared_one(spark):
    line, other = "a line that stands in several of these invented documents", "a quite different line under the same id"
    rows = [(None, line), (2, line), (3, line), (3, other), (None, f"{line}\n{other}")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = line_dedup.drop_repeated_lines(frame).collect()
    assert sorted(left, key=str) == sorted([r for r in frame.collect() if r != (3, line)], key=str)


def test_short_lines_repeat_where_they_are_equal(spark):
    texts = ["All rights reserved.\n}\none", " All rights reserved.\n}\ntwo", "All rights reserved!\n}\n3", "3\n\n"]
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    found = {(r.doc_id, r.line_no, r.like_doc_id) for r in line_dedup.repeated_lines(frame).collect()}
    assert found == {(1, 0, 0), (3, 0, 2)}


def test_classes_join_all_documents_with_like_lines(spark, tmp_path):
    first, other = "the first line of a text that others take over", "another line that has nothing in common with it"
    near = first.replace("text", "test")
    texts = {1: first, 3: near, 5: near, 9: other, 11: f"{near}\nnew\n{other}", 12: "alone"}
    spark.createDataFrame([*texts.items()], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in line_dedup.document_repeated_lines(spark, str(tmp_path)).collect()}
    assert {i: r.class_id for i, r in found.items()} == {1: 1, 3: 1, 5: 1, 9: 1, 11: 1, 12: 12}
    assert (found[11].repeated_lines, found[11].like_doc_ids) == ([0, 2], [1, 9])


def test_odd_documents(odd_documents, no_documents):
    left = line_dedup.drop_repeated_lines(odd_documents)
    assert left.columns == odd_documents.columns
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts[12] == "last line" and 1 not in texts and texts[3] is None and texts[4] == ""
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0
