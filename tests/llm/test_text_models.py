"""Language, quality and repetition on held-out text, and repetition against plain counting."""

import math
import os
import random
import re

from pyspark.sql import functions as F
from stationclimate.llm import language_mix, repetition_rules


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language_mix.document_languages(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_a_mixed_text_has_both_languages(spark):
    random.seed(1)
    words = {"aa": ["bada", "gaba", "daga"], "bb": ["xiqi", "wixi", "qiwi"]}
    text = {lang: " ".join(random.choices(w, k=200)) for lang, w in words.items()}
    model = language_mix.fit_language_model(spark.createDataFrame(list(text.items()), "lang string, text string"))
    mixed = spark.createDataFrame([(1, f"{text['aa']} {text['bb'][:500]}"), (2, text["bb"]), (3, "123"), (4, None)],
                                  "doc_id bigint, text string")
    found = {r.doc_id: r for r in language_mix.identify_languages(mixed, model).collect()}
    assert (found[1].lang_pred, found[1].n_languages) == ("aa", 2) and 0.5 < found[1].score < 0.8
    assert (found[2].lang_pred, found[2].n_languages) == ("bb", 1)
    assert found[3].lang_pred == found[4].lang_pred == "und"


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    longest = [max((next((k for k in range(len(words)) if max(i, j) + k >= len(words)
                          or words[i + k] != words[j + k]), 0) for j in range(len(words)) if j != i), default=0)
               for i in range(len(words))]
    in_window = {i + k for i, n in enumerate(longest) if n >= 5 for k in range(5)}
    lines, repeated = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in lines
            lines.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated,
            len(in_window), max(longest, default=0))


def test_repetition_counts(spark, odd_documents, no_documents):
    random.seed(5)
    texts = ["".join(random.choices(["a ", "b ", "é ", "#", "\n", " "], k=120)) for _ in range(60)]
    rows = [*enumerate([*texts, None, "", "a\n\na\n a"])]
    found = repetition_rules.repetition_quality(spark.createDataFrame(rows, "doc_id bigint, text string"))
    for r in found.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                r.longest_repeat) == _plain(dict(rows)[r.doc_id])
    assert repetition_rules.repetition_quality(odd_documents).count() == odd_documents.count()
    assert repetition_rules.repetition_quality(no_documents).count() == 0


def test_long_passages_fail_where_short_windows_pass(spark):
    words = [f"w{i}" for i in range(1000)]
    spread = [w for i in range(6) for w in [f"x{i}", *words[20 * i:20 * i + 12]]]
    texts = [words, words[:910] + words[:90], words[:922] + spread, words[:960] + words[:40]]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in repetition_rules.repetition_quality(frame).collect()}
    assert not any(r.base_failed for r in found.values())
    assert [found[i].longest_repeat for i in range(4)] == [0, 90, 12, 40]
    assert [found[i].kept for i in range(4)] == [True, False, False, True]
