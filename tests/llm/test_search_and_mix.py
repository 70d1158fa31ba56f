"""Neighbours against brute force, URL rules against plain Python, mixing against its targets."""

import numpy as np
from pyspark.sql import functions as F
from stationclimate.llm import hilbert_neighbours, source_mix, url_rules


def test_neighbours_equal_brute_force(spark):
    vectors = np.random.default_rng(3).standard_normal((900, 12)).round(2)
    vectors[5] = vectors[6]
    bad = [(900, None), (901, [0.0] * 12), (902, [None] + [1.0] * 11), (903, [float("nan")] * 12), (904, [1.0])]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + bad,
                                  "vec_id bigint, embedding array<double>")
    found = hilbert_neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 7).collect()
    scores = vectors @ vectors.T
    assert len(found) == 45 * 7
    for query in range(0, 900, 20):
        best = sorted((i for i in range(900) if i != query), key=lambda i: (-scores[query, i], i))[:7]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == best
    assert hilbert_neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_clustered_vectors_keep_all_neighbours(spark):
    draw = np.random.default_rng(8)
    vectors = np.repeat(draw.standard_normal((250, 64)) * 5, 24, 0) + draw.standard_normal((6000, 64)) * 0.01
    vectors[1::24] = vectors[2::24] = vectors[3::24]
    vectors = vectors[draw.permutation(6000)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {}
    for r in hilbert_neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query in range(0, 6000, 20):
        scores = (vectors * vectors[query]).sum(1)
        order = np.lexsort((np.arange(6000), -scores))
        assert found[query] == order[order != query][:20].tolist()


def test_url_rules(spark):
    expected = {
        "http://a.example.org/en/12": ("a.example.org", "/en/12", "example.org/en/1", "block"),
        "https://EXAMPLE.org/en/2?x=/en/1": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/a#b": ("x.com", "/de/a", "com/de/", "block"),
        "http://x.com?/de/": ("x.com", "", None, "allow"),
        "http://best-casino.net/": ("best-casino.net", "/", None, "block"),
        "example.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([*enumerate([*expected, None])], "page_id bigint, url string")
    rules = url_rules.rule_table(spark, url_rules.SITE_RULES, url_rules.PATTERN_RULES)
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == dict(enumerate([*expected.values(), expected[None]]))


def test_raked_weights_meet_their_targets(spark):
    cells = spark.createDataFrame([(s, t, 10 + 7 * i + 3 * j) for i, s in enumerate("abc") for j, t in
                                   enumerate(["x", "y", None])], "source string, topic string, tokens bigint")
    wanted = {"source": {"a": 0.2, "b": 0.5, "c": 0.3}, "topic": {"x": 0.6, "y": 0.3, None: 0.1}}
    raked = source_mix.rake(cells, {name: spark.createDataFrame(list(shares.items()), f"{name} string, target double")
                                    for name, shares in wanted.items()}).collect()
    for name, shares in wanted.items():
        for value, share in shares.items():
            assert abs(sum(r.weight for r in raked if r[name] == value) - share) < 1e-3


def test_a_rare_cell_leaves_the_chances_of_others(spark):
    rows = [(i, "word " * (60 + i % 50), f"s{i % 3 * (i % 2)}", "en" if i % 5 else "de") for i in range(600)]
    columns = "doc_id bigint, text string, source string, lang string"
    found = []
    for more in ([], [(600, "word " * 10, "rare", "en")]):
        mixed = source_mix.mix_documents(spark.createDataFrame(rows + more, columns)).collect()
        assert abs(sum(r.n_tokens * r.chance for r in mixed) / sum(r.n_tokens for r in mixed) - 0.5) < 0.01
        found.append({r.row.doc_id: r.chance for r in mixed})
    assert found[1][600] == 1
    assert all(abs(found[1][i] - chance) < 0.02 for i, chance in found[0].items())


def test_odd_documents(odd_documents, no_documents):
    mixed = source_mix.mix_documents(odd_documents)
    assert mixed.count() == odd_documents.count()
    assert mixed.where("chance is null or chance < 0 or chance > 1").count() == 0
    assert source_mix.draw_documents(odd_documents).columns == odd_documents.columns
    assert source_mix.draw_documents(no_documents).count() == 0
