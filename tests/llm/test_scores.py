"""Classifiers, mixing, fingerprints, page texts and vector search."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshore.llm import fingerprints, html_text, labels, mixing, quality, topk, toxicity
from lakeshore.session import ship_package
from lakeshore.sources.tables import read_table


def held_out_accuracy(scores, known, label):
    rows = scores.join(known.where(labels.held_out(F.col("doc_id"))), "doc_id").select("predicted", label).collect()
    return sum(r.predicted == r[label] for r in rows) / len(rows)


def test_classifiers_on_held_out_labels(spark, data_root):
    ship_package(spark)
    data = os.path.join(data_root, "sf0.1")
    docs, known = read_table(spark, data, "documents"), read_table(spark, data, "labels")
    judged = docs.join(known.select("doc_id"), "doc_id", "left_semi")
    assert held_out_accuracy(toxicity.score_toxicity(judged, toxicity.fit_toxicity(docs, known)), known, "toxic") > 0.97
    assert held_out_accuracy(quality.score_quality(judged, quality.fit_quality(docs, known)), known, "quality") > 0.95


def test_scores_of_odd_rows(spark):
    ship_package(spark)
    # Made-up insults and clean sentences, for the test only.
    docs = [(i, f"you total nitwit number {i}" if i % 2 else f"a calm day number {i}", i % 2) for i in range(60)]
    known = spark.createDataFrame([(i, y, 1 - y) for i, _, y in docs], "doc_id long, toxic int, quality int")
    odd = spark.createDataFrame([(i, t) for i, t, _ in docs] + [(None, None), (70, ""), (71, "x " * 20000 + "nitwit"), (0, "repeated id")],
                                "doc_id long, text string").withColumn("score", F.lit("clash"))
    model = toxicity.fit_toxicity(odd, known)
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    kept = toxicity.drop_toxic(odd, model)
    assert kept.columns == odd.columns and kept.where("text is null").count() == 1
    rules = quality.fit_quality(odd, known)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, rules).collect())
    nothing = toxicity.fit_toxicity(odd.where("false"), known)
    assert toxicity.score_toxicity(odd.where("false"), nothing).count() == 0
    assert quality.score_quality(odd, quality.fit_quality(odd.where("false"), known)).count() == odd.count()


@pytest.mark.parametrize("before", [0, 195, 198, 5000])
def test_text_without_spaces_is_read_to_its_end(before):
    scorer = toxicity.TextScorer(toxicity.ToxicityModel(toxicity.WordInputs({}, {"nitw": 1.0})))
    words = scorer.read("字" * before + "nitwit" + "字" * 300)  # made up for the test
    assert scorer.words()[words][:, 1].max() == 1


def plain_states(side, words, back):
    """The states of one direction at each word, each block after its lead-in, word by word."""
    blank, states = np.zeros(4), np.zeros((len(words), toxicity.UNITS))
    for block in range(0, len(words), toxicity.BLOCK):
        at = range(block - toxicity.LEAD, block + toxicity.BLOCK)
        if back:
            at = range(block + toxicity.BLOCK + toxicity.LEAD - 1, block - 1, -1)
        h = np.zeros(toxicity.UNITS)
        for i in at:
            x = (words[i] if 0 <= i < len(words) else blank) @ side.w + side.b
            z, r = (1 / (1 + np.exp(-(x[g] + h @ side.u[:, g]))) for g in (slice(0, 6), slice(6, 12)))
            h = (1 - z) * h + z * np.tanh(x[12:] + (r * h) @ side.u[:, 12:])
            if block <= i < min(block + toxicity.BLOCK, len(words)):
                states[i] = h
    return states


def test_scores_equal_a_plain_loop_over_all_windows():
    draw = np.random.default_rng(4)
    grams = {f"{a}{b}": float(draw.normal()) for a in "abcd" for b in ("abc", "bcd", "dda", "cab")}
    model = toxicity.ToxicityModel(toxicity.WordInputs({"abcab": 1.5}, grams))
    texts = ["", "abcab", *(" ".join("".join(draw.choice(list("abcd"), 5)) for _ in range(n)) for n in (31, 32, 33, 64, 65, 200))]
    expected = []
    for text in texts:
        words = np.array([model.inputs.of(w) for w in text.split()] + [(0,) * 4] * (toxicity.WINDOW - len(text.split())))
        states = np.hstack([plain_states(side, words, back) for side, back in zip(model.sides, (False, True))])
        scores = []
        for start in range(len(words) - toxicity.WINDOW + 1):
            own = states[start:start + toxicity.WINDOW]
            weight = np.exp(own @ model.attention)
            scores.append(1 / (1 + np.exp(-(weight @ own / weight.sum() @ model.out + model.bias[0]))))
        expected.append(max(scores))
    assert np.allclose(toxicity.TextScorer(model).score(texts), expected, atol=1e-5)


def test_network_gradients_match_differences(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", toxicity.WINDOW)
    draw = np.random.default_rng(0)
    model = toxicity.ToxicityModel(toxicity.WordInputs({}, {}))
    for side in model.sides:
        side.w, side.u, side.b = (p.astype(float) for p in (side.w, side.u, side.b))
    size = toxicity.WINDOW + 2 * toxicity.LEAD
    x, y = draw.normal(size=(3, size, 4)), np.array([0, 1, 1])
    reading = toxicity.Reading(np.arange(3 * size).reshape(3, -1), np.arange(3) * toxicity.WINDOW, np.full(3, toxicity.WINDOW))

    def loss() -> float:
        table = np.hstack([x.reshape(-1, 4) @ s.w + s.b for s in model.sides])
        score = model.score(table, reading)[reading.first]
        return float(-np.mean(y * np.log(score) + (1 - y) * np.log(1 - score)))

    for parameter, slope in zip(model.parameters(), model.gradients(x, y)):
        at = tuple(draw.integers(0, n) for n in parameter.shape)
        before = parameter[at]
        parameter[at] = before + 1e-2
        high = loss()
        parameter[at] = before - 1e-2
        low = loss()
        parameter[at] = before
        assert abs((high - low) / 2e-2 - slope[at]) < 2e-3


def test_mix_reaches_targets(spark):
    draw = random.Random(3)
    rows = [(i, " ".join("w" * 1 for _ in range(draw.randint(0, 80))), f"s{i * i % 5}" if i % 7 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    plan = mixing.mix_plan(docs).cache()
    sources = plan.groupBy("source").agg(F.sum("size").alias("size"), F.first("source_size").alias("own"), F.first("target").alias("target"),
                                         F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    total = sum(r.size for r in sources)
    assert abs(sum(r.target for r in sources) - 1.5 * total) < 1e-6 * total
    levels = []
    for place, r in enumerate(sorted(sources, key=lambda r: (r.source is None, r.source or ""))):
        assert r.own == r.size and r.most <= 2 and r.target <= 2 * r.size + 1e-6
        assert abs(r.taken - r.target) <= 40
        if r.target < 2 * r.size - 1e-6:
            levels.append(r.target / (5, 2, 1)[place % 3])
    assert max(levels) - min(levels) < 1e-6 * max(levels)
    assert sorted(map(tuple, mixing.mix_plan(docs).collect())) == sorted(map(tuple, plan.collect()))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count("text"))).first()[0] == sum(r.taken for r in sources)
    assert mixing.mix(docs.where("false")).count() == 0


def test_one_dominating_text_leaves_no_gap(spark):
    docs = spark.createDataFrame([(0, "w " * 50000, "s")] + [(i, "w " * 100, "s") for i in range(1, 1001)], "doc_id long, text string, source string")
    for seed in range(3):
        taken, target = mixing.mix_plan(docs, seed, share=0.5).select(F.sum(F.col("size") * F.col("copies")), F.max("target")).first()
        assert target == 75000 and abs(taken - target) <= 50


@pytest.mark.parametrize("share", [0.5, 1.2])
def test_documents_are_taken_as_often_as_their_odds_say(spark, share):
    docs = spark.range(12000).selectExpr("id doc_id", "repeat('w ', if(id % 2 = 0, 3, 60)) text", "'s' source")
    rates = {r["size"]: r.rate for r in mixing.mix_plan(docs, share=share).groupBy("size").agg(F.avg("copies").alias("rate")).collect()}
    # Two digits for 3 words, six for 60: expected copies are in that proportion, and their words add up to the target.
    rate = share * (3 + 60) / (2 * 3 + 6 * 60)
    assert abs(rates[3] - 2 * rate) < 0.03 and abs(rates[60] - 6 * rate) < 0.03


@pytest.mark.parametrize("text", ["'w w w w w'", "concat('w w w w ', id)"])
def test_rows_without_ids_meet_the_target(spark, text):
    docs = spark.range(200).selectExpr("cast(null as long) doc_id", f"{text} text", "'s' source")
    for share in (0.3, 1.0, 1.5):
        taken, target, rows = mixing.mix_plan(docs, share=share).select(F.sum(F.col("size") * F.col("copies")), F.max("target"), F.count("*")).first()
        assert rows == 200 and abs(taken - target) <= 5


def plain_order_minhash(words: list[str], k: int = 5) -> set[tuple]:
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))}


def test_fingerprints_follow_edits_and_order(spark):
    draw = random.Random(5)
    words = [f"w{draw.randrange(5000)}" for _ in range(400)]
    near = words[:200] + ["changed"] + words[201:]
    moved = words[200:] + words[:200]
    texts = {"same": words, "near": near, "moved": moved, "far": [f"v{i}" for i in range(400)]}
    rows = [(n, " ".join(w)) for n, w in texts.items()] + [("null", None), ("empty", ""), ("one", "x"), ("repeat", "x " * 3000), ("long", "y z " * 40000)]
    docs = spark.createDataFrame(rows, "name string, text string").withColumn("fp", fingerprints.order_minhash(F.col("text")))
    own = spark.createDataFrame([(" ".join(words),)], "t string").select(fingerprints.order_minhash(F.col("t")).alias("own"))
    got = {r.name: (r.fp, r.like) for r in docs.crossJoin(own).withColumn("like", fingerprints.likeness(F.col("fp"), F.col("own"))).collect()}
    assert got["same"][1] == 1 and got["near"][1] > 0.8 and got["far"][1] < 0.1
    assert 0.2 < got["moved"][1] < 0.85  # all k-mers but a few are shared; half the pairs are in another order
    assert got["null"][0] == got["empty"][0] and all(len(fp) == 4 * fingerprints.TUPLES for fp, _ in got.values())


PAGE = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><nav><a>{0}</a></nav>
<div class="ad">buy {0}</div><div id=page><div><h1>Title {0}</h1><p><b>Lead&nbsp;{0} &amp; more<br>text<p>Second {0}
 line<p>Same closing words<ul><li>one<li>two</ul><form>send</form><div class="comments"><p>nice {0}</p></div></div></div><footer>{0}</footer>"""


def test_main_text_without_an_article_element(spark):
    ship_package(spark)
    rows = [(i, f"https://Host.example/{i}", PAGE.format(f"n{i}")) for i in range(12)]
    rows += [(50, None, "<p>alone</p>"), (51, "https://host.example/odd", "<main><p>other layout"), (52, "x", None), (53, "https://e.example", ""),
             (None, "https://deep.example", "<div>" * 3000 + "deep")]
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title n3\nLead n3 & more text\nSecond n3 line\nSame closing words\none\ntwo"
    assert (got[50], got[51], got[52], got[53], got[None]) == ("alone", "other layout", "", "", "deep")


@pytest.mark.parametrize("size", [30, 3000])
def test_top_inner_products_equal_brute_force(spark, monkeypatch, size):
    ship_package(spark)
    monkeypatch.setattr(topk, "SHARD", 700)
    monkeypatch.setattr(topk, "BLOCK", 60)
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(size, 8)) * 0.3).round(1)
    vectors[5:25] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(size, None), (size + 1, [1.0, None]), (size + 2, [float("nan")] * 8), (None, [1.0] * 8)]
    got = topk.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<float>"), F.col("vec_id") % 20 == 0).collect()
    whole = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = set()
    for q in range(0, size, 20):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(size) if i != q)[:20]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == expected


def test_rows_that_share_an_id_are_partners(spark):
    ship_package(spark)
    rows = [(0, [1.0, 0.0]), (0, [0.5, 0.5]), (3, [0.25, 0.0]), (3, [0.25, 0.0])]
    got = topk.top_inner_products(spark.createDataFrame(rows, "vec_id long, vector array<float>"), F.col("vec_id") % 20 == 0, 3).collect()
    assert sorted(map(tuple, got)) == sorted([(0, 1, 0, 2048), (0, 2, 3, 1024), (0, 3, 3, 1024), (0, 1, 0, 2048), (0, 2, 3, 512), (0, 3, 3, 512)])


def test_pages_of_a_host_that_are_all_alike_keep_their_text(spark):
    ship_package(spark)
    page = "<html><body><nav>menu</nav><div><h1>Head</h1><p>One text.</p></div><footer>end</footer></body></html>"
    pages = spark.range(20).selectExpr("id page_id", "concat('http://same.example/', id) url").withColumn("html", F.lit(page))
    assert {r.text for r in html_text.extract_main_text(pages).collect()} == {"Head\nOne text."}


def page_texts(spark, pages: list[str]) -> list[str]:
    """Main texts of pages of one host, in their order."""
    ship_package(spark)
    rows = [(i, f"https://one.example/{i}", html) for i, html in enumerate(pages)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


@pytest.mark.parametrize("article, text", [
    ("<h1>Title {0}</h1><p>Lead {0}</p><div class=body><p>First long paragraph {0}</p><p>Second long paragraph {0}</p></div>",
     "Title {0}\nLead {0}\nFirst long paragraph {0}\nSecond long paragraph {0}"),
    ("<section class=a><p>The larger section of page {0}</p></section><section class=b><p>The smaller one {0}</p></section>",
     "The larger section of page {0}\nThe smaller one {0}")])
def test_text_beside_the_largest_container_stays(spark, article, text):
    pages = [f"<body><nav>menu</nav><div>All rights reserved</div><article>{article.format(i)}</article></body>" for i in range(10, 30)]
    assert page_texts(spark, pages) == [text.format(i) for i in range(10, 30)]


@pytest.mark.parametrize("frame", [
    "<body class='single has-sidebar postid-{0}'>{1}</body>", "<body><div class='content no-sidebar'>{1}</div></body>",
    "<body><form action=/>{1}</form></body>", "<body><main id=nav-main><article class=share>{1}</article></main></body>"])
def test_frames_named_after_a_side_part_are_read(spark, frame):
    inside = "<h1>Title {0}</h1><p>Text of page {0}</p><div class=sidebar>Seen {0}</div><form class=search>Search {0}</form>"
    pages = [frame.format(i, inside.format(i)) for i in range(10, 30)]
    assert page_texts(spark, pages) == [f"Title {i}\nText of page {i}" for i in range(10, 30)]


@pytest.mark.parametrize("others", [60, 4])
def test_an_article_at_many_addresses_is_no_template(spark, others):
    pages = [f"<body><article><h1>Title {i}</h1><p>Text {i}</p></article></body>" for i in range(others)]
    copy = "<body><article><h1>Copied</h1><p>Lead</p><h2>Own heading</h2><div><p>Own text</p></div></article></body>"
    assert page_texts(spark, pages + [copy] * 12)[others:] == ["Copied\nLead\nOwn heading\nOwn text"] * 12
