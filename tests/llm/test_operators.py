"""Corpus operators against brute force and round trips on small rows made up here, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starward.llm import language_model as lm
from starward.llm.archive import payload_facts, read_archive, write_archive
from starward.llm.inner_product import top_inner_products
from starward.llm.line_spread import drop_widespread_lines
from starward.llm.mixing import mix_sources, plan_mix
from starward.llm.near_dedup import BKTree, drop_near_duplicates, fingerprint_links, shard_masks, simhash_components, text_fingerprint
from starward.llm.page_wrapper import extract_main_text, infer_wrappers, read_blocks
from starward.llm.quality_classifier import LEVELS, fit_quality, quality_score, text_inputs
from starward.llm.quality_rules import filter_quality, fit_votes, judge_quality, measure_text

DOCS = "doc_id long, text string, source string, quality string"


def prose(rng: random.Random, words: int) -> str:
    out = [rng.choice(["ba", "lo", "mi", "tes", "ran"]) * rng.randint(1, 2) + rng.choice("aeiou") for _ in range(words)]
    return ". ".join(" ".join(out[i : i + 9]).capitalize() for i in range(0, words, 9)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randint(60, 150)), f"s{i % 4}" if i % 9 else None, None) for i in range(60)]
    rows += [(100, None, "s0", "x"), (101, "", "s1", None), (102, rows[5][1], "s2", None), (103, rows[5][1], "s2", None), (104, "short", None, None)]
    rows += [(110, prose(rng, 20_000), "s3", None)]
    return spark.createDataFrame(rows, DOCS)


def test_bk_tree_and_shards_miss_no_link(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    values = list({v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in base for _ in range(6)})
    tree = BKTree()
    for i, v in enumerate(values):
        tree.add(v, i)
    for v in values[:50]:
        assert sorted(tree.within(v, 2)) == [i for i, w in enumerate(values) if (v ^ w).bit_count() <= 2]
    for n in (10, 1 << 24, 1 << 34):
        masks = shard_masks(2, n)
        for a, b in ((rng.randrange(64), rng.randrange(64)) for _ in range(200)):
            assert any(((1 << a | 1 << b) & m) == 0 for m in masks)
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(signed, "fingerprint long, item long")

    def groups(edges):
        head = list(range(len(values)))
        def top(i):
            while head[i] != i:
                i = head[i]
            return i
        for a, b in edges:
            head[max(top(a), top(b))] = min(top(a), top(b))
        return [top(i) for i in range(len(values))]

    expected = groups([(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 2])
    for size in (4, 1024):  # shards cut into many trees, and whole ones
        assert groups([(r["src"], r["dst"]) for r in fingerprint_links(df, 2, tree_size=size).collect()]) == expected


def test_components_join_copies_and_empty_texts(spark, docs):
    found = {r["doc_id"]: r for r in simhash_components(docs).collect()}
    assert len(found) == docs.count()
    assert found[102]["component_id"] == found[103]["component_id"] == 5
    assert found[100]["fingerprint"] == 0 and found[101]["component_id"] == 100
    assert text_fingerprint(b"One TWO three four") == text_fingerprint(b"one two\n three four")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {5}.issubset(ids := {r["doc_id"] for r in kept.collect()}) and not ids & {101, 102, 103}
    assert simhash_components(docs.limit(0)).count() == 0


def test_quality_measures_against_a_plain_count():
    rng = random.Random(5)
    for _ in range(200):
        words = [rng.choice(["a", "b#", "Cé", "DD"]) for _ in range(rng.randint(0, 14))]
        text = "".join(w + rng.choice([" ", "\n", "\t "]) for w in words)
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t")]
        got = measure_text(text.encode())
        assert got[:6] == (len(words), sum(map(len, words)), text.count("#"), len(lines), len(lines) - len(set(lines)), len(covered))


def test_quality_rules_reject_junk_and_keep_columns(spark, docs):
    rng = random.Random(8)
    junk = [(200 + i, " ".join(w + "###" for w in prose(rng, 90).split()), "s1", None) for i in range(6)] + [(300 + i, "buy this now " * 40, "s1", None) for i in range(3)]
    every = docs.unionByName(spark.createDataFrame(junk, DOCS))
    kept = filter_quality(every)
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns and set(range(60)) <= ids and not {i for i in ids if i >= 200} and not ids & {100, 101, 104}
    assert judge_quality(docs.limit(0)).count() == 0


def test_votes_for_good_outweigh_a_common_fault(spark):
    """Of two documents with one fault each, the model keeps the one whose fault good documents have too."""
    rng = random.Random(11)
    good = [prose(rng, 120) for _ in range(200)]
    refrain = ["\n".join([prose(rng, 40), "So it goes on.", prose(rng, 40), "So it goes on."]) for _ in range(20)]  # a repeated line
    junk = [" ".join(w + rng.choice(["###", "$$$"]) for w in prose(rng, 120).split()) for _ in range(40)]
    rows = [(i, text) for i, text in enumerate(good + refrain + junk)]
    judged = {r["doc_id"]: r["quality"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(judged[i]["n_dup_lines"] * 100 > 20 * judged[i]["n_lines"] for i in range(200, 220))
    assert [i for i in range(260) if judged[i]["kept"]] == list(range(220))


def test_vote_model_recovers_planted_rates():
    rng = np.random.default_rng(5)
    is_good = rng.random(40_000) < 0.7
    rates = np.array([[0.95, 0.3], [0.8, 0.4], [0.9, 0.5], [0.99, 0.2], [0.85, 0.6]])
    cast = np.where(rng.random((40_000, 5)) < np.where(is_good[:, None], rates[:, 0], rates[:, 1]), 1, -1)
    cast[rng.random(cast.shape) < 0.2] = 0
    patterns, counts = np.unique(cast, axis=0, return_counts=True)
    start, up, down = fit_votes(patterns, counts.astype(float), assumed_share=0.0001)
    assert np.allclose(up, np.log(rates[:, 0] / rates[:, 1]), atol=0.15)
    assert np.allclose(down, np.log((1 - rates[:, 0]) / (1 - rates[:, 1])), atol=0.3)
    odds = start + (cast == 1) @ up + (cast == -1) @ down
    assert ((odds > 0) == is_good).mean() > max(((cast != -1).all(1) == is_good).mean(), 0.85)


def test_mix_reaches_targets_and_repeats_rows(spark, docs):
    plan = plan_mix(docs).toPandas()
    total = plan["size"].sum()
    sources = plan.drop_duplicates("source").set_index(plan.drop_duplicates("source")["source"].fillna("~"))
    assert math.isclose(sources["target"].sum(), total) and (sources["target"] <= 3 * sources["source_size"] + 1e-6).all()
    assert plan["copies"].between(0, 3).all()
    assert plan.sort_values("doc_id").equals(plan_mix(docs.repartition(5)).toPandas().sort_values("doc_id").set_index(plan.sort_values("doc_id").index))
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan["copies"].sum()
    assert plan_mix(docs.limit(0)).count() == 0


def test_archive_returns_every_record(spark, scratch):
    rows = [(3, "http://a", "<p>x</p>"), (1, "http://b", "<p>x</p>"), (2, None, None), (7, "http://c", ""), (8, "http://d", "é\r\n\r\n" * 5000), (9, "http://e", "<p>x</p>")]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("address", F.lit("x")), f"{scratch}/a")
    records = read_archive(spark, f"{scratch}/a")
    found, facts = ({r["page_id"]: r for r in table.collect()} for table in (records, payload_facts(records)))
    first = {"<p>x</p>": 1, "": 2, rows[4][2]: 8}
    for page, url, html in rows:
        data, r, fact = (html or "").encode(), found[page], facts[page]
        assert bytes(r["original"])[r["header_bytes"] :] == data and fact["payload_bytes"] == len(data)
        assert fact["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        head = first[html or ""]
        assert (r["record_type"], r["refers_to"]) == (("response", None) if head == page else ("revisit", head))
        block = bytes(r["record"]).partition(b"\r\n\r\n")
        assert int(block[0].rpartition(b"Content-Length: ")[2]) == len(block[2])


def test_archive_keeps_pages_without_an_id(spark, scratch):
    rows = [(None, "http://a", "<p>x</p>"), (4, "http://b", "<p>x</p>"), (None, "http://c", "<p>y</p>")]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/a")
    found = {r["url"]: (r["page_id"], r["record_type"], r["refers_to"]) for r in payload_facts(read_archive(spark, f"{scratch}/a")).collect()}
    assert found == {"http://a": (None, "revisit", 4), "http://b": (4, "response", None), "http://c": (None, "response", None)}


def test_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 1, (300, 12)) * rng.exponential(1, (300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, vectors[7].tolist()), (301, None), (302, [None] * 12), (303, [float("nan")] * 12), (310, [0.0] * 12)]
    rows.append(rows[20])  # a repeated query, and a repeated candidate
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows if i not in (301, 302, 303)}
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_inner_products(df, F.col("vec_id") % 10 == 0, k=5, block_rows=64, query_rows=8).collect()}
    queries = [i for i in whole if i % 10 == 0]
    assert len(got) == 5 * len(queries)
    for q in queries:
        candidates = [i for i, v in rows if i in whole and i != q]
        best = sorted((-int(whole[q] @ whole[i]), i) for i in candidates)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in best]
    assert top_inner_products(df.limit(0), F.lit(True)).count() == 0


def test_shared_lines_stay_in_their_first_row(spark):
    shared, own = "all rights reserved by us", "my very own line number"
    rows = [(i, f"{own} {i}\n{shared}\nok", f"s{i}") for i in range(8)] + [(20, None, "s1"), (21, "", None), (22, f"{shared} \n\n{own}", None)]
    found = {r["doc_id"]: r["text"] for r in drop_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=6).collect()}
    assert found[0] == rows[0][1] and found[3] == f"{own} 3" and found[20] is None and found[21] == "" and found[22] == f"\n{own}"


def test_page_text_without_surroundings(spark):
    page = (
        '<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><div class="menu"><a href="/">Home</a></div><article><h1>Head {0}</h1>'
        "<p>First &amp; <b>bold</b>{0}<br>more<p>Second\n  {0}</p><div class='share-box'>Share</div><form><p>mail</p></form></article>"
        '<div id="comments"><p>Nice {0}</p></div><footer>&copy; us</footer></body></html>'
    )
    rows = [(i, "http://x.org/a", page.replace("{0}", str(i))) for i in range(8)] + [(10, None, None), (11, "http://x.org", ""), (12, "http://y.org", "plain < text <p>and <b>more")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert found[3] == "Head 3\n\nFirst & bold3 more\n\nSecond 3"
    assert found[10] == found[11] == "" and found[12] == "plain < text\n\nand more"
    assert ")+" in infer_wrappers(df).filter("host = 'x.org'").first()["expression"]


def test_a_marked_word_does_not_hide_its_paragraph():
    blocks = read_blocks('<p><span class="notice">Note</span> long <i hidden>x</i>text</p><div class="ad"><b>Buy</b></div>')
    assert [(b.text, b.outside) for b in blocks] == [("long text", False), ("Buy", True)]


def test_scripts_end_at_their_own_end_tag():
    for script in ("for(i=0;i<n;i++)f()", "a='<p>'", "if(a<b)</p>", "x='</scripts>'"):
        assert [b.text for b in read_blocks(f"<p>One</p><script>{script}</script><p title='a > b'>Two</p>")] == ["One", "Two"]
    assert [b.text for b in read_blocks("<p>One</p><style>never closed <p>Two</p>")] == ["One"]


def test_a_long_page_with_an_open_quote_is_read_in_linear_time():
    start = time.process_time()
    for piece in ('<p class="x>text ', "<p don't=1>text ", "<", "<!-", "< p =' ", "<div>", "<b>", "<ul><li>"):
        read_blocks(piece * (1_000_000 // len(piece)) + "<p>end</p>")
    read_blocks("<div>" * 100_000 + "</i>" * 100_000)
    assert time.process_time() - start < 60
    assert read_blocks("<p class='open>one</p><p>two</p>")[-1].text == "two"


def test_headings_that_all_pages_share_stay(spark):
    rows = [(i, "http://x.org", f"<article><h2>Summary</h2><p>Page {i}</p><p class='legal-note'>Ours</p><section><p>Sold here</p></section></article>") for i in range(8)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Summary\n\nPage {i}" for i in range(8)}


def test_a_template_paragraph_after_a_figure_has_its_own_slot(spark):
    page = "<article><p>Text {0}</p><figure><figcaption>Seen {0}</figcaption></figure><p>All pictures are ours.</p>{1}</article>"
    rows = [(i, "http://x.org", page.format(i, "<ul><li>same</li></ul>" * (i % 3))) for i in range(9)] + [(9, "http://x.org", "<div>" * 3000 + "<p>Deep")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert found == {i: "\n\n".join([f"Text {i}", f"Seen {i}"] + ["same"] * (i % 3)) for i in range(9)} | {9: "Deep"}


def test_copies_of_a_page_are_no_template(spark):
    page = "<article><h1>Long title</h1><p>One</p><p>Two</p>{0}</article>"
    cells = "<table><tr>" + "<td>same</td>" * 6 + "</tr></table>"
    rows = [(i, "http://x.org", page.replace("{0}", "<blockquote>Said</blockquote>")) for i in range(7)] + [(8, "http://y.org", page.replace("{0}", cells))]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Long title\n\nOne\n\nTwo\n\nSaid" and found[8].count("same") == 6


def test_classifier_inputs_are_words_and_nine_levels():
    for text, words in ((b"", 0), (b"One two. Two THREE!", 4)):
        slots, values = text_inputs(text, 1000)
        assert len(slots) == len(values) == words + 9
        assert [int(s - 1000) // LEVELS for s in slots[words:]] == list(range(9))


def test_classifier_on_held_out_rows(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 80) if i % 3 else " ".join(w + "$$" for w in prose(rng, 80).split()), int(i % 3 > 0)) for i in range(300)] + [(400, None, None), (401, "", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = df.select("doc_id", F.col("label").alias("quality")).filter("doc_id % 4 != 2")
    scores = {r["doc_id"]: r["s"] for r in df.select("doc_id", quality_score(fit_quality(df.drop("label"), labels)).alias("s")).collect()}
    held = [i for i in range(300) if i % 4 == 2]
    assert sum((scores[i] >= 0.5) == (i % 3 > 0) for i in held) >= 0.95 * len(held)
    assert all(0 <= s <= 1 for s in scores.values())


@pytest.mark.parametrize("most_pairs", [1, 1000])  # words shared by buckets, and whole ones
def test_language_model_probabilities_sum_to_one(most_pairs):
    texts = [b"a b a c", b"a b b", b"", b"c c a b"] * 5 + [b"new a"]
    train, buckets = np.array([True] * 20 + [False]), 3
    chunk = lm.chunk_rows(0, texts, list(range(21)), train, buckets)

    def each(rows, f):
        return pd.concat([f(part) for _, part in rows.groupby("bucket")])

    counted = each(chunk[chunk["bucket"] >= 0], lambda x: lm.count_words(x, buckets, most_pairs))
    tokens, words, *by_size = np.sum(np.stack(counted["totals"].dropna().tolist()), axis=0)
    assert (tokens, words) == (sum(len(t.split()) + 1 for t in texts[:20]), 4)
    asked = lm.ask_pairs(pd.concat([chunk[chunk["bucket"] < 0], counted]), buckets)
    seated = each(asked, lambda x: lm.seat_pairs(x, buckets, np.array(by_size), 2, 3, 1.0))
    parts = seated[seated["chunk"].isna()]
    summed = each(counted, lambda x: lm.sum_words(x, parts[parts["bucket"] == x["bucket"].iloc[0]], buckets))
    guests, root_given = parts["guests"].sum(), parts["guests"].sum() - summed["root_sum"].sum()
    seen, roots, given = lm.joined(counted["seen"]), lm.joined(summed["roots"]), lm.joined(summed["given"])
    parents = ((roots + (1 + root_given) / (words + 1)) / (1 + guests))[seen > 0].sum()
    assert math.isclose(parents + (1 + root_given) / (words + 1) / (1 + guests), 1)
    _, _, _, before, dealt, _ = lm.dealt_pairs(chunk.iloc[0], counted, buckets)
    weights = np.bincount(before[dealt], weights=lm.joined(seated["weights"].dropna()), minlength=len(seen))
    assert np.allclose(((weights + 1 + given) / (1 + seen))[seen > 0], 1, atol=1e-5)


def test_language_model_deals_out_a_frequent_word():
    text = " ".join(f"c{i} the" for i in range(8000)).encode()
    chunk = lm.chunk_rows(0, [text], [0], np.array([True]), 8)
    counted = pd.concat([lm.count_words(part, 8, 500) for _, part in chunk[chunk["bucket"] >= 0].groupby("bucket")])
    asked = lm.ask_pairs(pd.concat([chunk[chunk["bucket"] < 0], counted]), 8)
    pairs = [len(lm.unpack(x)) for x in asked["before"]]
    assert sum(pairs) == 16_001 and max(pairs) < 1.2 * 16_001 / 8


def test_language_model_keeps_every_context_apart(spark):
    # Made-up words: 40,000 contexts, each always followed by one of two words.
    rows = [(i, " ".join(f"c{j} {'left' if j % 2 else 'right'}" for j in range(i * 100, i * 100 + 100) for _ in range(3))) for i in range(400)]
    tests = [(1000 + j + k, f"c{j} {word} end") for j in range(0, 4000, 10) for k, word in enumerate(("right", "left"))]
    scored = lm.score_texts(spark.createDataFrame(rows + tests, "doc_id long, text string"), F.col("doc_id") >= 1000).filter("held_out").toPandas()
    scores = scored.set_index("doc_id")["score"]
    assert len(scores) == 800 and all(scores[1000 + j] - scores[1001 + j] > 0.3 for j in range(0, 4000, 10))


def test_language_model_beats_unigrams_on_held_out_texts(spark, docs):
    rng = random.Random(6)

    def ordered(words: int) -> str:  # each word depends on the one before
        at, out = rng.randrange(40), []
        for _ in range(words):
            at = (3 * at + rng.randrange(3)) % 40
            out.append(f"w{at}")
        return " ".join(out)

    every = docs.select("doc_id", "text").filter("doc_id >= 100").unionByName(spark.createDataFrame([(i, ordered(80)) for i in range(60)], "doc_id long, text string"))
    scored = lm.score_texts(every, F.col("doc_id") % 5 == 2).toPandas()
    held = scored[scored["held_out"] & (scored["doc_id"] < 60)]
    assert len(scored) == every.count() and held["score"].sum() > 0.8 * held["base_score"].sum()
    assert scored.set_index("doc_id").loc[100, "n_tokens"] == 1
    assert lm.score_texts(docs.limit(0), F.lit(False)).count() == 0
