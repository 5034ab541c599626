"""The corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chronolake.llm import decontamination, graph, licenses, mixing, near_duplicates, pages, preferences, quality_rules
from chronolake.llm import sharding, token_counts, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORDS.findall((text or "").translate(LOWER))


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near copies, shared passages, nulls, empty and long texts and repeated rows."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.choice([1, 4, 30, 90, 200])) for _ in range(60)]
    passage = sentence(rng, 40)
    for i in range(12):
        changed = texts[20 + i % 3].split() + texts[40].split()
        changed[rng.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
        texts.append(f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}")
    texts += [texts[5], texts[5].upper(), None, "", " \n\t", "long " * 30_000, passage]
    found = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None]), len(t or "")) for i, t in enumerate(texts)]
    return [*found, found[7], found[7], (None, texts[9], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).withColumn("size", F.lit("clash")).withColumn("kept", F.lit(0))


@pytest.fixture(scope="module")
def benchmark(spark, rows):
    passage = rows[-5][1]
    items = [(1, passage), (1, passage), (2, " ".join(passage.split()[:7])), (3, None), (4, ""), (10, "never " * 20), (None, passage[9:])]
    return spark.createDataFrame(items, "item_id long, text string")


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_one_more_shard_takes_rows_only_into_itself_and_slots_have_no_gaps(spark, docs):
    found = sharding.shard_documents(docs).toPandas()
    assert len(found) == docs.count()
    assert ((found["grown_shard"] == found["shard"]) | (found["grown_shard"] == 8)).all()
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert sharding.shard_documents(empty(spark)).count() == 0


def test_shards_take_rows_by_weight(spark):
    tree = [sharding.Shard(0, "x", "p", 3.0), sharding.Shard(1, "x", "q", 1.0), sharding.Shard(2, "y", "r", 4.0), sharding.Shard(3, "y", "s", 0.0)]
    counts = spark.range(40_000).groupBy(sharding.place(F.col("id"), tree).alias("shard")).count().toPandas().set_index("shard")["count"]
    assert set(counts.index) == {0, 1, 2}
    assert abs(counts[0] - 15_000) < 600 and abs(counts[1] - 5_000) < 400 and abs(counts[2] - 20_000) < 700


def test_licenses_match_a_scan_of_every_place(spark):
    texts = [
        "Released UNDER the MIT license. under the mit license",
        "Apache License, Version 2.0", "CC BY-NC", "mit mit under the license",
        "this work is licensed under the gnu general public license, version 3", None, "", "under the mit",
    ]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    for row in found.itertuples():
        own = words(texts[row.doc_id])
        places = [(label, at) for label, phrase in licenses.PHRASES.items() for at in range(len(own)) if own[at : at + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(own), len(places))
        assert row.base_labels == ",".join(sorted({label for label, _ in places}))
        if places:
            assert (row.first_word, row.last_word) == (min(at for _, at in places), max(at for _, at in places))
    assert list(found.sort_values("doc_id")["labels"])[4] == "gpl-3"


def test_license_notices_get_their_own_names(spark):
    texts = {
        "This program is licensed under the GNU General Public License, version 2 or later": "gpl-2",
        "licensed under the GNU Lesser General Public License version 3": "lgpl-3",
        "This work is licensed under the GNU Lesser General Public License, version 2.1": "lgpl-2.1",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3": "gpl-3",
        "Licensed under a Creative Commons Attribution 4.0 license": "cc-by",
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives license": "cc-by-nc-nd",
        "licensed under a Creative Commons Attribution-Non-Commercial license": "cc-by-nc",
        "licensed under a Creative Commons Attribution-ShareAlike license": "cc-by-sa",
        "the general public may read this under a creative roof": "",
    }
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(100, "so " * 50_000 + list(texts)[1], ""), (1, list(texts)[1], ""), (101, None, "")]
    found = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()}
    assert found == dict(enumerate(texts.values())) | {100: "lgpl-3", 101: ""}
    assert licenses.scan_licenses(empty(spark)).count() == 0


def test_license_blocks_equal_a_look_at_every_block():
    rng = random.Random(11)
    known = licenses.templates({}, [(str(i), " ".join(rng.choices("abcdefghijkl", k=rng.randrange(4, 10)))) for i in range(8)])
    found = 0
    for _ in range(300):
        own = [word.encode() for word in rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(40))]
        index = licenses.BlockIndex(known, {bytes([c]): rng.randrange(9) for c in range(97, 123)}, 0.7)
        every = set()
        for i, template in enumerate(known):
            wanted = set(template.words)
            for start in range(len(own)):
                n = len(wanted & set(own[start : start + len(template.words)]))
                if n >= 0.7 * len(wanted):
                    every.add((i, n, start))
        best = index.matches(own)[1]
        assert {(m.template, m.n, m.start) for m in best} <= every
        assert bool(best) == bool(every) and max((m.n for m in best), default=0) == max((n for _, n, _ in every), default=0)
        found += bool(every)
    assert found > 30


def test_preferences_share_the_longest_common_turns(spark):
    turns = "conv_id long, turn int, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "a"), (3, 0, None, None), (4, 0, "user", "only here")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (1, 2, "user", "why"), (2, 0, "user", "b"), (3, 0, None, None)]
    found = preferences.format_preferences(spark.createDataFrame(chosen, turns), spark.createDataFrame(rejected, turns))
    got = {r["conv_id"]: r for r in found.collect()}
    assert set(got) == {1, 2, 3}
    assert [got[i]["prompt_turns"] for i in (1, 2, 3)] == [1, 0, 1]
    assert got[1]["prompt"] == "<|im_start|>user\nhi<|im_end|>\n"
    (span,) = got[1]["rejected_spans"]
    assert got[1]["rejected"][span["start"] : span["end"]] == "no<|im_end|>"
    assert got[3]["chosen"] == "" == got[3]["rejected"]


def test_toxicity_finds_disguised_words_in_held_out_texts(spark):
    rng = random.Random(1)
    bad = ["gr1mble", "Grimbled", "snаrkish", "grimble!"]
    texts = [(i, sentence(rng, 40) + (f" {rng.choice(bad)} " if i % 4 == 0 else " ") + sentence(rng, 9)) for i in range(600)]
    frame = spark.createDataFrame([*texts, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i, _ in texts], "doc_id long, quality int, toxic int")
    scored = toxicity.score_toxicity(frame, toxicity.train(frame, labels)).toPandas().set_index("doc_id")
    assert all(scored.loc[i, "predicted"] == int(i % 4 == 0) for i, _ in texts)
    assert (scored.loc[[600, 601], "score"] == 0).all()
    nothing = toxicity.train(frame, labels.limit(0))
    assert toxicity.score_toxicity(frame, nothing).where("predicted = 1").count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_whole_encodings(name):
    rng = random.Random(2)
    counter = token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], name), chunk=500)
    pieces = ["I'll ", "ΣΑΣ", " é́", "\xa0", "<|endoftext|>", "x\x1cy ", "12½ ", "\n\n", "İı ", "word ", "ж", "=" * 30, "abc" * 200]
    texts = ["", " ", *("".join(rng.choices(pieces, k=rng.choice([3, 40, 400]))) for _ in range(60))]
    for text in texts:
        assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_token_counts_hold_when_remembered_pieces_are_forgotten(monkeypatch):
    monkeypatch.setattr(token_counts, "MEMORY", 3)
    counter = token_counts.TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ["one two three four five", "one two seven", "five seven eight nine ten one"]:
        assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_near_duplicates_equal_brute_force(spark, docs, rows):
    named = {i: words(t) for i, t, *_ in rows if i is not None}
    grams = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in named.items()}
    root = {i: i for i in named}
    links = {i: set() for i in named}
    for a, b in combinations(sorted(named), 2):
        same = named[a] == named[b]
        if same or len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
            if not same:
                links[a].add(tuple(named[b]))
                links[b].add(tuple(named[a]))
            x, y = sorted((root[a], root[b]))
            root = {i: x if r == y else r for i, r in root.items()}
    found = near_duplicates.join_near_duplicates(spark, docs).where("id >= 0").toPandas()
    ids = found.groupby("class_id")["id"].apply(frozenset)
    expected = {frozenset(i for i in named if root[i] == r) for r in set(root.values())}
    assert sum(len(x) for x in links.values()) > 10
    # A row without an id can be the smallest of its class; the members are what counts.
    assert set(ids) == expected
    assert all(row.n_links == len(links[row.id]) for row in found.itertuples())


def test_different_texts_with_one_id_all_stay(spark):
    rng = random.Random(8)
    texts = [sentence(rng, 80) for _ in range(6)]
    near = [f"{text} more" for text in texts]
    frame = spark.createDataFrame([(1, t) for t in texts] + [(2, t) for t in near] + [(1, texts[0]), (3, texts[1].replace(" ", "  "))], "doc_id long, text string")
    found = near_duplicates.join_near_duplicates(spark, frame).toPandas()
    assert found["class_node"].nunique() == 6 and (found["n_links"] == 1).all()
    kept = [(r["doc_id"], r["text"].lower()) for r in near_duplicates.keep_one_of_each_class(spark, frame).collect()]
    assert sorted(kept) == sorted((1, t) for t in texts)


@pytest.mark.parametrize("block", [3, 7, 1_000])
def test_classes_of_large_groups_equal_comparing_every_two_texts(spark, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rng = random.Random(block)
    texts = []
    for _ in range(3):
        base = sentence(rng, 200).split()
        for changes in [1, 2, 5, 9, 12] * 8:
            own = list(base)
            for at in rng.sample(range(200), changes):
                own[at] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(own))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    grams = [near_duplicates.ngrams(text.encode().split()) for text in texts]
    edges = [(a, b) for a, b in combinations(range(len(texts)), 2) if 5 * len(set(grams[a]) & set(grams[b])) >= 4 * len(set(grams[a]) | set(grams[b]))]
    root = list(range(len(texts)))
    for a, b in edges:
        root = [root[a] if r == root[b] else r for r in root]
    alone = {i for i in range(len(texts)) if root.count(root[i]) == 1}
    assert alone and len(set(root)) > len(alone)
    named = frame.withColumn("node", near_duplicates.node())
    found = named.join(near_duplicates.class_nodes(spark, frame), "node").groupBy("class_node").agg(F.collect_set("doc_id").alias("ids"))
    assert {frozenset(r["ids"]) for r in found.collect()} == {frozenset(i for i, r in enumerate(root) if r == own) for own in set(root)}


def test_meetings_of_a_group_of_near_copies_grow_with_the_group(spark):
    def meetings(blocks):
        groups = spark.range(100 * blocks).selectExpr("id", "1 as `group`", f"{blocks} as blocks")
        return near_duplicates.first_meetings(groups.withColumn("own", near_duplicates.own_block())).count()

    assert meetings(1) == 100
    # Two for each text, give or take the size of the first block.
    assert meetings(4) < 2.2 * 400 and meetings(40) < 2.2 * 4_000


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["root"] for r in graph.components(spark, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_quality_counts_equal_their_definitions(spark, docs, rows):
    found = quality_rules.judge_documents(docs).toPandas()
    assert len(found) == len(rows)
    texts = {i: t or "" for i, t, *_ in rows if i is not None}
    for row in found[found["doc_id"].notna()].itertuples():
        own = re.findall("[^\x20\x09-\x0d]+", texts[row.doc_id])
        runs = [tuple(own[k : k + 3]) for k in range(len(own) - 2)]
        several = {r for r in set(runs) if len(own) < 1000 and runs.count(r) > 1} if len(own) < 1000 else set(runs)
        covered = {k + j for k, r in enumerate(runs) if r in several for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(own), sum(map(len, own)), len(covered))
        assert row.base_failed == (len(own) < 50 or 100 * len(covered) > 50 * len(own))
        assert not (row.kept and row.base_failed)


def test_page_text_leaves_out_everything_beside_the_article(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><ul><li><a href='/'>menu</a></ul></nav>"
        "<div class='post-12 entry'><h1>Title &amp; more</h1><p>One\n  two<b>three</b><br>four<p>Five&nbsp;six"
        "<script>var a='</p>';</script><!-- <p>no</p> --><div class='ad-box'>buy</div><form>mail</form>"
        "<div id='comments'><p>a reader wrote a long comment here, longer than the text</p></div></div>"
        "<footer>&copy; us</footer>"
    )
    rows = [(1, "https://h.example/a", page), (2, "https://h.example/b", page.replace("12", "13")), (3, None, None), (4, "x", ""), (5, "x", "plain &lt;text")]
    found = {r["page_id"]: r["text"] for r in pages.extract_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == found[2] == "Title & more\nOne twothree four\nFive six"
    assert found[3] == found[4] == ""
    assert found[5] == "plain <text"


def test_documents_of_a_rare_language_are_not_judged_by_another(spark):
    rng = random.Random(6)
    common = [(i, sentence(rng, 300, 60), "en", "a", 0) for i in range(20)]
    rare = " ".join(f"ж{rng.randrange(150)}" for _ in range(200))
    frame = spark.createDataFrame([*common, (20, rare, "xx", "a", 0), (21, rare, "en", "a", 0), (22, "ж " * 200, "xx", "a", 0)], DOCS)
    found = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(frame).collect()}
    assert found == {i: i < 21 for i in range(23)}
    assert {r["doc_id"] for r in quality_rules.keep_good_documents(frame).collect()} == set(range(21))


def page_texts(spark, *sources):
    """The texts of made-up pages of one host."""
    rows = [(i, "https://h.example/", source) for i, source in enumerate(sources)]
    found = pages.extract_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_page_text_has_the_title_and_lead_outside_the_content_div(spark):
    body = "A long paragraph of the story. " * 9
    page = (
        "<body><div class=top>Site</div><article><h1>Title</h1><p>Lead.</p><div>By me</div>"
        f"<div class=content><p>{body}</p></div><div>Note.</div></article><div><a href=/>More of this site</a></div></body>"
    )
    flat = f"<body><article><div class=content><h1>Title</h1><p>{body}</p></div></article></body>"
    found = page_texts(spark, page, flat, flat)
    assert found == [f"Title\nLead.\nBy me\n{body.strip()}\nNote.", *[f"Title\n{body.strip()}"] * 2]


def test_class_words_do_not_discard_whole_pages_or_articles(spark):
    found = page_texts(
        spark,
        "<html class='no-menu'><body class='single no-sidebar'><article class='post has-comments'><p>One.</p></article></body></html>",
        "<body class='sidebar'><main class='social'><article class='share'><p>Two.</p><article class='comment'><p>No.</p></article></article></main>",
        "<body><div class='page with-sidebar'><p>Three.</p><div class='sidebar'>No.</div></div></body>",
    )
    assert found == ["One.", "Two.", "Three."]


def test_page_text_needs_no_container_tags(spark):
    found = page_texts(spark, "<title>t</title><h1>Title</h1><p>One.</p>", "<html><head><title>t</title><p>Two.</p>", "<ul><li>Three</ul>")
    assert found == ["Title\nOne.", "Two.", "Three"]


def test_page_text_survives_drawings_own_tags_and_forms(spark):
    found = page_texts(
        spark,
        "<body><article><p>One <svg class='i'/> two.</p><svg-icon name=x></svg-icon><p>Three.<svg><text>no</text></svg></p></article></body>",
        "<body><article><p>One.</p><template-card>Two.</template-card><select-box></select-box><p>Three.</p><select><option>no</select></article></body>",
        "<body><form action='/'><article><h1>One</h1><p>Two.</p></article><input name=q></form><form>No.</form></body>",
        "<body><article><p class='social-history'>One.</p><div class='notice-board'>Two.</div><div class='social-links'>No.</div></article></body>",
        "<body><header><h1>No</h1></header><article><header><h1>One</h1></header><p>Two.</p><header>No.</header></article></body>",
    )
    assert found == ["One two.\nThree.", "One.\nTwo.\nThree.", "One\nTwo.", "One.\nTwo.", "One\nTwo."]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.choice([3, 10, 60, 400])), None, rng.choice("aaaaaabcd"), 0) for i in range(900)] + [(901, None, None, None, 0)]
    frame = mixing.with_size(spark.createDataFrame(rows, DOCS))
    mixed = mixing.mix_documents(spark, frame)
    taken = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert all(abs(r["n"] - r["target"]) <= 0.01 * r["target"] + 3 and r["most"] <= 3 for r in taken)
    assert mixed.exceptAll(mixing.mix_documents(spark, frame.repartition(3))).count() == 0
    assert mixing.source_targets({"a": 90, "b": 10}, [1, 2, 3], 3.0) == {"b": 30.0, "a": 70.0}


@pytest.mark.parametrize("stretch", [50, 2_000])
def test_mix_fills_sources_with_a_few_very_long_documents(spark, stretch, monkeypatch):
    monkeypatch.setattr(mixing, "STRETCH_ROWS", stretch)
    rng = random.Random(7)
    rows = [(s, rng.randrange(5, 40), rng.getrandbits(62)) for s in "ab" for _ in range(6_000)]
    rows += [(s, 30_000, rng.getrandbits(62)) for s in "ab" for _ in range(3)]
    frame = spark.createDataFrame(rows, "source string, size long, _draw long")
    mixed = mixing.mix_documents(spark, frame)
    taken = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n"), F.first("target").alias("target")).collect()
    assert len(taken) == 2 and all(0.99 * r["target"] <= r["n"] <= r["target"] for r in taken)
    assert mixed.exceptAll(mixing.mix_documents(spark, frame.repartition(3))).count() == 0


def test_benchmark_passages_equal_brute_force(spark, docs, benchmark, rows):
    windows = {}
    for item in benchmark.collect():
        own = words(item["text"])
        for k in range(max(1, len(own) - 12)) if own else []:
            windows.setdefault(tuple(own[k : k + 13]), set()).add(item["item_id"])
    found = decontamination.find_benchmark(spark, docs, benchmark).collect()
    assert len(found) == len(rows)
    texts = {i: t for i, t, *_ in rows}
    for row in found:
        if row["doc_id"] is None:
            continue
        own, hit, items = words(texts[row["doc_id"]]), set(), set()
        for length in {len(w) for w in windows}:
            for k in range(len(own) - length + 1):
                if ids := windows.get(tuple(own[k : k + length])):
                    items |= ids
                    hit.update(range(k, k + length))
        assert (row["n_words"], row["n_hit"]) == (len(own), len(hit))
        assert row["items"] == sorted(str(i) for i in items if i is not None)
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(own))
    assert any(row["contaminated"] for row in found)


def test_short_benchmark_items_with_a_changed_word_are_near(spark):
    items = {n: [f"q{n}x{k}" for k in range(n)] for n in (6, 13, 15, 19)}
    changed = [(100 * n + k, " ".join(["so", *own[:k], "other", *own[k + 1 :], "then"])) for n, own in items.items() for k in range(n)]
    benchmark = spark.createDataFrame([(n, " ".join(own)) for n, own in items.items()], "item_id long, text string")
    found = decontamination.find_benchmark(spark, spark.createDataFrame([*changed, (0, "q15x3 alone")], "doc_id long, text string"), benchmark)
    got = {r["doc_id"]: len(r["items"]) + r["n_near_items"] for r in found.collect()}
    assert got == {doc_id: 1 for doc_id, _ in changed} | {0: 0}


def test_pipeline_stages_accept_odd_rows_and_empty_tables(spark, docs, benchmark, tmp_path):
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    for start in (docs, docs.limit(0)):
        current = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            current = stage(spark, current, str(tmp_path))
            assert current.columns == start.columns
        assert corpus_pipeline.STAGES[-1][1](spark, current, str(tmp_path)).count() == current.count()


def test_one_document_of_each_class_stays(spark, docs):
    kept = near_duplicates.keep_one_of_each_class(spark, docs)
    texts = [" ".join(words(r["text"])) for r in kept.collect()]
    assert len(texts) == len(set(texts))
    assert hashlib.md5(b"").digest() in {hashlib.md5(t.encode()).digest() for t in texts}
