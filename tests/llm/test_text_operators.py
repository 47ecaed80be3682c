"""Text operators against brute-force versions, on invented rows that include odd ones."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wattline.llm import decontamination, jaccard_join, lattice, licenses, main_text, quality_rules, repeats, sharding, source_mix, toxicity

VOCABULARY = [a + b for a in ("ba", "né", "to", "Ri", "su") for b in ("k", "lo", "mi", "ß", "ter", "x")]


def sentence(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, blanks, copies, near copies, a passage shared by many, one long text."""
    rng = random.Random(5)
    plain = [sentence(rng, rng.randint(1, 150)) for _ in range(40)]
    passage = sentence(rng, 120)
    near = [" ".join(w if i != k else "edited" for i, w in enumerate(plain[0].split() + passage.split())) for k in range(0, 60, 9)]
    framed = [f"{sentence(rng, 30)}\n{passage}\t{sentence(rng, 20 + i)}" for i in range(6)]
    return [None, "", " \n\t", "one", "ONE", *plain, *plain[:4], plain[1], *near, *framed, sentence(rng, 5000), "ab" * 500]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, `odd.name` string")


def test_similar_groups_equal_all_pairs(documents, texts):
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(documents).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("sizes", [(3000, 3000), (5000, 4000), (2100, 2000)])
def test_long_sketches_rule_out_unlike_sets_but_never_exceed_the_true_difference(sizes):
    rng = np.random.default_rng(1)
    common = rng.integers(0, 2**63, 1500).astype(np.uint64)
    a, b = (np.unique(np.append(common, rng.integers(0, 2**63, n - 1500).astype(np.uint64))) for n in sizes)
    found = jaccard_join._least_difference(jaccard_join._long_sketch(a), jaccard_join._long_sketch(b))
    assert found <= len(np.setxor1d(a, b))
    assert found * 175 > sum(sizes) * 25


def test_repeated_passages_equal_all_windows(documents, texts):
    length = 400
    encoded = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + length] for t in encoded for i in range(len(t) - length + 1))
    found = {r.doc_id: r for r in repeats.remove_repeats(documents).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(encoded):
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            removed[start : start + length] |= times[text[start : start + length]] > 1
        kept = bytes(b for b, r in zip(text, removed) if not r)
        assert (found[i].n_bytes, found[i].n_removed, found[i].kept_sha256) == (len(text), removed.sum(), sha256(kept).hexdigest())


def test_benchmark_passages_equal_all_windows(spark, documents, texts):
    items = {"a": " ".join(texts[10].split()[:14]), "b": "ONE", "c": "", "d": None, "e": "never seen"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    split = lambda t: (t or "").encode().translate(decontamination.PLAIN).split()
    windows = defaultdict(set)
    for name, text in items.items():
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])].add(name)
    for row in decontamination.find_passages(documents, benchmark).collect():
        words, hit, names = split(row.text), set(), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= owners
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names))
        assert sum(len(split(row.text[s.start : s.end])) for s in row.spans) == len(hit)


def test_benchmark_in_parts_marks_the_same_words(spark, documents, texts):
    # Items that adjoin in a document fall into different parts; one item is longer than a part.
    words = texts[-2].split()
    items = [("a", " ".join(words[:12])), ("c", " ".join(words[100:300])), ("b", " ".join(words[12:24])), ("d", "ONE"), ("e", None), (None, texts[10])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = documents.withColumn("Items", F.lit("replaced"))
    whole = decontamination.find_passages(rows, benchmark)
    parts = decontamination.find_passages(rows, benchmark, part_chars=300)
    assert parts.columns == whole.columns
    assert sorted(parts.collect(), key=lambda r: r.doc_id) == sorted(whole.collect(), key=lambda r: r.doc_id)
    assert len(list(decontamination._parts(benchmark, 10, 300))) > 2


def test_shards_are_a_reproducible_permutation(documents):
    rows = documents.union(documents.limit(5))
    found = sharding.shard_rows(rows, 4).collect()
    again = sharding.shard_rows(rows.repartition(7), 4).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_rows(rows.limit(0), 4).count() == 0


@pytest.mark.parametrize("n", [1, 2, 10, 1000, 4097])
def test_permutation_is_one_to_one(n):
    assert sorted(sharding.permute(np.arange(n), n, 3)) == list(range(n))


def test_mix_comes_near_its_targets(documents):
    taken = defaultdict(int)
    targets = {}
    for row in source_mix.mix_sources(documents, block_words=16).collect():
        assert row.taken <= 3 * row["size"]
        taken[row.source] += row.taken
        targets[row.source] = row.target
    assert all(abs(taken[s] - t) <= 64 for s, t in targets.items())
    assert source_mix.capped_targets([10, 90], [5, 2], 3) == [30, 70]


def test_mixed_corpus_keeps_documents_without_words_once(spark, documents, texts):
    kept = Counter(r.doc_id for r in corpus_pipeline.mix(spark, documents.select("doc_id", "text", "source"), "").collect())
    blank = [i for i, text in enumerate(texts) if not (text or "").split()]
    assert len(blank) == 3
    assert [kept[i] for i in blank] == [1, 1, 1]


def test_counts_and_certified_cutoffs(spark):
    assert quality_rules._counts(b"a b c a b c\nx #1\n\nx #1\n") == (10, 12, 2, 0, 3, 1, 6)
    assert quality_rules.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)
    rows = [(i, "en", "### ###" if i % 5 == 0 else "plain words", int(i % 5 != 0)) for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string, quality int")
    measured = quality_rules.measure_texts(documents.drop("quality"))
    cutoffs = quality_rules.certified_cutoffs(measured, documents.select("doc_id", "quality"), "lang")
    rejected = quality_rules.apply_rules(measured, cutoffs, "lang").where(F.size("rejected_by") > 0)
    assert rejected.count() == 800
    few = documents.select("doc_id", "quality").limit(20)
    assert quality_rules.certified_cutoffs(measured, few, "lang") == {}


def test_license_places(spark):
    rows = [
        (1, "MIT License, the mit  license"), (2, None), (3, "the GNU General-Public License"), (4, "general license public"),
        (5, "Permission is hereby granted, wholly free of charge, to any person obtaining copies of this software"),
    ]
    spans = licenses.license_spans(spark.createDataFrame(rows, "id long, text string"), "id").collect()
    assert sorted((s.id, s.label, s.whole, s.first_word) for s in spans) == [
        (1, "mit", True, 0), (1, "mit", True, 3), (3, "gpl", True, 2), (5, "mit", False, 0)
    ]


def test_lattice_sums_over_all_cuts():
    subwords = {"": -1.0, "▁a": -1.0, "▁": -2.0, "a": -1.5, "b": -0.5, "ab": -3.0, "▁ab": -4.0}
    cuts = [("▁a", "b"), ("▁", "a", "b"), ("▁", "ab"), ("▁ab",)]
    expected = np.log10(sum(np.exp(sum(subwords[p] for p in cut)) for cut in cuts))
    assert lattice.Lattice(subwords).score(b"ab") == pytest.approx(expected, abs=1e-6)


def test_toxic_sentences_are_found_from_document_labels(spark):
    # Invented texts; the word "vile" stands for an insult.
    rng = random.Random(2)
    rows = []
    for i in range(400):
        sentences = [sentence(rng, 6) for _ in range(4)]
        if i % 4 == 0:
            sentences[rng.randrange(4)] += " vile"
        rows.append((". ".join(sentences), int(i % 4 == 0)))
    weights = toxicity.fit(rows[:300])
    held_out = spark.createDataFrame([*rows[300:], ("", 0), (None, 0)], "text string, toxic int")
    for row in toxicity.score_toxicity(held_out, weights).collect():
        assert (row.score >= 0.5) == row.toxic
        assert all("vile" in row.text[s.start : s.end] for s in row.offending)


def test_article_text():
    page = (
        "<html><body><nav><a href=x>Menu</a></nav><article><h1>A &lt;b&gt;</h1><p>First  <i>long</i> paragraph<br>goes on"
        "<p>Second.</p><div class='comments'><p>Reader says</p></div></article><footer>End</footer></body></html>"
    )
    assert main_text.main_text(page) == "A <b>\nFirst long paragraph goes on\nSecond."
    assert main_text.main_text("") == ""


def paragraphs(name, n, length):
    return [f"{name}{i} ".ljust(length, "x") for i in range(n)]


@pytest.mark.parametrize("tag", ["div", "section", "article"])
@pytest.mark.parametrize("links", [0, 15])
def test_article_split_over_containers_is_whole(tag, links):
    # Made-up page: two sections of unequal length, with or without an unmarked list of links.
    first, second = paragraphs("a", 10, 300), paragraphs("b", 2, 80)
    inside = lambda lines: f"<{tag}>" + "".join(f"<p>{line}</p>" for line in lines) + f"</{tag}>"
    menu = "<div>" + "".join(f"<a href=/{i}>Page {i}</a> | " for i in range(links)) + "</div>"
    page = f"<html><body>{menu}<h1>Title</h1>{inside(first)}Between <a href=x>them</a>{menu}{inside(second)}{menu}</body></html>"
    assert main_text.main_text(page).split("\n") == ["Title", *first, "Between them", *second]


@pytest.mark.parametrize("tag", ["div", "article", "main"])
@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class='post no-comments'", "div id=sidebar-layout", "form action=/"])
def test_marked_wrapper_keeps_its_article(tag, wrapper):
    # Made-up page: one element around the article and the parts that do not belong to it.
    lines = paragraphs("a", 4, 200)
    article = f"<{tag}><h1>Title</h1>" + "".join(f"<p>{line}</p>" for line in lines) + f"</{tag}>"
    others = "<div class=sidebar><p>Other pages</p></div><div id=comments><article class=comment-body>Reader says</article></div>"
    search = "<label>Find <input></label><button>Go</button>" if wrapper.startswith("form") else "<form><label>Find <input></label></form>"
    page = f"<html><body><{wrapper}>{search}{article}{others}</{wrapper.split()[0]}><div class=footer>End</div></body></html>"
    assert main_text.main_text(page).split("\n") == ["Title", *lines]


def test_teasers_in_a_marked_part_stay_out():
    # Made-up page whose only <article> elements are teasers of other pages.
    lines = paragraphs("a", 4, 200)
    teasers = "<div class=related>" + "<article><p>Another page in short</p></article>" * 5 + "</div>"
    page = "<html><body><div>" + "".join(f"<p>{line}</p>" for line in lines) + f"</div>{teasers}</body></html>"
    assert main_text.main_text(page).split("\n") == lines


def test_long_advert_beside_a_short_article_stays_out():
    # Made-up page with more text in the advert than in the article.
    page = "<body>Loose<div class=ad>Buy this and that, here and now.</div><article><p>Brief news.</p></article></body>"
    assert main_text.main_text(page).split("\n") == ["Loose", "Brief news."]
