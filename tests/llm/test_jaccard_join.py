"""Large groups of near copies without a common original."""

import random

from wattline.llm import components, jaccard_join
from wattline.llm.staging import in_few_files, staged


def test_compared_pairs_grow_in_proportion_to_a_group(spark, monkeypatch):
    compared, close_pairs = [], jaccard_join._close_pairs

    def counted(entries, percent, partners, turn):
        pairs = close_pairs(entries, percent, partners, turn)
        compared[-1] += pairs.count()
        return pairs

    monkeypatch.setattr(jaccard_join, "_close_pairs", counted)
    for copies in (300, 1200):
        compared.append(0)
        rng = random.Random(copies)
        words = [f"w{i}" for i in range(200)]
        rows = []
        for i in range(copies):  # made-up copies, each with three words changed
            text = list(words)
            for place in rng.sample(range(200), 3):
                text[place] = f"x{rng.random()}"
            rows.append((i, " ".join(text)))
        sets = [{tuple(t.split()[i : i + 5]) for i in range(196)} for _, t in rows]
        groups = {r.component_id for r in jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        group = list(range(copies))
        for a in range(copies if copies < 500 else 0):
            for b in range(a):
                if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = [low if g == high else g for g in group]
        assert groups == (set(group) if copies < 500 else {0})
    assert compared[1] < 8 * compared[0] + 1000


def test_sets_are_grouped_again_only_after_new_links(spark, monkeypatch):
    grouped, connected = [], jaccard_join.connected
    monkeypatch.setattr(jaccard_join, "connected", lambda links: grouped.append(1) or connected(links))
    # Made-up texts; every two share a phrase and nothing else.
    rows = [(i, f"p{i // 2} q r s t " + " ".join(f"w{i}x{k}" for k in range(3))) for i in range(60)]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == 60
    assert len(grouped) == 1


def test_narrow_columns_are_compared_once(spark, monkeypatch):
    compared, close_pairs = [], jaccard_join._close_pairs

    def noted(entries, *how):
        compared.extend(r.column_id for r in entries.select("column_id").distinct().collect())
        return close_pairs(entries, *how)

    monkeypatch.setattr(jaccard_join, "_close_pairs", noted)
    # Made-up texts; every three share a phrase and nothing else.
    rows = [(i, f"p{i // 3} q r s t " + " ".join(f"w{i}x{k}" for k in range(3))) for i in range(60)]
    jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert compared and len(compared) == len(set(compared))


def test_sketches_are_not_moved_for_sets_of_unlike_sizes(spark, monkeypatch):
    moved, verify = [], jaccard_join._verify
    monkeypatch.setattr(jaccard_join, "_verify", lambda pairs, *how: moved.append(pairs.count()) or verify(pairs, *how))
    # Made-up texts; each long one shares a phrase with a short one.
    rows = [(i, f"p{i // 2} q r s t " + " ".join(f"w{i}x{k}" for k in range(40 * (i % 2)))) for i in range(60)]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == 60
    assert not any(moved)


def test_links_are_found_in_narrow_and_wide_columns(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "NARROW", 4)
    monkeypatch.setattr(jaccard_join, "PARTNERS", 1)
    rng = random.Random(3)
    rows, sets = [], []
    for family in range(12):  # made-up families of 2 to 13 near copies
        words = [f"f{family}w{i}" for i in range(80)]
        for _ in range(family + 2):
            text = list(words)
            for place in rng.sample(range(80), 2):
                text[place] = f"x{rng.random()}"
            rows.append((len(rows), " ".join(text)))
            sets.append({tuple(text[i : i + 5]) for i in range(76)})
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(enumerate(group))


def test_rows_without_id_or_text_and_repeated_ids_stay(spark):
    # Made-up odd rows.
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "A b c d e f"), (None, None), (2, None), (3, " "), (None, "x y"), (4, "x y"), (None, "z")]
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, 2, 1), (1, 2, 1), (None, 2, 1), (None, 0, None), (2, 0, 2), (3, 0, 3), (None, 1, 4), (4, 1, 4), (None, 1, None)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_long_chains_of_links_need_few_rounds(spark, monkeypatch):
    rounds, staged = [], components.staged
    monkeypatch.setattr(components, "staged", lambda df, name: rounds.append(name) or staged(df, name))
    nodes = random.Random(1).sample(range(200), 200)
    links = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")
    assert {(r.node, r.component) for r in components.connected(links).collect()} == {(n, 0) for n in nodes}
    assert rounds.count("labels") < 16


def test_few_rows_are_staged_in_few_files(spark):
    rows = staged(in_few_files(spark.range(0, 1000, 1, 200), 1000), "few-rows")
    assert len(rows.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in rows.collect()) == list(range(1000))
