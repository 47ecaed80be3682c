"""Mixes of sources of very different sizes."""

import pytest

from wattline.llm.source_mix import mix_sources


def test_a_small_source_stops_at_three_times_its_size(spark):
    rows = [(i, "w " * 10, "a") for i in range(200)] + [(1000 + i, "w " * (i % 90), "b") for i in range(3000)]
    rows += [(5000 + i, "w " * 40, None) for i in range(500)] + [(6000, None, "b")]
    taken = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=64)
    plan = taken._jdf.queryExecution().toString()
    assert "SortMergeJoin [source_no" in plan
    found = taken.collect()
    sizes = {"a": 2000, "b": sum(i % 90 for i in range(3000)), None: 20_000}
    total = sum(sizes.values())
    # Weights are 5, 2 and 1: "a" is full at 6,000 words, then the last source at 60,000 or its share.
    targets = {"a": 6000.0, "b": (total - 6000) * 2 / 3, None: (total - 6000) / 3}
    assert {r.source: r.target for r in found} == pytest.approx(targets) and {r.source: r.source_size for r in found} == sizes
    for source, target in targets.items():
        assert sum(r.taken for r in found if r.source == source) == pytest.approx(target, abs=130)
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in found)
