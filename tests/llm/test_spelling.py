"""Spelling variants against a comparison of all words with all others."""

import random
import re
from collections import Counter

from wattline.llm.spelling import RUN, count_words, group_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :] and len(a) == len(b))


def expected(texts):
    counts = Counter("".join(c.lower() if c.isascii() else c for c in run) for t in texts for run in re.findall(RUN, t or "") if len(run) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abÉéoÿ") for _ in range(rng.randint(4, 8))) for _ in range(60)] + ["aaaaa", "aaaaaa", "aaaaaaa", "ababababab", "z" * 3000]
    for word in words[:40]:  # made-up misspellings, and misspellings of those
        for _ in range(4):
            i, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:i] + rng.choice("abxÉ") * (kind > 0) + word[i + (kind < 2) :]
            words.append(word)
    texts = [" ".join(w for w in words for _ in range(rng.choice((0, 1, 1, 2, 9)))) for _ in range(5)] + [None, "", "12 ?", "Ababababab", "x" * 3001]
    texts.append("lanter " * 3 + "lantern " * 7 + "lanterns " * 20)
    found = group_variants(count_words(spark.createDataFrame([(t,) for t in texts], "text string"))).collect()
    assert {tuple(r) for r in found} == expected(texts) and len(found) == len({r.word for r in found})
    assert any(r.form and r.root != r.form for r in found)


def test_no_words_give_no_rows(spark):
    assert group_variants(count_words(spark.createDataFrame([("",), (None,)], "text string"))).count() == 0
