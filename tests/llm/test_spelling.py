"""Spelling variants against pairwise comparison of all words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from gradlens.llm.spelling import spelling_variants


def near(a, b):
    """Whether exactly one edit turns ``a`` into ``b``: the plain definition, edit by edit."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    near_words = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in near_words.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near_words[w]), counts.get(form.get(w))))
    return rows


def test_variants_equal_pairwise_comparison(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abÀé", k=rng.randint(1, 9))) for _ in range(500)} | {"a" * n for n in range(1, 12)}
    counts = Counter({w: rng.choice([1, 2, 3, 5, 9, 40]) for w in sorted(words)})
    texts = [" ".join(w if rng.random() < 0.8 else w.replace("a", "A").replace("b", "B") for _ in range(n)) for w, n in counts.items()]
    docs = spark.createDataFrame([(t, 1, "x") for t in [*texts, None, "", "-1,2. ", *["longword" * 3000] * 3]], "text string, n long, word string")
    counts["longword" * 3000] = 3
    for least, often, tile in [(5, 3, 1024), (1, 1, 7), (3, 2, 50)]:
        kept = {w: n for w, n in counts.items() if len(w) >= least and n >= often}
        rows = spelling_variants(docs, min_length=least, min_count=often, tile=tile).collect()
        assert len(rows) == len(kept) and {tuple(r) for r in rows} == expected(kept)


def test_texts_without_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("",), ("12 3",)], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
