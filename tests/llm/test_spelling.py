"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

from clickwise.llm.spelling import spelling_variants, trie_nodes
from clickwise.session import scratch_dir


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts: list[str | None], least_letters: int, least_count: int, ratio: int) -> set[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    around = {w: [v for v in counts if near(v, w)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v), default=None) for w, found in around.items()}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(around[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_brute_force(spark):
    rng, texts = random.Random(4), [None, "", "123 !", "É É é ÀÀ", "x" * 30_000 + " " + "x" * 30_001]
    for _ in range(60):  # made-up words over few letters, so that many are close and many repeat a letter
        word = "".join(rng.choices("abÉé", k=rng.randrange(1, 7)))
        texts.append(f"{word.upper()}, " * 5 ** rng.randrange(4) + "".join(rng.choices("ab", k=4)))
    texts += texts[5:9]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    for sizes in ((1, 1, 2), (3, 2, 5)):
        found = spelling_variants(docs, least_letters=sizes[0], least_count=sizes[1], ratio=sizes[2]).collect()
        assert {tuple(r) for r in found} == expected(texts, *sizes) and len(found) > 20
    assert spelling_variants(docs.limit(0)).count() == 0


def test_numbers_of_a_trie(spark):
    words = {"".join(random.Random(i).choices("ab", k=1 + i % 9)) for i in range(300)}
    for backwards in (False, True):
        numbers = {}
        table = spark.createDataFrame([(w,) for w in words], "word string")
        for row in trie_nodes(table, scratch_dir(spark, "trie"), backwards=backwards).collect():
            path = row.word[::-1] if backwards else row.word
            for depth, node in enumerate(row.nodes):
                assert numbers.setdefault(path[:depth], node) == node
        assert len(set(numbers.values())) == len(numbers) and words <= {p[::-1] if backwards else p for p in numbers}
