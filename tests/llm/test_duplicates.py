"""Near duplicates of texts and vectors, and nearest neighbours, against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from barcast.llm import near_duplicates as nd
from barcast.llm.components import connected_components
from barcast.llm.subspaces import near_vectors


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def family_texts():
    """Made-up texts: copies of one text with more and more words changed, and a passage that many share."""
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10_000)}"
    base, passage = [word() for _ in range(150)], [word() for _ in range(40)]
    texts = []
    for k in range(150):
        copy = list(base)
        for _ in range(k % 9):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(rng.randrange(0, 30))] + passage) for _ in range(100)]
    return texts + [None, "", "  ", "one two", "One  TWO", "one two three", texts[0], texts[0].upper()]


def test_texts_match_brute_force(spark):
    texts = dict(enumerate(family_texts()))
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"\S+", (text or "").lower())
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(texts, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(texts, links)
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, component_id int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in nd.near_duplicates(docs).collect()}
    assert found == {k: (len(sets[k]), expected[k]) for k in texts}
    assert nd.near_duplicates(docs.where("false")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 40, 200])
def test_similar_sets_share_a_signature(size):
    rng = np.random.default_rng(size)
    for _ in range(40):
        pool = rng.integers(0, 1 << 63, 2 * size + 4).astype(np.uint64)
        often = dict(zip(pool.tolist(), rng.choice([2, 3, 70, 500], len(pool)).tolist()))
        one = set(pool[:size].tolist())
        two = set(one)
        for extra in pool[size:].tolist():  # change the second set as far as the threshold allows
            other = (two | {extra}) if rng.random() < 0.5 else two - {next(iter(two & one))}
            if other and 100 * len(one & other) >= 80 * len(one | other):
                two = other
        keys = [set(nd.signatures(np.sort(np.array(list(s), np.uint64)), np.array([often[x] for x in sorted(s)]), 80).tolist()) for s in (one, two)]
        assert keys[0] & keys[1]


def test_components_of_a_long_path(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, 101), (101, 101), (None, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), 100: 100, 101: 100}


def vectors():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(260, 16))
    x[100:200] = x[:100] + rng.normal(size=(100, 16)) * rng.uniform(0, 0.6, (100, 1))
    x[200:230] = x[0]
    rows = [(k, [float(np.float32(c)) for c in v], k % 2 if k < 200 else 0) for k, v in enumerate(x)]
    return rows + [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 0), (304, rows[0][1], None),
                   (305, [1.0, 2.0], 0), (306, [], 0)]


def cosines(rows):
    good = [(k, np.array(v, float), g) for k, v, g in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    return {(a, b): float(x @ y / np.sqrt((x @ x) * (y @ y))) for (a, x, g), (b, y, h) in combinations(good, 2) if len(x) == len(y)}, good


def test_near_vectors_match_brute_force(spark):
    rows = vectors()
    label = {k: g for k, _, g in rows}
    links = [p for p, c in cosines(rows)[0].items() if c >= 0.93 and label[p[0]] is not None and label[p[0]] == label[p[1]]]
    expected = components(label, links)
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        k: (sum(k in p for p in links), expected[k], expected[k] == k) for k in label}
