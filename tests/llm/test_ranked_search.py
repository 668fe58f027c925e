"""Ranked search against scoring every pair by hand, on made-up texts."""

import math
import random
import re
from collections import Counter

from aeroflux.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def made_up(rng, n_words):
    return " ".join(rng.choice(["the", "of", "Räuber", "x1", "É", "éa"] + [f"W{k}" for k in range(60)]) for _ in range(n_words))


def expected(docs, items, top):
    split = [(k, terms(t)) for k, t in docs]
    split = [(k, w) for k, w in split if w]
    n_all, all_terms = len(split), sum(len(w) for _, w in split)
    df = Counter(t for _, w in split for t in set(w))
    found = set()
    for item, text in set(items):
        scored = []
        for doc_id, words in split:
            tf, m = Counter(words), 25 + 75 * len(words) * n_all // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in terms(text) if tf[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        found |= {(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:top], 1)}
    return found


def search(spark, docs, items, top=4):
    rows = ranked_search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), top).collect()
    got = {(r.item_id, r["rank"], r.doc_id, r.score) for r in rows}
    assert len(got) == len(rows)
    return got


def test_ranks_equal_those_of_scoring_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    docs = [(7 * k - 50, made_up(rng, rng.choice([1, 5, 40, 400]))) for k in range(90)]
    docs += [(1000 + k, docs[5][1]) for k in range(6)]  # ties
    docs += [(2000, None), (2001, ""), (2002, " .,! "), (None, docs[5][1]), (1 << 60, "ß " * 3000)]
    items = [(k, made_up(rng, rng.randint(1, 30))) for k in range(12)] + [(50, None), (51, "!?"), (52, "nowhere"), (53, "ß ß the"), (3, made_up(rng, 3))]
    items = items[:3] + items[4:] + [items[0]]  # a repeated item
    assert search(spark, docs, items) == expected(docs, items, 4)
    # Items that don't fit into one index are searched for in several passes; scoring goes in small steps.
    monkeypatch.setattr(ranked_search, "INDEX_BYTES", 200)
    monkeypatch.setattr(ranked_search, "SCORED_AT_ONCE", 100)
    assert search(spark, docs, items) == expected(docs, items, 4)


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a")]) == set()
    assert search(spark, [(1, "a")], []) == set()
    assert search(spark, [(1, None)], [(1, "a")]) == set()
