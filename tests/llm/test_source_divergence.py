"""Source audit against plain loops over whole numbers, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

from aeroflux.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(docs, least, top):
    times, held = defaultdict(Counter), defaultdict(Counter)
    groups = defaultdict(set)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        words = TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        groups[lang].add(source)
        times[lang, source].update(words)
        held[lang].update(set(words))
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def ranked(source, part, values, limit):
            order = sorted(values, key=lambda x: (-x[1], x[0].encode()))[:limit]
            found.update((lang, source, part, item, value, rank) for rank, (item, value) in enumerate(order, 1))

        own = {s: shares(times[lang, s]) for s in sources}
        whole = shares(sum((times[lang, s] for s in sources), Counter()))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            ranked(s, "pair", [(o, sum(apart(own[s][t], own[o][t]) for t in kept)) for o in sources if o != s], None)
            ranked(s, "term", [(t, apart(own[s][t], whole[t])) for t in kept if times[lang, s][t] and own[s][t] > whole[t]], top)
    return found


def audit(spark, docs, least=3, top=4):
    df = spark.createDataFrame([(*d, "x") for d in docs], "lang string, source string, text string, term string").repartition(3)
    rows = source_divergence.audit_sources(df, least, top).collect()
    got = {tuple(r) for r in rows}
    assert len(got) == len(rows)
    return got


def made_up(rng):
    docs = []
    for k in range(150):
        words = [rng.choice(["the", "OF", "Über", "naïve", "x1y", "漢字", f"w{chr(97 + k % 9)}", f"v{chr(97 + rng.randint(0, 25))}"]) for _ in range(rng.choice([1, 8, 90]))]
        docs.append((rng.choice(["en", "de", None]), rng.choice(["", None, "a", "b", "ä", "site"]) if k % 3 else f"s{k % 21}", " ".join(words)))
    # A source without words, a language without kept words, one with a single source, repeated rows
    return docs + [("en", "mute", None), ("en", "mute", "12 !"), ("xx", "p", "rare"), ("xx", "q", ""), ("yy", "alone", "a a a")] + docs[:5]


def test_audit_equals_plain_loops(spark, monkeypatch):
    docs = made_up(random.Random(8))
    want = expected(docs, 3, 4)
    assert audit(spark, docs) == want
    monkeypatch.setattr(source_divergence, "SOURCES_IN_BLOCK", 3)
    monkeypatch.setattr(source_divergence, "TERMS_IN_BLOCK", 7)
    monkeypatch.setattr(source_divergence, "GATHERED", 20)
    assert audit(spark, docs) == want


def test_large_counts_keep_their_exact_shares(spark):
    from pyspark.sql import functions as F

    rows = [(10**14 + 7, 3 * 10**14 + 1, 10**6), (0, 5, 3), (5, 5, 1), (0, 0, 0)]
    got = [r[0] for r in spark.createDataFrame(rows, "n long, total long, terms long").select(
        source_divergence.share(F.col("n"), F.col("total"), F.col("terms"))).collect()]
    assert got == [1 + 10**9 * (n + 2) // (total + 2 * terms) if terms else None for n, total, terms in rows]


def test_no_documents(spark):
    assert audit(spark, []) == set()
