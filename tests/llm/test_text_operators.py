"""Text operators against brute force, on small made-up texts with odd rows."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from aeroflux.llm import (encoding, fingerprints, line_dedup, mixing, near_duplicates, phrase_dedup, quality,
                          repeats, suffix_dedup, token_counts, toxicity)
from aeroflux.llm.pieces import PieceModel
from aeroflux.session import materialize

SCHEMA = "doc_id long, text string, source string, row long, piece string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{k}é"[:rng.randint(2, 5)] for k in range(400)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = prose(80)
    texts = [prose(rng.randint(1, 300)) for _ in range(30)]
    texts += [f"{prose(40)} {shared}\n{prose(30)}" for _ in range(12)] + [texts[0], texts[1] + " end", "a" * 350, "", " \n\t ", None]
    texts += ["x y " * 200, "One line.\nOne line.\nother | * line", "ß① 😀\r\n z"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return materialize(spark.createDataFrame(
        [(k, t, None if k % 7 == 3 else f"s{k % 4}", 1, "x") for k, t in enumerate(made_up_texts())], SCHEMA).repartition(3))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def model():
    return PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_repeated_strings(docs, nothing):
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in suffix_dedup.remove_repeated_strings(docs).collect()}
    seen = set()
    for k, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(data[p:p + 100])
        assert got[k] == (len(data), sum(gone), bytes(c for c, g in zip(data, gone) if not g))
    assert suffix_dedup.remove_repeated_strings(nothing).count() == 0


def test_recurring_passages(docs, nothing):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in phrase_dedup.remove_recurring_passages(docs).collect()}
    lowest = {}
    for k, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for p in range(len(words) - 49):
            if lowest.setdefault(tuple(words[p:p + 50]), k) < k:
                gone[p:p + 50] = [True] * 50
        assert got[k] == (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert phrase_dedup.remove_recurring_passages(nothing).count() == 0


@pytest.fixture(scope="module")
def footers(spark):
    """Made-up texts that nearly all have one passage, each between other words."""
    rng = random.Random(8)
    prose = lambda n: " ".join(f"w{rng.randrange(30)}" for _ in range(n))
    footer = prose(70)
    texts = [f"{prose(20)} {footer} {prose(20)}" if k % 8 else prose(90) for k in range(240)]
    return texts, materialize(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(5))


def group_sizes(monkeypatch, module):
    """The most rows with one key in every table that is handed to the last search."""
    sizes = []

    def divide(groups, *args):
        divided, settled = repeats.divide_large_groups(groups, *args)
        sizes.append(divided.groupBy(divided.columns[0]).count().agg(F.max("count")).first()[0])
        return divided, settled

    monkeypatch.setattr(repeats, "GROUP_ROWS", 20)
    monkeypatch.setattr(module, "divide_large_groups", divide)
    return sizes


def test_common_passage_is_dealt_to_many_tasks(footers, monkeypatch):
    texts, docs = footers
    sizes = group_sizes(monkeypatch, phrase_dedup)
    got = {r.doc_id: r.kept for r in phrase_dedup.remove_recurring_passages(docs).collect()}
    lowest = {}
    for k, text in enumerate(texts):
        words = text.split()
        gone = {p + j for p in range(len(words) - 49) if lowest.setdefault(tuple(words[p:p + 50]), k) < k for j in range(50)}
        assert got[k] == " ".join(w for j, w in enumerate(words) if j not in gone)
    assert max(sizes) <= 20


def test_common_string_is_dealt_to_many_tasks(footers, monkeypatch):
    texts, docs = footers
    sizes = group_sizes(monkeypatch, suffix_dedup)
    got = {r.doc_id: bytes(r.kept).decode() for r in suffix_dedup.remove_repeated_strings(docs).collect()}
    seen = set()
    for k, text in enumerate(texts):
        gone = set()
        for p in range(len(text) - 99):
            if text[p:p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(text[p:p + 100])
        assert got[k] == "".join(c for j, c in enumerate(text) if j not in gone)
    assert max(sizes) <= 20


def test_near_duplicates(docs, nothing):
    prints = {}
    for k, text in enumerate(made_up_texts()):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[p:p + 3]) for p in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {k: (f"{prints[k]:016x}", group[k]) for k in prints}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_links_of_a_large_group_connect_it(monkeypatch):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(4)]
    values = np.unique(np.array([b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(60)], np.uint64))

    def groups(links):
        label = {int(v): int(v) for v in values}
        links, changed = list(links), True
        while changed:
            changed = False
            for a, b in links:
                if label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
        return label

    every = [(int(a), int(b)) for a, b in itertools.combinations(values, 2) if (int(a) ^ int(b)).bit_count() <= 3]
    monkeypatch.setattr(near_duplicates, "DIRECT", 4)
    assert groups(near_duplicates.links_within(values)) == groups(every)


def test_pieces_match_the_library(docs, nothing, model):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {k: library.encode(t or "") for k, t in enumerate(made_up_texts())}
    encoded = encoding.encode_texts(docs.withColumnRenamed("piece", "pieces"), model)
    decoded = encoding.decode_pieces(encoded, model).collect()
    at_once = encoding.encode_texts(docs, model, decoded="text2").collect()
    assert {r.doc_id: r.text2 for r in at_once} == {r.doc_id: r.decoded for r in decoded}
    nulls = encoding.decode_pieces(encoded.selectExpr("doc_id", "if(doc_id % 2 = 0, NULL, pieces) AS pieces"), model).collect()
    assert {r.doc_id: r.decoded for r in nulls} == {r.doc_id: None if r.doc_id % 2 == 0 else r.decoded for r in decoded}
    assert {r.doc_id: list(r.pieces) for r in decoded} == want
    assert {r.doc_id: r.decoded for r in decoded} == {k: t or "" for k, t in enumerate(made_up_texts())}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, model).collect()} == {k: len(v) for k, v in want.items()}
    assert encoding.encode_texts(nothing, model).count() == 0


def test_words_next_to_punctuation_are_encoded_once(model):
    texts = ["so, so; (so) so!so", "", None, "  so,\n\nso 😀😀"]
    stretches, bounds = encoding.text_stretches(model, pa.array(texts))
    parts = stretches.to_pylist()
    assert ["".join(parts[a:b]) for a, b in itertools.pairwise(bounds)] == ["".join(model.words(t)) for t in texts]
    assert {part for part in parts if "so" in part} <= {"▁so", "so", "▁▁▁so"}


def test_unknown_neighbours_are_one_piece(spark, tmp_path):
    """A small vocabulary without byte pieces, trained on made-up words."""
    rng = random.Random(9)
    lines = [" ".join("".join(rng.choice("abcd,") for _ in range(rng.randint(1, 6))) for _ in range(8)) for _ in range(200)]
    path = str(tmp_path / "small")
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(lines), model_prefix=path, model_type="bpe", vocab_size=60, normalization_rule_name="identity",
        remove_extra_whitespaces=False, minloglevel=2)
    library = sentencepiece.SentencePieceProcessor(model_file=f"{path}.model")
    texts = ["abxyz,cd xx y", "zz", "x ab  ,,xya,b", *lines[:20]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = encoding.encode_texts(rows, PieceModel(f"{path}.model")).collect()
    assert {r.doc_id: r.pieces for r in got} == {k: library.encode(t) for k, t in enumerate(texts)}


def test_quality_measures(docs, nothing):
    got = {r.doc_id: r for r in quality.quality_measures(docs).collect()}
    for k, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        windows = [tuple(words[p:p + 8]) for p in range(len(words) - 7)]
        repeated = {p + j for p, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.n_symbols) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality.keep_good_texts(nothing).count() == 0


def test_long_regular_lines_and_words_differ():
    """Thue-Morse strings and their complements collide in polynomial hashes modulo a power of two."""
    one = "".join("ab"[k.bit_count() % 2] for k in range(4096))
    other = one.translate(str.maketrans("ab", "ba"))
    tail = " ".join("cdefghi")
    found = quality.measure_texts(quality.pa.array([f"{one}\n{other}\n{one}", f"{one} {tail} {other} {tail}"]))
    assert found["n_dup_lines"].tolist() == [1, 0]
    assert found["n_repeat_words"].tolist() == [0, 0]


def test_boilerplate_lines(spark, nothing):
    rows = [(k, f"own {k}\nAll rights reserved.\n", f"site{k}") for k in range(12)]
    rows += [(20 + k, f"few {k}\non five sites", f"site{k % 5}") for k in range(30)] + [(99, None, None), (100, "", "a")]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.remove_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: (t, 0) if i == 0 or i >= 12 else (f"own {i}\n", 1) for i, t, _ in rows}
    assert line_dedup.remove_boilerplate(nothing).count() == 0


def test_ordinary_short_lines_stay(spark):
    """Every site has each line; "Yes." stands in one of 250 documents, the notice in five."""
    copied = "This long line was copied from one site to the next, once each."
    rows = [(k, f"own {k}" + "\nYes." * (k < 12) + "\nAll rights reserved." * (k < 60) + f"\n{copied}" * (k < 12), f"site{k % 12}")
            for k in range(3000)]
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {k: t if k == 0 else t.replace("\nAll rights reserved.", "").replace(f"\n{copied}", "") for k, t, _ in rows}


def test_mix_meets_its_quotas(spark):
    docs = spark.createDataFrame([(k, "word " * (1 + k * 37 % 90), None if k % 7 == 3 else f"s{k % 4}") for k in range(400)],
                                 "doc_id long, text string, source string")
    sized = materialize(mixing.document_sizes(docs, F.array("source")))
    sizes = {r.source: r.n for r in sized.select(F.col("sources")[0].alias("source"), "size").groupBy("source").agg(F.sum("size").alias("n")).collect()}
    targets = mixing.weighted_targets(sizes, {s: 1 + k for k, s in enumerate(sizes)})
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    plan = mixing.plan_mix(sized, {s: round(t) for s, t in targets.items()})
    taken = mixing.take_copies(docs.join(sized.select("doc_id", "size"), "doc_id"), plan, F.array("source"))
    assert taken.agg(F.max("copies")).first()[0] <= 3
    for r in taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n")).collect():
        assert abs(r.n - targets[r.source]) <= 0.05 * targets[r.source]


def test_mix_takes_documents_without_words_once(spark):
    rows = [(k, ("word " * 9, " \n", "", None)[k % 4], f"s{k % 3}") for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = materialize(mixing.document_sizes(docs, F.array("source")))
    plan = mixing.plan_mix(sized, {"s0": 225, "s1": 135, "s2": 45})
    copies = {r.doc_id: r.copies for r in mixing.take_copies(docs, plan, F.array("source")).collect()}
    assert {copies[k] for k in range(120) if k % 4} == {1} and len(copies) == 120
    assert [9 * sum(copies[k] for k in range(s, 120, 3) if k % 4 == 0) for s in range(3)] == [225, 135, 45]
    none = docs.limit(0)
    assert mixing.take_copies(none, mixing.plan_mix(mixing.document_sizes(none, F.array("source")), {}), F.array("source")).count() == 0


def test_flow_reroutes_shared_documents():
    flow = mixing.route_words({("a", "b"): 10, ("a",): 10}, {"a": 10, "b": 10}, max_passes=1)
    assert flow == {("a", "b"): {"a": 0, "b": 10}, ("a",): {"a": 10}}


def test_fingerprints_of_versions(docs, nothing):
    texts = [t or "" for t in made_up_texts()]
    got = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    for k, text in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[k - 1][:half]
        assert (got[k].n_chars, got[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[k].near_next <= 1 and (got[k].near_edited == 1 or edited != text)
    assert got[0].fingerprint == got[42].fingerprint != got[1].fingerprint
    assert fingerprints.compare_with_next(nothing).count() == 0


def test_next_document_with_large_ids(spark):
    rng = random.Random(9)
    ids = sorted({rng.randrange(1 << 62) for _ in range(400)}, reverse=True)
    texts = [f"text {k} " * rng.randint(1, 9) for k in range(len(ids))]
    df = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.edited_sha256 for r in fingerprints.compare_with_next(df).collect()}
    for k, text in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[(k + 1) % len(texts)][:half]
        assert got[ids[k]] == hashlib.sha256(edited.encode()).hexdigest()


def test_unigram_words_get_their_best_segmentation():
    """A vocabulary with made-up scores stands in for a trained unigram model."""
    model = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), kind="unigram")
    rng = random.Random(6)
    model.scores = {piece: -rng.uniform(1, 12) for piece in model.scores}
    model.unknown_score = -30.0

    def best(word):
        cuts = itertools.product((False, True), repeat=len(word) - 1)
        pieces = ([word[a:b] for a, b in itertools.pairwise([0, *(k for k, cut in enumerate(c, 1) if cut), len(word)])] for c in cuts)
        return max((sum(model.scores[p] for p in each), each) for each in pieces if all(p in model.ids for p in each))[1]

    words = {"▁" + "".join(rng.choice("abest") for _ in range(rng.randint(1, 8))) for _ in range(60)}
    assert {word: ids for word, ids in encoding.encode_words(model, words)} == {word: [model.ids[p] for p in best(word)] for word in words}


def test_versions_without_punctuation_are_alike():
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(60)), "".join(chr(0x4E00 + rng.randrange(900)) for _ in range(200)),
             "again " * 30, "forty letters and not one mark among them"]
    other = "".join(chr(0x61 + rng.randrange(26)) for _ in range(400))
    half = [t[:len(t) - len(t) // 2] + other[:len(t) // 2] for t in texts]
    longer = [f"new {t}" for t in texts[:2]]
    compare = lambda a, b: fingerprints.likeness(fingerprints.paragraph_digests(a), fingerprints.paragraph_digests(b), len(a))
    assert (compare(texts, half) > 0).all()
    assert (compare(texts[:2], longer) > 0.5).all()
    assert (compare(texts, [other] * 4) == 0).all()


def test_toxic_words_are_learnt_and_found():
    """The insults and texts are invented for the test."""
    rng = random.Random(1)
    text = lambda bad: " ".join([*(f"word{rng.randrange(300)}" for _ in range(40)), *["grumbol"] * bad, "calm", "end"])
    labels = np.array([k % 4 == 0 for k in range(600)], np.int64)
    texts = [text(int(y)) for y in labels]
    tagger = toxicity.fit_tagger(texts[:400], labels[:400])
    data, bounds = toxicity.utf8_bytes(toxicity.pa.array(texts[400:]))
    found = toxicity.tokens(data, bounds)
    scores = tagger.scores(tagger.words(found), found.rows, 200)
    assert ((scores >= toxicity.THRESHOLD) == labels[400:]).mean() > 0.95


def test_marginals_equal_those_of_all_taggings():
    rng = np.random.default_rng(3)
    odds, change = rng.normal(size=9), rng.normal(size=(2, 2))
    begins = np.isin(np.arange(9), [0, 4])
    weights, toxic = 0.0, np.zeros(9)
    for tags in itertools.product((0, 1), repeat=9):
        moves = sum(change[tags[k - 1], tags[k]] for k in range(9) if not begins[k])
        weight = np.exp(np.dot(odds, tags) + moves)
        weights, toxic = weights + weight, toxic + weight * np.array(tags)
    assert np.allclose(toxicity.marginals(odds, begins, change)[0], toxic / weights)


def test_toxicity_learns_from_a_bounded_sample(spark, monkeypatch):
    """Odd rows and labels, all invented: repeated and null ids, null texts, labels that disagree."""
    docs = spark.createDataFrame([(k, "x" * 100) for k in range(50)] + [(3, "again"), (50, "y" * 5000), (51, None), (None, "no id")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(52)] + [(2, 1), (4, None), (None, 1)], "doc_id long, toxic int")
    learnt = []
    monkeypatch.setattr(toxicity, "fit_tagger", lambda texts, y: learnt.append((texts, y.tolist())))
    toxicity.learn_toxicity(docs, labels)
    toxicity.learn_toxicity(docs, labels, sample=20)
    toxicity.learn_toxicity(docs.limit(0), labels.limit(0))
    (texts, y), (few, _), (none, _) = learnt
    assert len(texts) == 53 and y[:6] == [0, 1, 1, 1, 1, 0] and "y" * 5000 in texts
    assert 20 <= len(few) <= 21  # one id has two texts
    assert none == []


def test_scores_of_odd_texts(spark, nothing):
    tagger = toxicity.fit_tagger([], np.zeros(0, np.int64))
    rows = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "calm words " * 20_000)], "doc_id long, text string")
    assert [(r.predicted, r.toxic_spans) for r in toxicity.score_texts(rows, tagger).collect()] == [(0, [])] * 4
    assert toxicity.score_texts(nothing, tagger).count() == 0
