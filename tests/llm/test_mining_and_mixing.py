"""Source mixing, hard negatives and ranked search against brute-force versions over small made-up tables."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from custlens.llm import mixing, negatives, ranked_search


def sizes_and_targets(rows, weights=(5, 2, 1), share=1.5, limit=2):
    """Words per source and the words to take of it, shared again until no source is above its limit."""
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(re.findall(mixing.WORD, text or ""))
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[n % len(weights)] for n, source in enumerate(order)}
    goal, open_sources, targets = share * sum(sizes.values()), set(order), {}
    while open_sources:
        per_weight = (goal - sum(targets.values())) / sum(weight[source] for source in open_sources)
        full = {source for source in open_sources if weight[source] * per_weight > limit * sizes[source]}
        if not full:
            return sizes, targets | {source: weight[source] * per_weight for source in open_sources}
        targets |= {source: float(limit * sizes[source]) for source in full}
        open_sources -= full
    return sizes, targets


@pytest.mark.parametrize("group_docs", [7, 1 << 16])
def test_mix_meets_every_target(spark, group_docs):
    draw = random.Random(5)
    rows = [(n, draw.choice(["a", "a", "a", "b", "é", "z", None]), "w " * draw.randint(0, 90)) for n in range(600)]
    rows += [(700, "b", None), (701, "tiny", "one"), (702, "empty", " \n"), (None, "a", "no id"), (3, "a", "x " * 200_000)]
    rows += [(710, "b", "the same row")] * 3
    schema = "doc_id long, source string, text string, size string"
    frame = spark.createDataFrame([(*row, "clash") for row in rows], schema)
    found = mixing.mix(frame, group_docs=group_docs).collect()
    sizes, targets = sizes_and_targets(rows)
    assert len(found) == len(rows)
    taken = Counter()
    for row in found:
        taken[row["source"]] += row["taken"]
        assert row["source_size"] == sizes[row["source"]]
        assert math.isclose(row["target"], targets[row["source"]], rel_tol=1e-9)
        assert 0 <= row["taken"] == row["copies"] * row["size"] + row["rest_words"] <= 2 * row["size"]
    assert all(abs(taken[source] - target) <= 1 for source, target in targets.items())
    cut = Counter(row["source"] for row in found if row["rest_words"])
    assert max(cut.values()) == 1
    again = mixing.mix(frame.repartition(5), group_docs=group_docs).collect()
    assert Counter(again) == Counter(found)


def test_every_document_has_its_expected_share():
    sizes = np.array([1, 5, 20, 3, 100, 7, 7])
    runs = [mixing.settle(sizes, np.full(7, 0.3), np.random.default_rng(seed)) for seed in range(4000)]
    assert np.allclose(np.sum(runs, axis=0) / 4000, 0.3, atol=0.03)
    assert np.allclose(np.array(runs) @ sizes, 0.3 * sizes.sum())
    assert all(((run > 0) & (run < 1)).sum() <= 1 for run in runs)


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mix(empty).count() == 0
    assert mixing.mix(spark.createDataFrame([(1, None, None)], empty.schema)).first()["taken"] == 0


def hard_negatives(rows):
    """Every anchor with every other row, by definition."""
    scaled = {
        key: (label, [math.floor(256 * x) for x in vector])
        for key, vector, label in rows
        if key is not None and label is not None and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    found = set()
    for anchor, (label, vector) in scaled.items():
        if anchor % 5:
            continue
        scores = {key: sum(a * b for a, b in zip(vector, other[1], strict=False)) for key, other in scaled.items()}
        order = sorted((key for key in scaled if key != anchor), key=lambda key: (-scores[key], key))
        for positive in [key for key in order if scaled[key][0] == label][:5]:
            top = scores[positive]
            hard = [k for k in order if scaled[k][0] != label and 50 * top <= 100 * scores[k] <= 95 * top]
            found |= {(anchor, positive, n + 1, k, top, scores[k]) for n, k in enumerate(hard[:3])}
    return found


@pytest.mark.parametrize(("block_rows", "block_anchors"), [(1 << 16, 1 << 13), (60, 9)])
def test_hard_negatives_match_all_pairs(spark, block_rows, block_anchors):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 20))
    rows = []
    for key in range(300):
        label = int(draw.integers(4))
        rows.append((key, [float(x) for x in (centres[label] + draw.normal(size=20)).astype(np.float32)], label))
    rows += [(300 + n, rows[5][1], n % 4) for n in range(40)]
    rows += [(400, None, 1), (401, rows[0][1], None), (None, rows[0][1], 1), (405, [1.0, None], 1), (410, [float("nan")], 2)]
    rows += [(415, [float("inf")] * 20, 2), (420, [], 3), (425, [3.0, 1.0], 0), rows[10]]
    frame = spark.createDataFrame([(*row, 7) for row in rows], "vec_id long, embedding array<float>, label int, score int")
    found = negatives.mine(frame, F.col("vec_id") % 5 == 0, block_rows, block_anchors).collect()
    assert len(found) == len(set(found)) > 500
    assert {tuple(row) for row in found} == hard_negatives(rows)
    assert negatives.mine(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def best_documents(docs, items):
    """Score every document for every item, by definition."""

    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term) for term in found]

    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, all_terms = sum(1 for _, held in counted if held), sum(held.total() for _, held in counted)
    holders = Counter(term for _, held in counted for term in held)
    ranked = defaultdict(list)
    for item_id, text in items:
        for doc_id, held in counted:
            score = 0
            for term in terms(text):
                if held[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                    length = 100 - 75 + 75 * held.total() * n_docs // all_terms
                    score += weight * (1_000_000_000 * held[term] // (1000 * held[term] + 8 * length))
            if score and doc_id is not None:
                ranked[item_id].append((-score, doc_id))
    return [(item, n + 1, doc, -score) for item, found in ranked.items() for n, (score, doc) in enumerate(sorted(found)[:10])]


@pytest.mark.parametrize("block_chars", [2_000_000, 300])
def test_ranked_search_matches_full_scoring(spark, block_chars):
    draw = random.Random(9)
    words = [f"w{n}" for n in range(80)] + ["É", "é", "Straße", "x9", "Z"]
    docs = [(n, " ".join(draw.choices(words, range(85, 0, -1), k=draw.randint(1, 60)))) for n in range(900)]
    docs += [(2000 + n, "w3, w79! Z z") for n in range(15)] + [(5, docs[5][1]), (None, "w79 w79")]
    docs += [(3000, None), (3001, ""), (3002, "w1 " * 400_000), (3003, "?!")]
    items = [(n, " ".join(draw.choices(words, k=12))) for n in range(30)] + [(90, "unseen"), (91, None), (92, "w79 w79 z")]
    frame = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, rank int").repartition(3)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.search(frame, wanted, block_chars).collect()
    assert sorted(tuple(row) for row in found) == sorted(best_documents(docs, items))
    assert ranked_search.search(frame.limit(0), wanted).count() == 0
    assert ranked_search.search(frame, wanted.limit(0)).count() == 0
