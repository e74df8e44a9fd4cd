"""Conversation repair, nearest neighbours and collocations against brute force on small tables built here."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from workpulse.llm import collocations, conversation_repair, nearest_neighbours

SPACES = " \t\n\x0b\x0c\r"


def cheapest_repair(turns):
    """Faults, cost, least audit and repaired lines of a conversation, by Dijkstra's algorithm over all edits."""
    said, faults = set(), []
    for role, text in turns:
        end = text.strip(SPACES)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in said else "truncated" if end not in ".!?" else "")
        said.add((role, text))
    names, done, queue = {"u": "user", "a": "assistant"}, set(), [(0, "", 0, "", ())]
    while queue:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return Counter(faults), cost, audit, "\n".join(lines)
        if (i, last) in done:
            continue
        done.add((i, last))
        turn = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, audit + "I", i, turn, (*lines, names[turn] + ":")))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last, lines))
            if faults[i] not in ("blank", "duplicate"):
                price = cost + 5 * (faults[i] == "truncated")
                heapq.heappush(queue, (price + 1, audit + "R", i + 1, turn, (*lines, f"{names[turn]}:{text}")))
                if role[:1] == turn or (role[:1] == "s" and not last):
                    heapq.heappush(queue, (price, audit + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))


def made_up_conversations():
    """Invented for the test: random roles and texts with blanks, repeats and broken-off ends, and one long conversation."""
    rng = random.Random(4)
    sizes = [*(rng.randint(1, 9) for _ in range(150)), 700]
    texts = ["Yes.", "No!", "and then", " \t", "", "Why?", "Well. ", "é."]
    return {
        c: [(turn, rng.choice(["system", "user", "assistant", "tool", "user", "assistant"]), f"{rng.choice(texts)}" if rng.random() < 0.5 else f"{turn} {rng.choice(texts)}") for turn in range(n)]
        for c, n in enumerate(sizes)
    }


def test_repairs_are_the_cheapest_with_the_least_audit(spark):
    conversations = made_up_conversations()
    rows = [(c, turn, role, text, "x") for c, turns in conversations.items() for turn, role, text in turns]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)
    report = {r["conv_id"]: r for r in conversation_repair.repair_report(table).collect()}
    assert report.keys() == conversations.keys()
    for c, turns in conversations.items():
        faults, cost, audit, lines = cheapest_repair([t[1:] for t in turns])
        found = report[c]
        assert (found["cost"], found["audit"]) == (cost, audit)
        assert [found[f] for f in ("blank", "duplicate", "truncated")] == [faults[f] for f in ("blank", "duplicate", "truncated")]
        assert found["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        initials = [t[1][:1] for t in turns]
        assert found["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_odd_turns_have_defined_results(spark):
    # Made up: null columns, a null turn number, repeated rows, missing numbers and no conversation id.
    rows = [(1, None, "user", "First."), (1, 4, "assistant", "Last."), (1, 4, "assistant", "Last."), (1, 1, None, None), (2, None, None, None), (None, 0, "user", "Lost.")]
    schema = "conv_id long, turn long, role string, text string"
    report = {r["conv_id"]: tuple(r)[1:-1] for r in conversation_repair.repair_report(spark.createDataFrame(rows, schema)).collect()}
    assert report == {1: (2, 1, 1, 0, 3, 4, "KDKD"), 2: (0, 1, 0, 0, 0, 2, "D")}
    assert conversation_repair.repair_report(spark.createDataFrame([], schema)).isEmpty()


def nearest_by_force(rows, neighbours):
    """Per query id the true neighbours with their scores."""
    usable = {i: np.array(v, float) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and any(v)}
    ids, matrix = np.array(sorted(usable)), np.array([usable[i] for i in sorted(usable)])
    units = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return {
        q: [(ids[j], (units[j] * units[k]).sum()) for j in np.lexsort((ids, -np.round(units @ units[k], 12))) if j != k][:neighbours]
        for k, q in enumerate(ids.tolist())
        if q % 50 == 0
    }


def test_nearest_neighbours_reach_the_wanted_recall(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "BLOCK_VECTORS", 300)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16)) * 3
    rows = [(i, (centres[i % 12] + rng.normal(size=16)).tolist()) for i in range(3000)]
    # One vector is held by a third of all rows; others are unusable.
    rows = [(i, rows[7][1] if i % 3 == 0 else v) for i, v in rows]
    rows += [(3000, None), (3050, [0.0] * 16), (3100, [float("nan")] + [1.0] * 15), (3150, [None] + [1.0] * 15), (50, rows[50][1])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    found = defaultdict(dict)
    for r in nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect():
        found[r["query_id"]][r["rank"]] = (r["vec_id"], r["score"])
    true = nearest_by_force(rows, 5)
    assert found.keys() == true.keys() and all(sorted(f) == [1, 2, 3, 4, 5] for f in found.values())
    hits = sum(len({i for i, _ in true[q]} & {i for i, _ in f.values()}) for q, f in found.items())
    assert hits >= 0.9 * 5 * len(true)
    for q, ranked in found.items():
        if q % 3 == 0:
            assert [i for i, _ in true[q]] == [ranked[k][0] for k in range(1, 6)]
        assert all(score == pytest.approx(dict(true[q])[i]) for i, score in ranked.values() if i in dict(true[q]))


def test_few_vectors_are_all_neighbours(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    rows = nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in rows] == [(0, 1, 2), (0, 2, 1)]
    assert nearest_neighbours.nearest_neighbours(table.where("false"), F.lit(True)).isEmpty()


def test_queries_travel_only_to_blocks_that_they_visit(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "BLOCK_VECTORS", 100)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2000, 8))
    tree = nearest_neighbours.fit_tree(nearest_neighbours.unit_rows(vectors))
    leaf = tree.leaf_of(nearest_neighbours.unit_rows(vectors))
    # Half of the vectors lie in one leaf, which needs several blocks.
    leaf[:1000] = leaf[0]
    leaves = nearest_neighbours.blocks_of_leaves(spark.createDataFrame([(int(n),) for n in leaf], "leaf int"), 8)
    probes = spark.createDataFrame([(i, vectors[i].tolist()) for i in range(40)], "probe long, vector array<double>")
    sent = defaultdict(list)
    for r in nearest_neighbours.routed(probes, tree, 3, leaves).collect():
        sent[r["probe"]].append((r["block"], r["visits"]))
    blocks = {n: set(range(first, first + count)) for n, first, count in zip(leaves["leaf"], leaves["first"], leaves["blocks"])}
    for i, unit in enumerate(nearest_neighbours.unit_rows(vectors[:40])):
        bins = [n for n, _ in zip(tree.best_bins(unit), range(3))]
        expected = {b: {n for n in bins if b in blocks.get(n, ())} for n in bins for b in blocks.get(n, ())}
        assert len(sent[i]) == len(expected) and {b: set(v) for b, v in sent[i]} == expected


def test_large_tables_have_larger_blocks():
    sizes = [nearest_neighbours.block_size(n, 64) for n in (10**4, 4 * 10**6, 10**9)]
    assert sizes == [nearest_neighbours.BLOCK_VECTORS, 62_500, 131_072]


def phrases_by_force(rows, least, most):
    """The expected collocations of ``(lang, text)`` rows by counting every phrase."""
    counts = defaultdict(Counter)
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = [w for w in re.split("[ \t]+", piece) if w]
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {q for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * f[q := p[i : i + n]]}
        cuts = {p: min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))) for p, a in frequent.items() if p not in inside}
        ranked = sorted(cuts, key=lambda p: (-cuts[p][0], -f[p], " ".join(p).encode()))[:most]
        total = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, " ".join(p), f[p], f[p[: cuts[p][1]]], f[p[cuts[p][1] :]], total, cuts[p][0]) for i, p in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("trie_phrases", [40, collocations.TRIE_PHRASES])
def test_collocations_match_counting_every_phrase(spark, monkeypatch, trie_phrases):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", trie_phrases)
    rng = random.Random(8)
    words = ["the", "New", "York", "city", "of", "É", "a\xa0b", "x" * 300, "times", "and"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n"]) for _ in range(rng.randint(0, 60)))
    rows = [(rng.choice(["en", "de", None]), text() + "new york city times " * rng.randint(0, 2)) for _ in range(300)] + [("en", None), ("fr", ""), ("en", " . ")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, f int").repartition(4)
    assert sorted(tuple(r) for r in collocations.collocations(table, 10, 50).collect()) == phrases_by_force(rows, 10, 50)


def test_texts_without_frequent_phrases_give_no_rows(spark):
    table = spark.createDataFrame([("en", "one two three"), (None, None)], "lang string, text string")
    assert collocations.collocations(table).isEmpty() and collocations.collocations(table.where("false")).isEmpty()


def test_trie_counts_overlapping_phrases():
    words = np.array([1, 2, 1, 2, 1, 0, 2, 1], np.uint64)
    phrases = [np.array([[1, 2], [2, 1]], np.uint64), np.array([[1, 2, 1], [2, 1, 0]], np.uint64)[:1]]
    assert collocations.build_trie(phrases).count(words).tolist() == [2, 3, 2]


def test_tasks_get_few_runs_of_text_at_once(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RUN_BYTES", 200)
    monkeypatch.setattr(collocations, "BATCH_BYTES", 1000)
    setting = collocations.BATCH_CONF
    before = spark.conf.get(setting)
    coded = collocations.coded_words(spark.createDataFrame([("en", "one two three four " * 5)] * 40, "lang string, text string").coalesce(1))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["rows"])

    with collocations.few_runs_at_once(spark):
        rows = [r["rows"] for r in coded.coalesce(1).mapInArrow(sizes, "rows long").collect()]
    assert sum(rows) == coded.count() > 10 and max(rows) <= 5
    in_file = coded.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in in_file) == collocations.RUNS_PER_FILE
    assert spark.conf.get(setting) == before
