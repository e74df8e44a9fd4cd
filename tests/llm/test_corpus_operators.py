"""De-duplication, decontamination, mixing and sharding against brute force on small tables built here."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from workpulse.llm import decontamination, mixing, near_duplicates, repeated_passages, sharding

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts with exact copies, edited copies, shared passages and odd rows; one source is hot."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghiklmnoprstu", k=draw.randint(2, 8))) for _ in range(900)]
    prose = lambda n: draw.choices(words, k=n)
    texts = [" ".join(prose(draw.randint(20, 400))) for _ in range(60)]
    base = prose(300)
    for edits in range(0, 60):
        copy = list(base)
        for at in draw.sample(range(300), edits % 9):
            copy[at] = draw.choice(words)
        texts.append(" ".join(copy))
    passage = " ".join(prose(90))
    texts += [" ".join(prose(30)) + " " + passage + " " + " ".join(prose(30)) for _ in range(12)]
    texts += [texts[0]] * 15 + ["of " * 400, "x" * 1500, "Ä" * 500, "two words", "Two Words", "", None, " \n "]
    rows = [(i, t, "hot" if i % 3 == 0 else f"s{i % 7}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit("clash")).repartition(5)


def texts_of(corpus):
    return {r.doc_id: r.text or "" for r in corpus.collect()}


def groups_by_all_pairs(texts):
    """Shingle set and smallest linked id of every text, by comparing all pairs."""
    sets = {}
    for doc_id, text in texts.items():
        words = text.lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_near_duplicate_groups_match_all_pairs(corpus):
    expected = groups_by_all_pairs(texts_of(corpus))
    groups = near_duplicates.near_duplicate_groups(corpus).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups} == expected
    kept = near_duplicates.drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns
    assert {r.doc_id for r in kept.collect()} == {root for _, root in expected.values()}


@pytest.fixture(scope="module")
def boilerplate(spark):
    """Made-up forms with eight own words each, about 83 % alike; each of the last twenty shares two of them with another."""
    base = [f"w{i}" for i in range(860)]
    edits = [{95 * j + 5 * ((i % 19 * (j + 1) + i // 19) % 19) + 4: f"e{i}x{j}" for j in range(8)} for i in range(80)]
    for i in range(60, 80):
        edits[i] = dict(sorted(edits[i - 60].items())[:2] + sorted(edits[i].items())[2:])
    texts = [" ".join(changed.get(at, word) for at, word in enumerate(base)) for changed in edits]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("block_sets", [8, near_duplicates.BLOCK_SETS])
def test_links_among_boilerplate_are_found(boilerplate, monkeypatch, block_sets):
    expected = groups_by_all_pairs(texts_of(boilerplate))
    assert len({root for _, root in expected.values()}) == 60
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)
    groups = near_duplicates.near_duplicate_groups(boilerplate).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups} == expected


def test_blocks_of_a_crowded_bucket_are_connected(corpus, monkeypatch):
    whole = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(corpus).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 8)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(corpus).collect()} == whole


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r.id: r.component_id for r in near_duplicates.connected_components(links).collect()}
    assert all(found.get(i, i) == 0 for i in range(41)) and found[101] == 100


def test_removed_bytes_match_all_substrings(corpus):
    data = {i: t.encode() for i, t in texts_of(corpus).items()}
    size = repeated_passages.REPEAT_BYTES
    seen = Counter(d[p : p + size] for d in data.values() for p in range(len(d) - size + 1))
    cleaned = {r.doc_id: r for r in repeated_passages.remove_repeats(corpus).collect()}
    for doc_id, d in data.items():
        gone = bytearray(len(d))
        for p in range(len(d) - size + 1):
            if seen[d[p : p + size]] > 1:
                gone[p : p + size] = b"\1" * size
        assert bytes(cleaned[doc_id].kept) == bytes(b for b, g in zip(d, gone) if not g)
    assert repeated_passages.remove_repeats(corpus.where("false")).count() == 0


def test_passages_of_the_benchmark_are_found(spark, corpus):
    texts = texts_of(corpus)
    words = {i: t.lower().split() for i, t in texts.items()}
    items = [(1, " ".join(words[3][2:20]).upper()), (2, "two, words"), (3, None), (4, "§ --"), (5, " ".join(words[130][:12])), (6, "never seen anywhere")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        found = decontamination_words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[i : i + 10])].add(item)
    result = {r.doc_id: r for r in decontamination.contamination(corpus, benchmark).collect()}
    for doc_id, text in texts.items():
        found, hit, hit_items = decontamination_words(text), set(), set()
        for window, of in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    hit_items |= of
        row = result[doc_id]
        assert (row.n_words, row.n_hit, set(row["items"])) == (len(found), len(hit), hit_items)
    assert decontamination.contamination(corpus, benchmark.where("false")).where("n_hit > 0").count() == 0


def decontamination_words(text):
    kept = "".join(c.lower() if c.isascii() and c.isalnum() else c if not c.isascii() else " " for c in text or "")
    return kept.split()


def test_mixing_reaches_target_shares(spark):
    rows = [(i, "word " * 20, "large" if i % 10 else "small") for i in range(20_000)]
    documents = spark.createDataFrame(rows, SCHEMA)
    rates = mixing.source_rates(documents, weights={"large": 0.7, "small": 0.3})
    mixed = mixing.mix_sources(documents, rates)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] / sum(counts.values()) == pytest.approx(0.3, abs=0.02)
    assert sum(counts.values()) == pytest.approx(20_000, rel=0.03)
    repeats = Counter(r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect())
    assert repeats[3] / 2000 == pytest.approx(0.224, abs=0.03)  # Poisson with mean 3
    again = mixing.mix_sources(documents, rates)
    assert again.exceptAll(mixed).count() == 0


def test_mixing_lifts_a_tiny_source_to_its_share(spark):
    rows = [(i, "word " * 20, "large" if i % 2000 else "tiny") for i in range(20_000)]
    documents = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(documents, mixing.source_rates(documents, weights={"large": 0.5, "tiny": 0.5}))
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["tiny"] == pytest.approx(10_000, rel=0.05)
    assert counts["large"] == pytest.approx(10_000, rel=0.05)


def test_mixing_of_odd_rows(corpus):
    mixed = mixing.mix_sources(corpus.withColumn("copy", F.lit(9)), mixing.source_rates(corpus))
    assert mixed.columns == [*corpus.columns, "copy"] and mixed.count() > 0
    empty = corpus.where("false")
    assert mixing.mix_sources(empty, mixing.source_rates(empty)).count() == 0


def test_shards_hold_equal_bytes_and_number_their_rows(spark):
    draw = random.Random(2)
    rows = [(i, "same text" if i % 3 == 0 else "y" * draw.randint(0, 900), "s") for i in range(6000)]
    documents = spark.createDataFrame(rows, SCHEMA)
    crc = F.crc32(F.col("text").cast("binary"))
    keyed = documents.select("doc_id", sharding.text_bytes(F.col("text")).alias("size"), sharding.grouped_key(crc, "doc_id").alias("key"))
    placed = sharding.number_rows(keyed, 8).collect()
    sizes, slots = Counter(), defaultdict(list)
    for row in placed:
        sizes[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    assert len(placed) == 6000 and set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 901
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_write_order_keeps_every_row(corpus):
    doubled = corpus.unionByName(corpus)
    written = sharding.write_order(doubled, 4)
    assert written.columns == [*corpus.columns, "shard"]
    assert written.drop("shard").exceptAll(doubled).count() == 0 and written.count() == doubled.count()
    assert sharding.write_order(corpus.where("false"), 4).count() == 0


def test_writing_tasks_grow_with_the_corpus(spark, monkeypatch):
    monkeypatch.setattr(sharding, "TASK_BYTES", 4_000)
    documents = spark.createDataFrame([(i, "z" * 99, "s") for i in range(4000)], SCHEMA)
    written = sharding.write_order(documents, 2).withColumn("task", F.spark_partition_id())
    assert written.rdd.getNumPartitions() == 100
    assert written.groupBy("task").count().agg(F.max("count")).first()[0] < 4000 / 8
    assert {r["count"] for r in written.groupBy("shard").count().collect()} <= set(range(1990, 2011))
