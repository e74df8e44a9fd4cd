"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

1. Each text becomes the set of its five-word shingles. Equal sets are one class from here on,
   so copies cost nothing further.
2. MinHash samples of a set give band keys, which bring similar sets into common buckets, and
   an odd sketch: a bitmap in which every sample flips one bit. The bits that differ between
   two sketches estimate a high similarity closely.
3. Buckets are cut into blocks of bounded size. Inside a block, three disjoint spanning forests
   of the most similar pairs are proposed, so every possible split of the block has its best
   pairs tested, but never all pairs of a group. The most central sets of a bucket's blocks are
   its hubs. They form blocks of their own, level by level, until one block holds them all.
4. Proposed pairs are confirmed on their full shingle sets and linked sets form components.
5. Sets that are still in different components, though a sketch or a crowded bucket leaves
   open whether they are similar, are compared exactly: two similar sets share one of their
   rarest shingles, so only such pairs are left to confirm. The components of all links are
   the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from workpulse.functions.shipping import ship_by_value
from workpulse.llm.tables import mark_possible_members, read_table, saved

ship_by_value(__name__)

SHINGLE_WORDS = 5
LINK_PERCENT = 85
SAMPLES = 128
BANDS, BAND_SAMPLES = 16, 4
SKETCH_BITS = 512
LEAST_ESTIMATE = 0.7
BLOCK_SETS = 256
FORESTS = 3
COUNT_SLOTS = 2**20

_random = np.random.default_rng(20_240_607)
_ODD = np.uint64(1)
BYTE_VALUES = _random.integers(0, 2**64, 256, dtype=np.uint64)
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
PLACE_FACTORS = _random.integers(0, 2**64, SHINGLE_WORDS, dtype=np.uint64) | _ODD
SAMPLE_FACTORS = _random.integers(0, 2**32, SAMPLES, dtype=np.uint32) | np.uint32(1)
SAMPLE_SHIFTS = _random.integers(0, 2**32, SAMPLES, dtype=np.uint32)
SALTS = _random.integers(0, 2**64, SAMPLES, dtype=np.uint64)
POWER = 0x9E3779B97F4A7C15
INVERSE_POWER = pow(POWER, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power 0, 1, 2, ... modulo 2^64."""
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class ShingleHasher:
    """Hashes the shingles of texts, keeping tables of powers as long as the longest text so far."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def word_hashes(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.uint8)
        if len(data) >= len(self.powers):
            self.powers, self.inverses = powers(POWER, 2 * len(data)), powers(INVERSE_POWER, 2 * len(data))
        space = SPACES[data]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
        starts, ends = edges[0::2], edges[1::2]
        # A word's hash is its part of a running polynomial, moved to the start of the text.
        running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * self.powers[: len(data)])))
        return mix((running[ends] - running[starts]) * self.inverses[starts])

    def shingles(self, text: str) -> np.ndarray:
        """Distinct 64-bit shingle hashes, sorted; a text under five words is one shingle."""
        words = self.word_hashes(text)
        count = len(words) - SHINGLE_WORDS + 1
        if not len(words):
            return words
        if count < 1:
            return mix((words * PLACE_FACTORS[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
        total = words[:count] * PLACE_FACTORS[0]
        for place in range(1, SHINGLE_WORDS):
            total += words[place : place + count] * PLACE_FACTORS[place]
        return np.unique(mix(total))


def min_samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SAMPLES`` permutations."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 2048):
        part = short[start : start + 2048, None] * SAMPLE_FACTORS
        part += SAMPLE_SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    rows = samples[: BANDS * BAND_SAMPLES].astype(np.uint64).reshape(BANDS, BAND_SAMPLES)
    return mix(mix(rows[:, 0] << np.uint64(32) | rows[:, 1]) + (rows[:, 2] << np.uint64(32) | rows[:, 3]) + SALTS[:BANDS]).view(np.int64)


def odd_sketch(samples: np.ndarray) -> bytes:
    bits = mix(samples + SALTS) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarities of all pairs of sketches, given as rows of 64-bit words."""
    differing = np.bitwise_count(left[:, None, :] ^ right[None, :, :]).sum(axis=2, dtype=np.int64)
    share = np.minimum(2 * differing / SKETCH_BITS, 1 - 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log1p(-share)


def unpack(records: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and sketches of records of eight id bytes and one sketch each."""
    table = np.frombuffer(b"".join(records), np.uint8).reshape(len(records), -1)
    return table[:, :8].copy().view(">i8").ravel().astype(np.int64), table[:, 8:].copy().view(np.uint64)


def propose_pairs(records: list[bytes]) -> tuple[list[list[int]], list[np.ndarray]]:
    """Pairs of the ``FORESTS`` disjoint maximum spanning forests of a block, and what they leave out.

    The second list has one array of ids for each tree of the first forest in which similar
    pairs were not proposed: the sets of those pairs.
    """
    ids, sketches = unpack(records)
    ids, first = np.unique(ids, return_index=True)
    similar = estimated_similarity(sketches[first], sketches[first])
    similar[similar < LEAST_ESTIMATE] = -np.inf
    np.fill_diagonal(similar, -np.inf)
    pairs, tree = [], np.arange(len(ids))
    for forest in range(FORESTS):
        outside = np.ones(len(ids), bool)
        best, source = np.full(len(ids), -np.inf), np.zeros(len(ids), np.int64)
        used = []
        for _ in range(len(ids)):
            reach = np.where(outside, best, -np.inf)
            at = int(reach.argmax())
            if reach[at] > -np.inf:
                used.append((int(source[at]), at))
                if forest == 0:
                    tree[at] = tree[source[at]]
            else:
                at = int(outside.argmax())
            outside[at] = False
            closer = similar[at] > best
            best[closer], source[closer] = similar[at][closer], at
        if not used:
            break
        for a, b in used:
            similar[a, b] = similar[b, a] = -np.inf
            pairs.append([int(min(ids[a], ids[b])), int(max(ids[a], ids[b]))])
    left_out = (similar > -np.inf).any(axis=1)
    return pairs, [ids[left_out & (tree == root)] for root in np.unique(tree[left_out])]


def fingerprints(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, a 128-bit ``set_key``, ``bands`` and ``sketch`` of its shingle set.

    Null and wordless texts have no shingles, and null keys, bands and sketch.
    """

    def fingerprint(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = ShingleHasher()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                shingles = hasher.shingles(text) if text else ()
                if not len(shingles):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                key = np.array([mix(shingles + SALTS[0]).sum(), mix(shingles + SALTS[1]).sum()], np.uint64)
                samples = min_samples(shingles)
                rows.append((doc_id, len(shingles), key.tobytes(), band_keys(samples), odd_sketch(samples)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return documents.select("doc_id", "text").mapInPandas(
        fingerprint, "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"
    )


def _blocks(members: DataFrame, level: int) -> DataFrame:
    """Deal the ``record`` of each bucket's ``sets`` members into blocks of about ``BLOCK_SETS``."""
    blocks = F.ceil(F.col("sets") / BLOCK_SETS)
    block = F.pmod(F.xxhash64("record", "bucket", F.lit(level)), blocks)
    dealt = members.select("bucket", blocks.alias("blocks"), block.alias("block"), "record").groupBy("bucket", "blocks", "block")
    return saved(dealt.agg(F.collect_list("record").alias("records")), "sketch-blocks")


def candidate_pairs(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct pairs ``a`` < ``b`` of similar sets, for classes with ``id``, ``bands`` and ``sketch``.

    The second frame lists, by ``family`` and ``id``, sets of which not all similar pairs are
    in the first.
    """
    members = classes.select("id", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("sets")).where("sets > 1")
    record = F.concat(F.unhex(F.lpad(F.hex("id"), 16, "0")), F.col("sketch")).alias("record")
    placed = members.join(crowded, "bucket").join(classes.select("id", record), "id").select("bucket", "sets", "record")
    grouped = _blocks(placed, level=0)

    @pandas_udf("binary")
    def central(blocks: pd.Series) -> pd.Series:
        found = []
        for records in blocks:
            _, sketches = unpack(list(records))
            found.append(records[int(estimated_similarity(sketches, sketches).sum(axis=1).argmax())])
        return pd.Series(found)

    @pandas_udf("pairs array<array<long>>, left_out array<array<long>>")
    def weighed(blocks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([propose_pairs(list(records)) for records in blocks], columns=["pairs", "left_out"])

    @pandas_udf("array<long>")
    def members_of(blocks: pd.Series) -> pd.Series:
        return pd.Series([unpack(list(records))[0] for records in blocks])

    levels = [grouped]
    while not (split := levels[-1].where("blocks > 1")).isEmpty():
        hubs = split.select("bucket", F.col("blocks").alias("sets"), central("records").alias("record"))
        levels.append(_blocks(hubs, level=len(levels)))
    # Pairs that a level of hubs leaves out are in the crowded buckets' families already.
    whole = [blocks.select("bucket", "records", (F.col("blocks") == 1 if depth == 0 else F.lit(False)).alias("whole")) for depth, blocks in enumerate(levels)]
    proposed = saved(reduce(DataFrame.unionByName, whole).select("bucket", "whole", weighed("records").alias("found")).select("bucket", "whole", "found.*"), "weighed-blocks")
    pairs = proposed.select(F.explode("pairs").alias("pair")).select(F.col("pair")[0].alias("a"), F.col("pair")[1].alias("b")).distinct()
    within = proposed.where("whole").select("bucket", F.explode("left_out").alias("ids")).select(F.xxhash64("bucket", F.col("ids")[0]).alias("family"), F.explode("ids").alias("id"))
    across = grouped.where("blocks > 1").select(F.col("bucket").alias("family"), F.explode(members_of("records")).alias("id"))
    return pairs, within.unionByName(across)


def shingle_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and full ``shingles`` of the documents in ``ids``."""

    @pandas_udf("array<long>")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = ShingleHasher()
        for texts in batches:
            yield pd.Series([hasher.shingles(t).view(np.int64) for t in texts])

    texts = documents.where("text is not null").select("doc_id", "text").join(ids, "doc_id", "left_semi")
    return saved(texts.select("doc_id", shingles("text").alias("shingles")), "full-sets")


def confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """The pairs whose full shingle sets share at least ``percent`` hundredths of their union."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return pairs.join(side("b"), "b").join(side("a"), "a").where(100 * common >= percent * union).select("a", "b")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: columns ``id`` and ``component_id``.

    Alternates two steps until nothing changes: every node links its larger neighbours, then
    its smaller ones, to the smallest node it knows. Long chains shrink by a constant factor
    per round, and every round is kept on shared storage.
    """
    links = saved(links.select("a", "b").distinct(), "links")
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        # Links now run from the larger node a to the smaller node b.
        roots = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(roots, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        links = saved(smaller, "links")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        seen = state


def undecided_sets(unfinished: DataFrame, components: DataFrame) -> DataFrame:
    """``doc_id`` and ``component`` of the unfinished sets whose family holds several components."""
    placed = unfinished.join(components, "id", "left").select("family", "id", F.coalesce("component_id", "id").alias("component"))
    placed = saved(placed, "unfinished-sets")
    mixed = placed.groupBy("family").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return saved(placed.join(mixed, "family", "left_semi").select(F.col("id").alias("doc_id"), "component").distinct(), "undecided-sets")


def pairs_by_rare_shingles(undecided: DataFrame, sets: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """All pairs ``a`` < ``b`` of different components that can reach ``percent``, and few others.

    With the shingles of all sets in one common order, the first shingle that two sets share
    leaves each of them enough later ones for the required overlap. It therefore stands among
    the first few of both. Any order gives all pairs; rare shingles first gives few others.
    """
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(F.pmod("shingle", F.lit(COUNT_SLOTS)).alias("slot")).count().toArrow()
    counts = np.zeros(COUNT_SLOTS, np.int64)
    counts[counted["slot"].to_numpy()] = counted["count"].to_numpy()

    @pandas_udf("array<long>")
    def rarest(sets: pd.Series) -> pd.Series:
        found = []
        for shingles in sets:
            order = np.lexsort((shingles, counts[shingles & (COUNT_SLOTS - 1)]))
            found.append(shingles[order[: len(shingles) - -(-percent * len(shingles) // 100) + 1]])
        return pd.Series(found)

    listed = sets.select("doc_id", F.size("shingles").alias("size"), F.posexplode(rarest("shingles")).alias("place", "shingle"))
    # What follows a shingle in its set, itself included, bounds the overlap.
    listed = listed.join(undecided, "doc_id").select("shingle", "doc_id", "component", "size", (F.col("size") - F.col("place")).alias("left"))
    listed = saved(listed, "rare-shingles")
    # Sets of a shingle's largest component need no comparison with one another.
    parts = listed.groupBy("shingle", "component").agg(F.count("*").alias("sets"), F.max("left").alias("most_left"), F.min("size").alias("least_size"))
    largest = parts.groupBy("shingle").agg(
        F.max(F.struct("sets", "component")).alias("largest"), F.count("*").alias("parts"), F.max("most_left").alias("most_left"), F.min("least_size").alias("least_size")
    )
    # Most sets of a family just below the threshold cannot reach it even with the shingle's best partner.
    hopeful = F.expr(f"{100 + percent} * least(left, most_left) >= {percent} * (size + least_size)")
    shared = listed.join(largest.where("parts > 1"), "shingle").where(hopeful).withColumn("inner", F.col("component") == F.col("largest.component"))
    shared = saved(shared.drop("largest", "parts", "most_left", "least_size"), "shared-shingles")
    x, y = shared.where("not inner").alias("x"), shared.alias("y")
    reachable = F.expr(f"{100 + percent} * least(x.left, y.left) >= {percent} * (x.size + y.size)")
    met = x.join(y, F.expr("x.shingle = y.shingle and x.component <> y.component and (y.inner or x.doc_id < y.doc_id)") & reachable)
    return met.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` that links reach, or the row's own. Null, empty
    and wordless texts are linked with nothing. Rows that repeat a ``doc_id`` should repeat its
    text too and get equal results. A row without ``doc_id`` joins the group of an equal text,
    but links nothing itself. Only ``doc_id`` and ``text`` are read.
    """
    marked = saved(fingerprints(documents), "fingerprints")
    smallest = F.min(F.struct("doc_id", "bands", "sketch")).alias("least")
    classes = saved(marked.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(smallest).select("set_key", F.col("least.doc_id").alias("id"), "least.bands", "least.sketch"), "shingle-sets")
    proposed, unfinished = candidate_pairs(classes)
    pairs = saved(proposed, "candidate-pairs")
    paired = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired-ids")
    components = connected_components(confirmed_links(pairs, shingle_sets(documents, paired), percent))
    undecided = undecided_sets(unfinished, components)
    if not undecided.isEmpty():
        sets = shingle_sets(documents, undecided)
        untested = saved(pairs_by_rare_shingles(undecided, sets, percent).join(pairs, ["a", "b"], "left_anti"), "rare-pairs")
        found = confirmed_links(untested, sets, percent)
        components = connected_components(components.select(F.col("id").alias("a"), F.col("component_id").alias("b")).unionByName(found))
    named = classes.join(components, "id", "left").select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    return marked.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of one another, and which one of each group stays?"""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(documents: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    Of rows that repeat a ``doc_id`` one stays. Rows without ``doc_id`` all stay, since no id
    tells which of them to drop, and so do null and empty texts. Only rows whose id is dropped or
    repeated, and few others, are shuffled.
    """
    groups = saved(near_duplicate_groups(documents, percent).where("doc_id is not null").select("doc_id", "component_id"), "duplicate-groups")
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    doubtful = saved(dropped.unionByName(repeated).distinct(), "doubtful-ids")
    packed = mark_possible_members(documents.select("doc_id", F.struct(*documents.columns).alias("row")), doubtful)
    clear = F.col("doc_id").isNull() | ~F.col("possible")
    settled = packed.where(~clear).join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return packed.where(clear).select("row.*").unionByName(settled.select("row.*"))
