"""Phrases whose words occur together more often than apart, per language.

Texts are read once into word codes. Counting then follows the Apriori rule that a phrase is no
more frequent than any part of it:

1. Occurrences are summed in 2^32 hash buckets, first of word pairs, then of three and four words
   whose pairs may be frequent. A bucket never counts too little, so nothing frequent is lost.
2. Phrases in buckets that reach the least count are the candidates. They go into double-array
   tries of at most ``TRIE_PHRASES`` phrases, which are broadcast one by one.
3. All text positions advance through a trie together, one word at a time, and each text shard
   counts the phrases it accepts. The sum over the shards is exact.

What is broadcast has a fixed size: bitmaps of ``BITMAP_BITS`` bits and one trie. More distinct
phrases mean more tries, and with them more passes over the coded words.

A null text is empty, a null language is ``und``. Without frequent phrases there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workpulse.functions.shipping import ship_by_value
from workpulse.llm.tables import read_table, saved

ship_by_value(__name__)

LONGEST = 4
LEAST_COUNT = 30
SCORE_UNIT = 2_000_000
COVERED_PERCENT = 80
MOST_PHRASES = 2_000
BITMAP_BITS = 2**26
TRIE_PHRASES = 1_000_000
PLACES_TRIED = 64
RUN_BYTES = 2**22
RUNS_PER_FILE = 2
WORDS_AT_ONCE = 2**17
BATCH_BYTES = 2**22
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BUCKET_SLICE = 2**22
TRIE_SLICE = 2**14
BREAKS = "[.,;:!?\n\x0b\x0c\r]"
BREAK = "."
MIX = np.uint64(0x9E3779B97F4A7C15)


def coded_words(documents: DataFrame) -> DataFrame:
    """Texts as runs of word codes: per language and ``RUN_BYTES`` of text the distinct ``words``, their ``hashes`` and ``counts``, and all ``codes``.

    Pieces of text end with the word ``BREAK``, which no text has, since it is a piece's end itself.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                rows = np.flatnonzero(pc.equal(batch["lang"], lang).to_numpy(zero_copy_only=False))
                run = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)[rows].astype(np.int64)) // RUN_BYTES
                # Only the texts of one run are copied at a time.
                for some in np.split(rows, np.flatnonzero(np.diff(run)) + 1):
                    yield coded_run(lang, pc.ascii_lower(batch["text"].take(pa.array(some))))

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return saved(texts.mapInArrow(encode, "lang string, words array<string>, hashes array<long>, counts array<long>, codes array<int>"), "coded-words", RUNS_PER_FILE)


def coded_run(lang: str, text: pa.StringArray) -> pa.RecordBatch:
    """One row of ``coded_words``."""
    pieces = pc.replace_substring_regex(pc.binary_join_element_wise(text, BREAK, " "), BREAKS, f" {BREAK} ")
    words = pc.split_pattern_regex(pieces, "[ \t]+").flatten().dictionary_encode()
    # The same word has another hash in another language.
    hashes = hash_array(words.dictionary.to_numpy(zero_copy_only=False)) + hash_array(np.array([lang], object)) * MIX
    counts = np.bincount(words.indices.to_numpy(), minlength=len(hashes))
    hashes[pc.is_in(words.dictionary, value_set=pa.array([BREAK, ""])).to_numpy(zero_copy_only=False)] = 0
    one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang]), one(words.dictionary), one(pa.array(hashes.view(np.int64))), one(pa.array(counts)), one(words.indices)],
        ["lang", "words", "hashes", "counts", "codes"],
    )


@contextmanager
def few_runs_at_once(spark: SparkSession) -> Iterator[None]:
    """Jobs started here hand about ``BATCH_BYTES`` at a time to Python, which is one or two runs, instead of most runs of a task."""
    before = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, f"{BATCH_BYTES}b")
    try:
        yield
    finally:
        spark.conf.set(BATCH_CONF, before)


def _hashed(batch: pa.RecordBatch, row: int) -> np.ndarray:
    """The hash of every word of a run in order; 0 at breaks."""
    hashes = batch["hashes"].slice(row, 1).flatten().to_numpy().view(np.uint64)
    return hashes[batch["codes"].slice(row, 1).flatten().to_numpy()]


def longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases of one more word: those at each position, followed by the next position's last word."""
    before = phrases[: len(words)]
    return (before ^ (before >> np.uint64(29))) * MIX + words


def bucket_of(phrases: np.ndarray) -> np.ndarray:
    return phrases >> np.uint64(32)


def in_bitmap(bitmap: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    bits = buckets % np.uint64(BITMAP_BITS)
    return (bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1


def bitmap(buckets: DataFrame) -> np.ndarray:
    """The bits of the column ``bucket``, folded in Spark so that the driver receives ``BITMAP_BITS`` bits at most."""
    bit = F.pmod("bucket", F.lit(BITMAP_BITS))
    words = buckets.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(bucket, {BITMAP_BITS}) % 64 as int))").alias("bits"))
    folded = words.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    with few_runs_at_once(buckets.sparkSession):
        folded = saved(folded, "bitmap")
    found = folded.toArrow()
    out = np.zeros(BITMAP_BITS // 64, np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def possible_phrases(words: np.ndarray, filters: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 2 the positions where a phrase may be frequent, and the phrases' hashes.

    ``filters`` are bitmaps of frequent words, pairs and so on. A phrase may be frequent if the
    two phrases it consists of, without its last and without its first word, may be. The length
    after the last filter is judged by its parts alone; then it ends.
    """
    alive, phrases = (words != 0) & in_bitmap(filters[0], bucket_of(words)), words
    for length in range(2, LONGEST + 1):
        alive, phrases = alive[:-1] & alive[1:], longer(phrases, words[length - 1 :])
        if length <= len(filters):
            alive[alive] = in_bitmap(filters[length - 1], bucket_of(phrases[alive]))
        yield length, np.flatnonzero(alive), phrases[alive]


def slices_of(keys: np.ndarray, counts: np.ndarray, width: int) -> pa.RecordBatch:
    """Counts of sorted, distinct keys as one row per slice of ``width`` keys."""
    number = keys // width
    first = np.flatnonzero(np.r_[True, number[1:] != number[:-1]][: len(keys)])
    cuts = pa.array(np.r_[first, len(keys)], pa.int32())
    columns = [pa.ListArray.from_arrays(cuts, pa.array(keys % width, pa.int32())), pa.ListArray.from_arrays(cuts, pa.array(counts, pa.int64()))]
    return pa.RecordBatch.from_arrays([pa.array(number[first], pa.int32()), *columns], ["slice", "places", "counts"])


SLICES = "slice int, places array<int>, counts array<long>"


def summed(slices: DataFrame, width: int, least: int = 1) -> DataFrame:
    """``key, n`` of all keys whose counts add up to ``least``; a task holds one array of ``width`` sums, however many rows there are."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, np.zeros(width, np.int64)

        def reached() -> pa.RecordBatch:
            found = np.flatnonzero(total >= least)
            return pa.RecordBatch.from_arrays([pa.array(found + current * width), pa.array(total[found])], ["key", "n"])

        for batch in batches:
            for row, number in enumerate(batch["slice"].to_pylist()):
                if number != current:
                    if current is not None:
                        yield reached()
                    current = number
                    total[:] = 0
                total[batch["places"].slice(row, 1).flatten().to_numpy()] += batch["counts"].slice(row, 1).flatten().to_numpy()
        if current is not None:
            yield reached()

    return slices.repartition("slice").sortWithinPartitions("slice").mapInArrow(add, "key long, n long")


def frequent_buckets(coded: DataFrame, filters: list[np.ndarray], lengths: range, least: int) -> np.ndarray:
    """A bitmap of the buckets in which phrases of these lengths add up to the least count."""
    shared = coded.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = [hashes for length, _, hashes in possible_phrases(_hashed(batch, row), shared.value) if length in lengths]
                yield slices_of(*np.unique(bucket_of(np.concatenate(found)).astype(np.int64), return_counts=True), BUCKET_SLICE)

    slices = coded.select("hashes", "codes").mapInArrow(count, SLICES)
    found = bitmap(summed(slices, BUCKET_SLICE, least).select(F.col("key").alias("bucket")))
    shared.unpersist()
    return found


def candidate_phrases(coded: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """The distinct phrases that pass every filter, as arrays of word hashes, each with a ``phrase_id``."""
    shared = coded.sparkSession.sparkContext.broadcast(filters)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = _hashed(batch, row)
                for length, at, hashes in possible_phrases(words, shared.value):
                    first = at[np.unique(hashes, return_index=True)[1]]
                    parts = words[first[:, None] + np.arange(length)].view(np.int64)
                    offsets = pa.array(np.arange(len(first) + 1) * length, pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(parts.ravel()))], ["words"])

    distinct = coded.select("hashes", "codes").mapInArrow(emit, "words array<long>").distinct()
    with few_runs_at_once(coded.sparkSession):
        found = saved(distinct.withColumn("phrase_id", F.monotonically_increasing_id()), "candidate-phrases")
    shared.unpersist()
    return found


@dataclass(frozen=True)
class Trie:
    """A double-array trie: from ``node`` the word with code ``c`` leads to ``base[node] + c`` if ``parent`` there is ``node``.

    Codes count from 1 in the order of ``codes``; ``alphabet`` is sorted. ``phrase`` is the index
    of the phrase that a node completes, else -1.
    """

    alphabet: np.ndarray
    codes: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    phrase: np.ndarray

    def encode(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.alphabet, words), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == words, self.codes[at], 0)

    def count(self, words: np.ndarray) -> np.ndarray:
        """How often each phrase occurs; of ``WORDS_AT_ONCE`` positions, every one advances by one word per round."""
        codes = self.encode(words)
        ended = [np.zeros(0, np.int32)]
        for start in range(0, len(codes), WORDS_AT_ONCE):
            at = np.arange(start, min(start + WORDS_AT_ONCE, len(codes)))
            node = np.zeros(len(at), np.int64)
            while len(at):
                slot = self.base[node] + codes[at]
                on = (codes[at] > 0) & (self.parent[slot] == node)
                at, node = at[on] + 1, slot[on]
                ends = self.phrase[node]
                ended.append(ends[ends >= 0])
                inside = at < len(codes)
                at, node = at[inside], node[inside]
        return np.bincount(np.concatenate(ended), minlength=self.phrase.max() + 1)


def build_trie(phrases: list[np.ndarray]) -> Trie:
    """A trie of phrases given as one matrix of word hashes per length; phrases are numbered in that order.

    Words that occur in many phrases get small codes, which keeps siblings close together.
    """
    alphabet, uses = np.unique(np.concatenate([p.ravel() for p in phrases]), return_counts=True)
    codes = np.empty(len(alphabet), np.int64)
    codes[np.argsort(-uses, kind="stable")] = np.arange(1, len(alphabet) + 1)
    rows = [np.pad(codes[np.searchsorted(alphabet, p)], ((0, 0), (0, LONGEST - p.shape[1]))) for p in phrases]
    table = np.concatenate(rows)
    number = np.lexsort(table.T[::-1])
    table = table[number]
    slots = Slots(len(alphabet) + 1)
    node, ends = np.zeros(len(table), np.int64), []
    for level in range(LONGEST):
        on = table[:, level] > 0
        code, above = table[on, level], node[on]
        new = np.r_[True, (code[1:] != code[:-1]) | (above[1:] != above[:-1])][: len(code)]
        slots.place(above[new], code[new])
        node[on] = slots.base[above] + code
        last = on & (table[:, level + 1] == 0) if level + 1 < LONGEST else on
        ends.append((node[last], number[last]))
    size = slots.used + slots.width
    phrase = np.full(size, -1, np.int32)
    for nodes, numbers in ends:
        phrase[nodes] = numbers
    return Trie(alphabet, codes, slots.base[:size].copy(), slots.parent[:size].copy(), phrase)


class Slots:
    """The two arrays of a trie while nodes find room; the root is slot 0 and codes are smaller than ``width``."""

    def __init__(self, width: int) -> None:
        self.width, self.used = width, width
        self.base, self.parent = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.reserve(2 * width)
        self.parent[0] = -2

    def reserve(self, size: int) -> None:
        """Keep room for any code behind the last slot in use."""
        if size > len(self.parent):
            more = size + size // 2 - len(self.parent)
            self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
            self.parent = np.concatenate([self.parent, np.full(more, -1, np.int32)])

    def place(self, owners: np.ndarray, children: np.ndarray) -> None:
        """Give the children of each owner free slots; those of one owner stand together.

        Large families go first, each where it fits between the children of others; single
        children fill the gaps.
        """
        starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]][: len(owners)])
        sizes = np.diff(np.r_[starts, len(owners)])
        free, tried_for = self.width, np.inf
        for group in sorted(np.flatnonzero(sizes > 1), key=lambda g: -sizes[g]):
            if sizes[group] <= tried_for / 2:
                # Families of half the size fit into stretches that were too crowded before.
                free, tried_for = self.width, sizes[group]
            wanted = children[starts[group] : starts[group] + sizes[group]]
            while True:
                self.reserve(free + 8 * PLACES_TRIED + 2 * self.width)
                near = free + np.flatnonzero(self.parent[free : free + 8 * PLACES_TRIED] == -1)[:PLACES_TRIED]
                shifts = near - wanted.min()
                fits = (self.parent[shifts[:, None] + wanted] == -1).all(axis=1)
                if fits.any():
                    break
                # This stretch is crowded; its gaps are left to smaller families.
                free += 8 * PLACES_TRIED
            shift = shifts[fits.argmax()]
            self.base[owners[starts[group]]], self.parent[shift + wanted] = shift, owners[starts[group]]
            self.used = max(self.used, shift + wanted.max() + 1)
        single = starts[sizes == 1]
        self.reserve(self.used + len(single) + 2 * self.width)
        free = self.width + np.flatnonzero(self.parent[self.width :] == -1)[: len(single)]
        self.base[owners[single]] = free - children[single]
        self.parent[free] = owners[single]
        self.used = max(self.used, free.max(initial=0) + 1)
        self.reserve(self.used + self.width)


def count_phrases(coded: DataFrame, candidates: DataFrame) -> DataFrame:
    """The exact number of occurrences ``f`` of every candidate."""
    tries = -(-candidates.count() // TRIE_PHRASES)
    if not tries:
        return candidates.select("words", F.lit(0).cast("long").alias("f"))
    shard = F.pmod(F.xxhash64("words"), F.lit(tries))
    total = None
    for number in range(tries):
        some = candidates.where(shard == number).toArrow().combine_chunks()
        words, ids, sizes = some["words"].combine_chunks(), some["phrase_id"].to_numpy(), pc.list_value_length(some["words"]).to_numpy()
        by_length = [words.filter(pa.array(sizes == n)).flatten().to_numpy().view(np.uint64).reshape(-1, n) for n in np.unique(sizes)]
        trie = build_trie(by_length)
        numbered = pa.table({"phrase_id": np.concatenate([ids[sizes == n] for n in np.unique(sizes)]), "key": np.arange(len(ids))})
        shared = coded.sparkSession.sparkContext.broadcast((trie.alphabet, trie.codes, trie.base, trie.parent, trie.phrase))
        counted = summed(coded.select("hashes", "codes").mapInArrow(_counter(shared), SLICES), TRIE_SLICE)
        counted = counted.join(coded.sparkSession.createDataFrame(numbered), "key").select("phrase_id", F.col("n").alias("f"))
        with few_runs_at_once(coded.sparkSession):
            part = saved(counted, "phrase-counts")
        shared.unpersist()
        total = part if total is None else total.unionByName(part)
    return candidates.join(total, "phrase_id").select("words", "f")


def _counter(shared: Broadcast):
    """Counts the phrases of a broadcast trie in all runs of a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = Trie(*shared.value)
        total = np.zeros(here.phrase.max() + 1, np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                total += here.count(_hashed(batch, row))
        seen = np.flatnonzero(total)
        yield slices_of(seen, total[seen], TRIE_SLICE)

    return count


def scored_phrases(frequent: DataFrame) -> DataFrame:
    """Each phrase's weakest cut: ``a`` occurrences against ``l`` and ``r`` of its two parts."""
    phrases = frequent.where(F.size("words") > 1).withColumnRenamed("f", "a")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    parts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, F.lit(LONGEST)).alias("right"))
    counts = lambda part, name: frequent.select(F.col("words").alias(part), F.col("f").alias(name))
    both = parts.join(counts("left", "l"), "left").join(counts("right", "r"), "right")
    # Decimals, since products of counts may pass 64 bits.
    both = both.withColumn("score", F.expr(f"(cast(a as decimal(20,0)) * {SCORE_UNIT}) div (cast(l as decimal(20,0)) + r)"))
    return both.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("words", "a", "cut.l", "cut.r", "cut.score")


def covered_phrases(frequent: DataFrame) -> DataFrame:
    """Phrases that occur mostly inside one longer frequent phrase."""
    size = F.size("words")
    inner = frequent.where(size > 2).select("words", F.col("f").alias("outer_f"), F.explode(F.sequence(F.lit(2), size - 1)).alias("n"))
    inner = inner.select("words", "outer_f", "n", F.explode(F.sequence(F.lit(1), size - F.col("n") + 1)).alias("start"))
    most = inner.groupBy(F.slice("words", F.col("start"), F.col("n")).alias("words")).agg(F.max("outer_f").alias("outer_f"))
    return frequent.join(most, "words").where(F.expr(f"100 * cast(outer_f as decimal(20,0)) >= {COVERED_PERCENT} * cast(f as decimal(20,0))")).select("words")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the weakest cut, ``n`` all words of the language.
    """
    coded = coded_words(documents)
    entries = coded.select("lang", F.explode(F.arrays_zip("words", "hashes", "counts")).alias("w")).where("w.hashes <> 0")
    words = saved(entries.groupBy("lang", F.col("w.words").alias("word"), F.col("w.hashes").alias("hash")).agg(F.sum("w.counts").alias("f")), "word-counts")
    frequent_words = words.where(F.col("f") >= least)
    filters = [bitmap(frequent_words.select(F.shiftrightunsigned("hash", 32).alias("bucket")))]
    filters.append(frequent_buckets(coded, filters, range(2, 3), least))
    longer_ones = frequent_buckets(coded, filters, range(3, LONGEST + 1), least)
    candidates = candidate_phrases(coded, filters + [longer_ones] * (LONGEST - 2))
    phrases = count_phrases(coded, candidates).where(F.col("f") >= least)
    frequent = saved(phrases.unionByName(frequent_words.select(F.array("hash").alias("words"), "f")), "frequent-phrases")
    kept = scored_phrases(frequent).join(covered_phrases(frequent), "words", "left_anti")
    spelled = kept.select("words", F.posexplode("words").alias("place", "hash")).join(frequent_words.select("hash", "word", "lang"), "hash")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"])
    spelled = spelled.groupBy("words").agg(F.array_join(in_order, " ").alias("phrase"), F.first("lang").alias("lang"))
    ranked = kept.join(spelled, "words").join(words.groupBy("lang").agg(F.sum("f").alias("n")), "lang")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which two to four words belong together in each language of ``documents``?"""
    return collocations(read_table(spark, data_dir, "documents"))
