"""Finding benchmark passages in training texts with a positional inverted index.

A test window is ten consecutive words of a benchmark item. Its rarest word in the training
texts is its anchor. The index stores a posting for every occurrence of an anchor: document,
position and the words around it. Windows are looked up by their anchor, and the offset of
the anchor inside the window says where the other words have to stand, so a match of all of
them is an exact phrase. Windows of which most words stand near the anchor are reported as
proximity matches.

Only words that benchmark windows need enter the index, so its size follows the occurrences
of their rarest words. The benchmark side is processed in blocks of a fixed number of words,
which is what bounds every broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm.tables import read_table, saved

WINDOW_WORDS = 10
NEAR_WORDS = 8
BENCHMARK_WORDS_PER_BLOCK = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and lower-case letters; other scripts are letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
END_OF_TEXT = ""


def text_words(text: Column) -> Column:
    """Lower-cased words of a text; null and wordless texts have none."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Distinct ``words`` of all windows with the ``items`` they occur in.

    An item of fewer than ``width`` words is one window; one without words has none.
    """
    items = benchmark.select("item_id", text_words(F.col("text")).alias("all_words")).where(F.size("all_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all_words") - (width - 1), F.lit(1)))
    windows = items.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("all_words", s, width))).alias("words"))
    return windows.groupBy("words").agg(F.collect_set("item_id").alias("items"))


def text_positions(texts: DataFrame) -> DataFrame:
    """One row per word position, and one after the last word with the term ``END_OF_TEXT``.

    ``texts`` has ``doc_id`` and ``words``, which stays available to expressions on matches.
    """
    return texts.select("doc_id", "words", F.posexplode(F.concat("words", F.array(F.lit(END_OF_TEXT)))).alias("position", "term"))


def anchored_windows(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """Give every window its rarest word in the texts as ``anchor``, with its ``offset``.

    Windows with a word that no text has cannot match and are left out.
    """
    terms = windows.select(F.explode("words").alias("term")).distinct()
    frequencies = text_positions(texts).join(F.broadcast(terms), "term").groupBy("term").agg(F.count("*").alias("frequency"))
    placed = windows.select("words", "items", F.posexplode("words").alias("offset", "term")).join(saved(frequencies, "term-frequencies"), "term")
    rarest = F.min(F.struct("frequency", "offset", "term")).alias("rarest")
    chosen = placed.groupBy("words").agg(rarest, F.first("items").alias("items"), F.count("*").alias("known"))
    return chosen.where(F.col("known") == F.size("words")).select(
        "words", "items", F.col("rarest.term").alias("anchor"), F.col("rarest.offset").alias("offset")
    )


def find_passages(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """All places where windows of the benchmark occur in the documents.

    Returns ``doc_id``, ``start`` and ``length`` in words, ``items`` and ``exact``: false marks a
    proximity match, where at least ``NEAR_WORDS`` words of a full window, but not all in order,
    stand where the window would be. Each document also has one row with null ``items`` whose
    ``start`` is its number of words.
    """
    texts = documents.select("doc_id", text_words(F.col("text")).alias("words"))
    windows = saved(benchmark_windows(benchmark, width), "benchmark-windows")
    blocks = 1 + windows.count() * width // BENCHMARK_WORDS_PER_BLOCK
    found = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        passages = _look_up(texts, saved(anchored_windows(part, texts), "anchored-windows"), width, lengths=block == 0)
        found = passages if found is None else found.unionByName(passages)
    return found


def _look_up(texts: DataFrame, windows: DataFrame, width: int, lengths: bool) -> DataFrame:
    by_anchor = windows.groupBy("anchor").agg(F.collect_list(F.struct("words", "items", "offset")).alias("windows"))
    if lengths:
        end = windows.sparkSession.range(1).select(F.lit(END_OF_TEXT).alias("anchor"), F.lit(None).cast(by_anchor.schema["windows"].dataType).alias("windows"))
        by_anchor = by_anchor.unionByName(end)
    # The words around a position are copied only for positions that hold an anchor.
    before = F.least(F.col("position"), F.lit(width - 1))
    postings = (
        text_positions(texts)
        .join(F.broadcast(by_anchor), F.col("term") == F.col("anchor"))
        .select("doc_id", "position", "windows", before.alias("before"), F.slice("words", F.col("position") - before + 1, 2 * width - 1).alias("around"))
    )
    candidates = saved(postings, "postings").select("doc_id", "position", "before", "around", F.explode_outer("windows").alias("window"))
    start = F.col("before") - F.col("window.offset")
    there = F.slice("around", F.greatest(start, F.lit(0)) + 1, F.size("window.words"))
    exact = (start >= 0) & (there == F.col("window.words"))
    near = (F.size("window.words") == width) & (F.size(F.array_intersect(there, "window.words")) >= NEAR_WORDS)
    return candidates.where(F.col("window").isNull() | exact | near).select(
        "doc_id",
        F.when(F.col("window").isNull(), F.col("position")).otherwise(F.col("position") - F.col("window.offset")).alias("start"),
        F.size("window.words").alias("length"),
        F.col("window.items").alias("items"),
        F.coalesce(exact, F.lit(False)).alias("exact"),
    )


def contamination(documents: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside exact matches, the ``items`` hit and ``n_near`` proximity matches.

    ``n_hit`` counts a word once however many windows cover it. Null and empty texts have no
    words and no hits, an empty benchmark hits nothing, and rows that repeat a ``doc_id`` are
    counted together as one document. Only id and text columns are read.
    """
    passages = find_passages(documents, benchmark, width)
    # Windows at one place are merged first, so a document gathers at most one entry per word.
    places = (
        passages.where("items is not null")
        .groupBy("doc_id", "start")
        .agg(
            F.max(F.when(F.col("exact"), F.col("length"))).alias("length"),
            F.array_distinct(F.flatten(F.collect_list(F.when(F.col("exact"), F.col("items"))))).alias("items"),
            F.sum((~F.col("exact")).cast("long")).alias("n_near"),
            F.lit(0).cast("long").alias("n_words"),
        )
    )
    ends = passages.where("items is null").select(
        "doc_id", F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("length"), F.lit(None).cast(places.schema["items"].dataType).alias("items"),
        F.lit(0).cast("long").alias("n_near"), F.col("start").cast("long").alias("n_words"),
    )
    merged = places.unionByName(ends).groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"),
        F.sum("n_near").alias("n_near"),
        F.sort_array(F.collect_list(F.when(F.col("length").isNotNull(), F.struct("start", "length")))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    state = F.struct(F.lit(0).alias("until"), F.lit(0).alias("hit"))

    def cover(done: Column, span: Column) -> Column:
        until = F.greatest(done["until"], span["start"] + span["length"])
        return F.struct(until.alias("until"), (done["hit"] + until - F.greatest(done["until"], span["start"])).alias("hit"))

    return merged.select("doc_id", "n_words", F.aggregate("spans", state, cover, lambda s: s["hit"]).cast("long").alias("n_hit"), "items", "n_near")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, of which items and how many words?"""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    listing = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(listing, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )
