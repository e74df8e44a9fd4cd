"""Removing long byte strings that occur more than once, by bucket-pointer refinement.

Two suffixes share a prefix when they stay in one bucket while buckets are refined. Buckets
start as q-grams; the bucket of a longer prefix follows from the bucket at a position and the
bucket at a later offset, and those results are reused for still longer prefixes. Bucket
identifiers are hashes, so every text refines its own positions up to 400 bytes without
asking others, and only the final comparison of buckets takes a shuffle.

Comparing the bucket of every position would move many times the corpus. Start positions are
therefore held together by anchors: the smallest 16-gram within the first 256 positions of a
400-byte string. Equal strings have equal anchors, and neighbouring strings mostly share one.
Three questions then settle almost every position with one row per anchor:

* Does the bucket of the 144 bytes after an anchor, which all its strings contain, occur once?
  Then none of them repeats.
* Do all anchors in that bucket stand in the same surroundings? Then all of them repeat.
* Otherwise one anchor for each kind of surroundings has its strings compared, first in
  segments of ``SEGMENT_STARTS`` neighbours by the same three questions. Only segments in
  which shared passages begin or end are left to be compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.functions.shipping import ship_by_value
from workpulse.llm.tables import mark_possible_members, read_table, saved

ship_by_value(__name__)

REPEAT_BYTES = 400
ANCHOR_WINDOW = 256
PIECE_STARTS = 131_072
SEGMENT_STARTS = 32
SEGMENT_CORE = REPEAT_BYTES - SEGMENT_STARTS + 1
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


def refine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Buckets of longer prefixes from the buckets at a position and at a later offset."""
    merged = left * FACTORS[0]
    merged += right * FACTORS[1]
    merged ^= merged >> np.uint64(29)
    merged *= FACTORS[2]
    merged ^= merged >> np.uint64(32)
    return merged


def prefix_buckets(data: bytes) -> dict[int, np.ndarray]:
    """Buckets of every position by its next 16, 32, ... 256 and 400 bytes, for 400 bytes or more."""
    size = len(data)
    grams = np.empty(size - 7, np.uint64)
    for offset in range(8):
        count = (size - offset) // 8
        grams[offset::8] = np.frombuffer(data, "<u8", count, offset)
    buckets, width = {}, 8
    while width < 256:
        grams = refine(grams[:-width], grams[width:])
        width *= 2
        buckets[width] = grams
    starts = size - REPEAT_BYTES + 1
    first = refine(buckets[256][:starts], buckets[128][256 : 256 + starts])
    buckets[REPEAT_BYTES] = refine(first, buckets[16][384 : 384 + starts])
    return buckets


def anchor_ranges(data: bytes) -> tuple[np.ndarray, ...]:
    """Ranges of start positions that share an anchor, with their two buckets.

    Returns first and last start, the bucket of the 144 bytes after the anchor, and the bucket
    of everything that the strings of the range cover. Starts and ends are offsets in ``data``.
    """
    buckets = prefix_buckets(data)
    whole = buckets[REPEAT_BYTES]
    reach = len(whole) + ANCHOR_WINDOW - 1
    # The high half orders the 16-grams, the low half is the position, so ties go to the left.
    least = (buckets[16][:reach] & np.uint64(0xFFFFFFFF00000000)) | np.arange(reach, dtype=np.uint64)
    width = 1
    while width < ANCHOR_WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    changes = np.flatnonzero(np.diff(anchors))
    first = np.concatenate(([0], changes + 1))
    last = np.concatenate((changes, [len(whole) - 1]))
    anchor = anchors[first]
    core = refine(buckets[128][anchor], buckets[16][anchor + 128])
    surroundings = refine(refine(whole[first], whole[last]), ((last - first) * 65536 + anchor - first).astype(np.uint64))
    return first, last, core, surroundings


def pieces(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Overlapping pieces that together hold every 400-byte string once, with their offsets."""
    for at in range(0, len(data) - REPEAT_BYTES + 1, PIECE_STARTS):
        yield at, data[at : at + PIECE_STARTS + REPEAT_BYTES - 1]


def anchor_table(documents: DataFrame) -> DataFrame:
    """One row per anchor: ``doc_id``, ``first`` and ``last`` start, ``core`` and ``surroundings`` bucket."""

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, columns = [], []
            for doc_id, text in zip(batch.doc_id, batch.text):
                for at, piece in pieces(text.encode()):
                    first, last, core, surroundings = anchor_ranges(piece)
                    ids.append(np.full(len(first), doc_id))
                    columns.append((first + at, last + at, core.view(np.int64), surroundings.view(np.int64)))
            if ids:
                first, last, core, surroundings = (np.concatenate(c) for c in zip(*columns))
                yield pd.DataFrame({"doc_id": np.concatenate(ids), "first": first, "last": last, "core": core, "surroundings": surroundings})

    long_texts = documents.where(F.octet_length("text") >= REPEAT_BYTES).select("doc_id", "text")
    return long_texts.mapInPandas(anchors, "doc_id long, first int, last int, core long, surroundings long")


def anchor_segments(data: bytes) -> tuple[np.ndarray, ...]:
    """Segments of the start positions that share an anchor, counted back from the anchor.

    ``data`` is all that the strings of one range cover. Returns the offset ``at`` of the bytes
    that every string of a full segment contains, their bucket, the first and last start, and
    the bucket of everything that the segment's strings cover.
    """
    buckets = prefix_buckets(data)
    whole, half = buckets[REPEAT_BYTES], buckets[256]
    last = len(whole) - 1
    anchor = int((buckets[16][:ANCHOR_WINDOW] >> np.uint64(32)).argmin())
    at = anchor - SEGMENT_STARTS * np.arange((anchor - last) // SEGMENT_STARTS, anchor // SEGMENT_STARTS + 1)
    low, high = np.maximum(at - SEGMENT_STARTS + 1, 0), np.minimum(at, last)
    inner = refine(half[at], half[at + SEGMENT_CORE - 256])
    contents = refine(refine(whole[low], whole[high]), ((at - low) * 65536 + at - high).astype(np.uint64))
    return at, inner, low, high, contents


def segment_table(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row per segment of the ``chosen`` anchors, with the bytes ``left`` and ``right`` of its inner part.

    ``chosen`` has ``doc_id`` and ``ranges``, an array of (first, last, core, surroundings, copies).
    """

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns, left, right = [], [], []
            for text, ranges in zip(batch.text, batch.ranges):
                data = text.encode()
                for r in ranges:
                    covered = data[r["first"] : r["last"] + REPEAT_BYTES]
                    at, inner, low, high, contents = anchor_segments(covered)
                    columns.append((at, inner.view(np.int64), low, high, contents.view(np.int64), *(np.full(len(at), r[c]) for c in ("core", "surroundings", "copies"))))
                    left += [covered[a:b] for a, b in zip(low, at)]
                    right += [covered[a + SEGMENT_CORE : b + REPEAT_BYTES] for a, b in zip(at, high)]
            if columns:
                names = ("at", "inner", "low", "high", "contents", "core", "surroundings", "copies")
                yield pd.DataFrame({n: np.concatenate(c) for n, c in zip(names, zip(*columns))} | {"left": left, "right": right})

    texts = mark_possible_members(documents.select("doc_id", "text"), chosen).where("possible").join(chosen, "doc_id").select("text", "ranges")
    return texts.mapInPandas(
        segments, "at int, inner long, low int, high int, contents long, core long, surroundings long, copies long, left binary, right binary"
    )


def in_shared_buckets(rows: DataFrame, bucket: list[str], contents: str, copies: Column) -> DataFrame:
    """Rows whose ``bucket`` occurs more than once, and whether all its rows have ``alike`` contents."""
    totals = rows.groupBy(*bucket).agg(F.sum(copies).alias("total"), (F.min(contents) == F.max(contents)).alias("alike"))
    return rows.join(totals.where("total > 1").drop("total"), bucket)


def repeated_offsets(segments: DataFrame) -> DataFrame:
    """Per ``core`` and ``surroundings``: ``runs`` of offsets, from ``begin`` to ``end``, whose strings repeat."""
    shared = saved(in_shared_buckets(segments, ["core", "inner"], "contents", F.col("copies")), "shared-segments")
    whole = shared.where("alike").select("core", "surroundings", F.col("low").alias("begin"), F.col("high").alias("end"))
    # A string is the inner part, ``before`` bytes to its left and the rest of its length to its right.
    before = F.explode(F.sequence(F.col("at") - F.col("high"), F.col("at") - F.col("low"))).alias("before")
    outer = F.expr(f"concat(substring(left, -before, before), substring(right, 1, {SEGMENT_STARTS - 1} - before))")
    singles = (
        shared.where("not alike")
        .select("core", "surroundings", "inner", "copies", "at", "left", "right", before)
        .select("core", "surroundings", "inner", "copies", "before", (F.col("at") - F.col("before")).alias("begin"), outer.alias("outer"))
    )
    equal = in_shared_buckets(singles, ["core", "inner", "before", "outer"], "surroundings", F.col("copies"))
    ranges = whole.unionByName(equal.select("core", "surroundings", "begin", F.col("begin").alias("end")))
    grouped = ranges.groupBy("core", "surroundings").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("ranges"))
    # Adjoining ranges become one run.
    begins = F.filter("ranges", lambda r, i: (i == 0) | (F.get("ranges", i - 1)["end"] < r["begin"] - 1))
    ends = F.filter("ranges", lambda r, i: F.coalesce(F.get("ranges", i + 1)["begin"] > r["end"] + 1, F.lit(True)))
    return grouped.select("core", "surroundings", F.zip_with(begins, ends, lambda b, e: F.struct(b["begin"].alias("begin"), e["end"].alias("end"))).alias("runs"))


def repeated_starts(documents: DataFrame) -> DataFrame:
    """Ranges ``first`` to ``last`` of start positions, by ``doc_id``, whose 400 bytes also start elsewhere."""
    anchors = saved(anchor_table(documents), "anchors")
    shared = saved(in_shared_buckets(anchors, ["core"], "surroundings", F.lit(1)), "shared-anchors")

    unlike = shared.where("not alike")
    kinds = unlike.groupBy("core", "surroundings").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "last")).alias("at"))
    fields = F.struct("at.first", "at.last", "core", "surroundings", "copies")
    chosen = saved(kinds.groupBy("at.doc_id").agg(F.collect_list(fields).alias("ranges")), "compared-anchors")
    runs = saved(repeated_offsets(saved(segment_table(documents, chosen), "start-segments")), "repeated-offsets")
    repeated = unlike.join(runs, ["core", "surroundings"]).select("doc_id", "first", F.explode("runs").alias("run"))
    partly = repeated.select("doc_id", (F.col("first") + F.col("run.begin")).alias("first"), (F.col("first") + F.col("run.end")).alias("last"))
    return shared.where("alike").select("doc_id", "first", "last").unionByName(partly)


def removed_spans(documents: DataFrame) -> DataFrame:
    """Per document with repeats: ``spans``, the maximal byte ranges (start, end) to remove, in order."""
    ranges = repeated_starts(documents).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            merged = []
            for ranges in batch.ranges:
                first = np.array([r["first"] for r in ranges])
                end = np.maximum.accumulate(np.array([r["last"] for r in ranges]) + REPEAT_BYTES)
                opens = np.concatenate(([True], first[1:] > end[:-1]))
                closes = np.concatenate((opens[1:], [True]))
                merged.append([{"start": int(a), "end": int(b)} for a, b in zip(first[opens], end[closes])])
            yield pd.DataFrame({"doc_id": batch.doc_id, "spans": merged})

    return ranges.mapInPandas(merge, "doc_id long, spans array<struct<start:int,end:int>>")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, the ``spans`` removed and the ``kept`` bytes of every row.

    A byte goes when a 400-byte string covers it that also starts anywhere else in the corpus,
    the same text included. Matches never cross texts. All occurrences go, so a passage's last
    copy is not kept. Null texts count as empty; texts under 400 bytes stay whole. Rows that
    repeat a ``doc_id`` should repeat its text. Kept bytes may split a character in two, which
    is why they are not a string.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for text, spans in zip(batch.text, batch.spans):
                data, at, parts = text.encode(), 0, []
                for span in spans if spans is not None else ():
                    parts.append(data[at : span["start"]])
                    at = span["end"]
                kept.append(b"".join(parts) + data[at:])
            yield pd.DataFrame({"doc_id": batch.doc_id, "n_bytes": [len(t.encode()) for t in batch.text], "spans": batch.spans, "kept": kept})

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spans = saved(removed_spans(texts), "removed-spans")
    marked = mark_possible_members(texts, spans)
    unchanged = marked.where("not possible").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    joined = marked.where("possible").select("doc_id", "text").join(spans, "doc_id", "left")
    return joined.unionByName(unchanged).mapInPandas(cut, "doc_id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")


def strip_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and what is left without it?"""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
