"""Splitting rows into shards of equal bytes by histogram sort.

Rows have a 63-bit sort key. Splitters are found by counting the exact bytes below candidate
key boundaries: the first histogram covers the whole key range in equal steps, and each
further one looks only inside the steps that a splitter falls into, with finer boundaries,
until every splitter is within tolerance. The driver sees one row per step, never rows of
the table. The rows then move once.

Each shard is made of ``CELLS_PER_SHARD`` consecutive key ranges of equal bytes, so numbering
and writing a shard is the work of many tasks. Where whole rows move, these cells are cut
further by the corpus's size, so that a task writes about ``TASK_BYTES``.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workpulse.llm.tables import read_table, saved

KEY_BITS = 63
LARGEST_KEY = 2**KEY_BITS - 1
REFINE_BITS = 8
FIRST_BITS = KEY_BITS - 6 * REFINE_BITS
CELLS_PER_SHARD = 32
TOLERANCE = 0.0005
TASK_BYTES = 2**29


def spread_key(*columns: str | Column) -> Column:
    """A 63-bit key that orders rows pseudo-randomly by the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def grouped_key(group: Column, member: str | Column) -> Column:
    """A 63-bit key that keeps rows of one group next to each other and spreads them inside it.

    ``group`` is a hash of at most 32 bits. A group of any size can still be split, since its
    members fill their own range of 2^31 keys.
    """
    return F.shiftleft(group.cast("long"), 31).bitwiseOR(F.shiftrightunsigned(F.xxhash64(member), 33))


def find_splitters(rows: DataFrame, parts: int, tolerance_bytes: float) -> list[int]:
    """The ``parts - 1`` keys that cut rows with columns ``key`` and ``size`` into equal bytes.

    Part ``i`` holds the keys from splitter ``i - 1`` up to, but not including, splitter ``i``.
    An empty table gives equally spaced splitters at 0.
    """
    shift = KEY_BITS - FIRST_BITS
    histogram = _bytes_per_step(rows, shift)
    total = sum(histogram.values())
    splitters = [0] * (parts - 1)
    # Splitters still looked for, by the step they fall into: bytes below that step, and the parts they open.
    wanted = {0: (0, range(1, parts))} if total else {}
    width = FIRST_BITS
    while wanted:
        inside: dict[int, tuple[int, list[int]]] = {}
        for parent, (below, openings) in wanted.items():
            steps = sorted(s for s in histogram if s >> width == parent)
            edges = list(accumulate((histogram[s] for s in steps), initial=below))
            for part in openings:
                target = total * part / parts
                at = min(bisect_right(edges, target) - 1, len(steps) - 1)
                to_low, to_high = target - edges[at], edges[at + 1] - target
                if min(to_low, to_high) <= tolerance_bytes or shift == 0:
                    step = steps[at] if to_low <= to_high else steps[at] + 1
                    splitters[part - 1] = min(step << shift, LARGEST_KEY)
                else:
                    inside.setdefault(steps[at], (edges[at], []))[1].append(part)
        wanted, width = inside, REFINE_BITS
        if wanted:
            open_rows = rows.where(F.shiftright("key", shift).isin(list(wanted)))
            shift -= REFINE_BITS
            histogram = _bytes_per_step(open_rows, shift)
    return splitters


def _bytes_per_step(rows: DataFrame, shift: int) -> dict[int, int]:
    counted = rows.groupBy(F.shiftright("key", shift).alias("step")).agg(F.sum("size").alias("bytes"))
    return {r.step: r.bytes for r in counted.collect()}


def part_of(splitters: list[int]) -> Column:
    """The part that the column ``key`` falls into, as a balanced tree of comparisons."""

    def tree(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return f"CASE WHEN key < {splitters[middle]}L THEN {tree(low, middle)} ELSE {tree(middle + 1, high)} END"

    return F.expr(tree(0, len(splitters)))


def plan_cells(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Splitters of ``shards * CELLS_PER_SHARD`` equal cells, each within ``tolerance`` of a shard's bytes."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    return find_splitters(rows, shards * CELLS_PER_SHARD, tolerance * total / shards)


def number_rows(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with columns ``key`` and ``size`` (bytes, over 0).

    Shards hold nearly equal bytes and ascend by key; slots run from 0 without gaps in key
    order. Rows with equal keys are numbered in no fixed order but stay in one shard. Other
    columns pass through, but existing ``shard`` and ``slot`` columns are replaced.
    """
    splitters = plan_cells(rows, shards)
    placed = rows.withColumn("cell", part_of(splitters))
    counts = {r.cell: r["count"] for r in placed.groupBy("cell").count().collect()}
    offsets = []
    for shard in range(shards):
        cells = range(shard * CELLS_PER_SHARD, (shard + 1) * CELLS_PER_SHARD)
        offsets += list(accumulate((counts.get(c, 0) for c in cells), initial=0))[:-1]
    in_cell = F.row_number().over(Window.partitionBy("cell").orderBy("key")) - 1
    return (
        placed.withColumn("shard", F.floor(F.col("cell") / CELLS_PER_SHARD).cast("int"))
        .withColumn("slot", F.get(F.lit(offsets).cast("array<bigint>"), F.col("cell")) + in_cell)
        .drop("cell")
    )


def text_bytes(text: Column) -> Column:
    """Stored size of a text: its UTF-8 bytes and a separator; a null text has only the separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def writing_tasks(total_bytes: int) -> int:
    """Tasks that share ``total_bytes`` at about ``TASK_BYTES`` each."""
    return max(1, -(-total_bytes // TASK_BYTES))


def write_order(documents: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """Documents with a ``shard`` column, moved once so that each shard lies in sorted cells.

    Rows are spread pseudo-randomly over shards of nearly equal bytes. Every row is kept,
    repeated rows and null or empty texts included; columns other than ``shard`` pass
    through, and an empty table stays empty.
    """
    names = [c for c in documents.columns if c != "shard"]
    packed = documents.select(F.struct(*names).alias("row"), spread_key(*names).alias("key"), text_bytes(F.col(text)).alias("size"))
    keys = saved(packed.select("key", "size"), "shard-keys")
    tasks = writing_tasks(keys.agg(F.sum("size")).first()[0] or 0)
    # Keys are hashes, so steps of equal width cut a cell into nearly equal bytes.
    step = F.floor(F.col("key") / F.lit(2.0**KEY_BITS / tasks))
    partitions = max(tasks, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cells = packed.withColumn("cell", part_of(plan_cells(keys, shards))).repartition(partitions, "cell", step).sortWithinPartitions("cell", "key")
    return cells.select("row.*", F.floor(F.col("cell") / CELLS_PER_SHARD).cast("int").alias("shard"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Where does each document go when the corpus is cut into shards of equal bytes?

    Equal texts are neighbours in the sort order, so only a group that lies across a shard
    boundary is split.
    """
    documents = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    crc = F.crc32(text.cast("binary"))
    rows = documents.select("doc_id", text_bytes(F.col("text")).alias("size"), crc.alias("text_crc32"), grouped_key(crc, "doc_id").alias("key"))
    return number_rows(saved(rows, "shard-keys"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
