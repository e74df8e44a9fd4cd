"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Blank turns and repeats of an earlier turn have to go; a turn that breaks off in
mid-sentence may stay at a price. The edits and their costs:

===========  ====  ===================================================
Keep            0  a turn as it is
Rerole          1  make it a user's or an assistant's turn
Delete          2
Insert          5  an empty user or assistant turn, anywhere
(broken off)    5  for every turn left in that breaks off
===========  ====  ===================================================

The audit of a repair spells the edits' initials in order. Of all cheapest repairs the one with
the least audit in ASCII order is chosen: a dynamic program finds the edits on cheapest paths,
these are ranked by the next 1, 2, 4, ... letters of their audits, and the ranked edits are
followed through pointers that double their reach in step.

Only one letter per turn is gathered per conversation; texts never are, so a conversation may be
larger than a task's memory. A null role or text counts as a single space, a null turn number
sorts first, and turns with the same number are ordered by role and text. Turns without
``conv_id`` belong to no conversation and are left out. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.functions.shipping import ship_by_value
from workpulse.llm.tables import saved

ship_by_value(__name__)

RETYPE_COST, DELETE_COST, INSERT_COST, BROKEN_OFF_COST = 1, 2, 5, 5
SPACES = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}

# What has been said so far: nothing, a system turn only, last a user turn, last an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
OTHER_ROLE = 0
SOUND_ENDS = (NOTHING, ASSISTANT)
LEGAL_NEIGHBOURS = ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
# Letters in ASCII order; the end of an audit comes before all of them.
LETTERS = np.array(["", "D", "I", "K", "R"])
END, DELETE, INSERT, KEEP, RETYPE = range(5)
ROLES = np.array([None, None, "user", "assistant"], object)


def turn_after(state: int) -> int:
    """Whose turn may follow, other than a system turn."""
    return ASSISTANT if state == USER else USER


def edits_at(state: int, turn: int | None) -> list[tuple[int, int, int]]:
    """``(letter, next state, cost)`` of each edit allowed in a state before a turn, or before the end (None)."""
    edits = [(INSERT, turn_after(state), INSERT_COST)]
    if turn is None:
        return edits + [(END, state, 0)] * (state in SOUND_ENDS)
    role, fault = turn % 4, turn // 4
    edits.append((DELETE, state, DELETE_COST))
    if fault not in (BLANK, DUPLICATE):
        price = BROKEN_OFF_COST * (fault == TRUNCATED)
        edits.append((RETYPE, turn_after(state), RETYPE_COST + price))
        if role == turn_after(state) or (role == SYSTEM and state == NOTHING):
            edits.append((KEEP, role, price))
    return edits


class CostTable:
    """Costs to the end of a conversation, computed once for each situation that occurs.

    Costs of the four states differ by a few inserts at most, so few situations exist however
    long the conversations are. ``cheapest[i][state, letter]`` tells whether an edit lies on a
    cheapest path in situation ``i``, and ``leads_to`` the state after it.
    """

    def __init__(self) -> None:
        self.known: dict = {}
        self.cheapest: list[np.ndarray] = []
        self.leads_to: list[np.ndarray] = []

    def before(self, after: tuple[int, ...] | None, turn: int | None) -> tuple[tuple[int, ...], int, int]:
        """Costs before a turn relative to the least, that least cost, and the situation's number."""
        if (after, turn) not in self.known:
            edits = [edits_at(state, turn) for state in range(4)]
            costs = [min((cost + (after[to] if after else 0) for letter, to, cost in edits[state] if letter != INSERT), default=10**6) for state in range(4)]
            for _ in range(4):
                costs = [min(costs[state], INSERT_COST + costs[turn_after(state)]) for state in range(4)]
            cheapest, leads_to = np.zeros((4, 5), bool), np.zeros((4, 5), np.int64)
            for state in range(4):
                for letter, to, cost in edits[state]:
                    rest = costs[to] if letter == INSERT else after[to] if after else 0
                    cheapest[state, letter], leads_to[state, letter] = cost + rest == costs[state], to
            least = min(costs)
            self.known[after, turn] = tuple(c - least for c in costs), least, len(self.cheapest)
            self.cheapest.append(cheapest)
            self.leads_to.append(leads_to)
        return self.known[after, turn]


def least_audits(conversations: list[np.ndarray]) -> tuple[np.ndarray, pd.DataFrame]:
    """The cost of each conversation's cheapest repair, and its edits in order.

    A conversation is an array of turns, each ``role + 4 * fault``. Edits have the columns
    ``conversation, turn`` (its index among all turns and ends), ``letter`` and ``state`` after it.
    """
    table, costs, situations, starts = CostTable(), [], [], []
    for turns in conversations:
        after, total, here = table.before(None, None)
        backwards = [here]
        for turn in turns[::-1].tolist():
            after, least, here = table.before(after, turn)
            total += least
            backwards.append(here)
        costs.append(total + after[NOTHING])
        starts.append(len(situations))
        situations += backwards[::-1]
    place, state, letter = np.nonzero(np.array(table.cheapest)[situations])
    to = np.array(table.leads_to)[np.array(situations)[place], state, letter]
    # A node is a place with a state. Its edits stand together, the least letter first.
    head = 4 * (place + (letter != INSERT)) + to
    first = np.searchsorted(4 * place + state, np.arange(4 * len(situations) + 4))
    follow = np.where(letter == END, np.arange(len(letter)), first[np.minimum(head, 4 * len(situations))])
    candidates = np.concatenate([np.arange(first[4 * s], first[4 * s + 1]) for s in starts])
    owner = np.repeat(np.arange(len(starts)), [first[4 * s + 1] - first[4 * s] for s in starts])
    rank, reach = letter.astype(np.int64), 1
    paths = pd.DataFrame({"candidate": np.arange(len(candidates)), "step": 0, "edit": candidates})
    paths = paths[letter[paths["edit"]] != END]
    while True:
        further = paths.assign(step=paths["step"] + reach, edit=follow[paths["edit"]])
        further = further[letter[further["edit"]] != END]
        if further.empty:
            break
        paths = pd.concat([paths, further])
        rank = np.unique(rank * (rank.max() + 1) + rank[follow], return_inverse=True)[1]
        follow, reach = follow[follow], 2 * reach
    chosen = pd.DataFrame({"conversation": owner, "rank": rank[candidates]}).sort_values("rank", kind="stable").drop_duplicates("conversation")
    paths = paths[np.isin(paths["candidate"], chosen.index)]
    paths = paths.assign(conversation=owner[paths["candidate"]]).sort_values(["conversation", "step"])
    edit = paths["edit"].to_numpy()
    return np.array(costs), pd.DataFrame({"conversation": paths["conversation"].to_numpy(), "turn": place[edit], "letter": letter[edit], "state": to[edit]})


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with a ``place`` that grows in reading order and has no gaps inside a file's share of a conversation."""
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = ["conv_id", F.asc_nulls_first("turn"), "role"]
    # Ranges are drawn from a sample of the keys, so these hold only the beginning of a text.
    ranges = rows.repartitionByRange(*order, F.left("text", F.lit(64)))
    placed = ranges.sortWithinPartitions(*order, "text").withColumn("place", F.monotonically_increasing_id())
    return saved(placed, "ordered-turns")


def coded_turns(ordered: DataFrame) -> DataFrame:
    """Each turn's role and first fault as one hexadecimal digit; a duplicate repeats role and text of an earlier turn."""
    said = F.rtrim("text", F.lit(SPACES))
    role = F.when(F.startswith("role", F.lit("s")), SYSTEM).when(F.startswith("role", F.lit("u")), USER).when(F.startswith("role", F.lit("a")), ASSISTANT).otherwise(OTHER_ROLE)
    text = [F.xxhash64("text").alias("text1"), F.xxhash64(F.lit(1), "text").alias("text2")]
    firsts = ordered.groupBy("conv_id", "role", *text).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    marks = ordered.select("conv_id", "place", role.alias("speaker"), (said == "").alias("blank"), F.right(said, F.lit(1)).isin(".", "!", "?").alias("ended"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("is_first").isNull(), DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(0)
    return marks.join(firsts, "place", "left").select("conv_id", "place", F.lower(F.hex(F.col("speaker") + 4 * fault)).alias("code"))


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """Per conversation the faults found, the ``cost`` and ``audit`` of its repair, and the turns that it leaves.

    ``repaired`` lists the new turns: the ``place`` of the turn that is used, null for an inserted
    one, and the new ``role``, null where it stays. ``illegal`` counts neighbouring turns whose
    roles may not follow each other.
    """
    piece = F.shiftright("place", 33).alias("piece")
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda t: t["code"]), "")
    pieces = coded_turns(ordered).groupBy("conv_id", piece).agg(F.min("place").alias("start"), codes.alias("codes"))
    gathered = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "codes"))).alias("pieces"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            conversations, places = [], []
            for runs in batch["pieces"].to_pylist():
                digits = np.frombuffer("".join(r["codes"] for r in runs).encode(), np.uint8)
                conversations.append(np.where(digits >= ord("a"), digits - ord("a") + 10, digits - ord("0")))
                places += [np.arange(r["start"], r["start"] + len(r["codes"])) for r in runs] + [np.zeros(1, np.int64)]
            costs, edits = least_audits(conversations)
            columns = {name: [int((c // 4 == fault).sum()) for c in conversations] for name, fault in FAULTS.items()}
            roles = [c % 4 for c in conversations]
            columns["illegal"] = [max(len(r) - 1, 0) - sum(int(((r[:-1] == a) & (r[1:] == b)).sum()) for a, b in LEGAL_NEIGHBOURS) for r in roles]
            columns["cost"] = costs
            bounds = np.searchsorted(edits["conversation"], np.arange(len(conversations) + 1))
            letters = LETTERS[edits["letter"]]
            audits = ["".join(letters[a:b]) for a, b in zip(bounds, bounds[1:])]
            left = (edits["letter"] != DELETE).to_numpy()
            inserted, kept = (edits["letter"] == INSERT).to_numpy()[left], (edits["letter"] == KEEP).to_numpy()[left]
            used = pa.array(np.concatenate(places)[edits["turn"]][left], mask=inserted)
            new_roles = pa.array(np.where(kept, None, ROLES[edits["state"]][left]), pa.string())
            offsets = np.concatenate([[0], np.cumsum(left)])[bounds]
            repaired = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([used, new_roles], ["place", "role"]))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(columns[c], pa.int64()) for c in counts), pa.array(audits, pa.string()), repaired],
                ["conv_id", *counts, "audit", "repaired"],
            )

    id_type = ordered.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired array<struct<place: long, role: string>>"
    return saved(gathered.mapInArrow(repair, schema), "repairs")


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, turn`` (from 0), ``role, text``."""
    turns = plans.select("conv_id", F.posexplode("repaired").alias("turn", "new")).select("conv_id", "turn", "new.place", F.col("new.role").alias("new_role"))
    used = turns.where("place is not null").join(ordered.select("place", "role", "text"), "place")
    inserted = turns.where("place is null").select("conv_id", "turn", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return used.select("conv_id", "turn", F.coalesce("new_role", "role").alias("role"), "text").unionByName(inserted)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, joined by newlines.

    A digest reads its lines in order, so they stream through one task, which holds one batch at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        finished = lambda: pa.RecordBatch.from_pydict({"conv_id": [current], "sha256": [state.hexdigest()]}, schema=schema)
        schema = None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv_id"), pa.field("sha256", pa.string())])
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if state is not None and conv_id == current:
                    state.update(b"\n")
                else:
                    if state is not None:
                        yield finished()
                    current, state = conv_id, hashlib.sha256()
                state.update(line.encode())
        if state is not None:
            yield finished()

    lines = turns.select("conv_id", "turn", F.concat("role", F.lit(":"), "text").alias("line"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn").mapInArrow(digest, f"conv_id {id_type}, sha256 string")


def turn_gaps(turns: DataFrame) -> DataFrame:
    """How many turn numbers are missing between a conversation's first and last; null numbers are ignored."""
    numbers = turns.select("conv_id", "turn").distinct().groupBy("conv_id")
    span = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return numbers.agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))


def repair_report(turns: DataFrame) -> DataFrame:
    """Each conversation's faults and repair, with a digest of the repaired turns.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``.
    """
    ordered = ordered_turns(turns)
    plans = plan_repairs(ordered)
    digests = conversation_digests(repaired_turns(ordered, plans))
    report = plans.drop("repaired").join(turn_gaps(ordered), "conv_id").join(digests, "conv_id", "left")
    sha256 = F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", sha256)
