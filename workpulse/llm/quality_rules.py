"""Heuristic quality rules as one native projection over whole texts.

A table of thresholds on length, symbol, stop-word and line ratios is compiled into a
single Spark projection. No rule leaves the JVM and nothing is shuffled, so the cost is
one scan of the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workpulse.llm.tables import read_table

WHITESPACE = " \t\n\x0b\f\r"
WHITESPACE_RUN = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the a an and or of to in is was that it for with on as by be are from at this not "
    "der die das und ein eine den dem von zu mit ist nicht auf im für des sich "
    "le la les de du des et un une en que qui est dans pour pas sur au "
    "el los las y del se un una por con no para su al lo es"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= measure / per <= high``; texts under ``min_words`` words are exempt."""

    name: str
    measure: str
    per: str | None = None
    low: float = float("-inf")
    high: float = float("inf")
    min_words: int = 0


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", low=2.0, high=14.0),
    Rule("symbols_per_word", "n_symbols", "n_words", high=0.25),
    Rule("capital_share", "n_capitals", "word_chars", high=0.4),
    Rule("stop_words", "n_stop_words", low=2, min_words=40),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", high=0.5),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", high=0.3),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9, min_words=20),
)


def text_measures(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts behind every rule, one row per input row: the ``keep`` columns and the measures.

    Words are runs free of ASCII white space. A null text has no words and no lines.
    ``n_repeat_words`` counts the words inside five-word windows that occur at least twice
    in the text, first occurrence included; windows are compared by a 64-bit hash.
    Each step is a projection of its own: what later steps use repeatedly is then computed
    once per row rather than inlined.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(WHITESPACE))
    has_word = lambda line: F.btrim(line, F.lit(WHITESPACE)) != ""
    names = list(keep)
    frame = documents.select(
        *names,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITESPACE_RUN)).alias("words"),
        F.filter(F.split(body, "\n"), has_word).alias("lines"),
        F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(body, r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
    )
    word = lambda i: F.get("words", i)
    window_hash = lambda w, i: F.xxhash64(w, *[word(i + k) for k in range(1, WINDOW_WORDS)])
    frame = frame.select(
        *names,
        "n_symbols",
        "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.array_intersect(F.array(*map(F.lit, STOP_WORDS)), "words")).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("lines", lambda x: x.endswith("...") | x.endswith("…"))).cast("long").alias("n_ellipsis_lines"),
        F.size(F.filter("lines", lambda x: x.rlike(r"^\s*[-*•]\s"))).cast("long").alias("n_bullet_lines"),
        F.transform(F.slice("words", 1, F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(0))), window_hash).alias("windows"),
    )
    counts = [c for c in frame.columns if c not in (*names, "windows")]
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    frame = frame.select(*names, *counts, F.when(repeats, ordered).alias("ordered"))
    neighbour = lambda i: F.get("ordered", i)["h"]
    repeated = lambda s, i: F.when(s["h"].eqNullSafe(neighbour(i - 1)) | s["h"].eqNullSafe(neighbour(i + 1)), s["i"])
    starts = F.sort_array(F.array_compact(F.transform("ordered", repeated)))
    frame = frame.select(*names, *counts, starts.alias("starts"))
    following = F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1)))
    covered = F.zip_with("starts", following, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return frame.select(*names, *counts, F.coalesce(total, F.lit(0).cast("long")).alias("n_repeat_words"))


def compile_rules(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules a row breaks, as one array expression over the measures.

    A ratio over zero is null and breaks no rule; the base rule fails such texts.
    """
    broken = []
    for rule in rules:
        value = F.try_divide(F.col(rule.measure), F.col(rule.per)) if rule.per else F.col(rule.measure)
        fails = (F.col("n_words") >= rule.min_words) & ~value.between(rule.low, rule.high)
        broken.append(F.when(fails, F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def apply_quality_rules(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures, broken rules and verdict for every row.

    The base rule fails texts under ten words and texts with over a fifth of their words in
    repeated windows. Null and empty texts have zero counts and fail it. Repeated rows are
    judged one by one; columns other than ``keep`` and the text are ignored, so their names
    cannot clash. An empty table gives an empty result.
    """
    measured = text_measures(documents, text, keep)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        measured.withColumn("broken_rules", compile_rules(rules))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, and which rules do the others break?"""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules"
    )
