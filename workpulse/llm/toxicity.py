"""Toxicity scores from a weighted finite-state grammar over clauses.

Five small transducers read the word classes of a clause in order. A negation weakens the
hostile words that follow it closely, a reporting verb all that follow it in the clause. An
insult counts more when a person is addressed close to it, on either side, and a threatening
verb counts only then. The transducers are composed into one machine, so a clause is read once.
A document's score follows from its matched clauses, not from isolated words.

The insult vocabulary and its weights are learned from labelled texts, as whole words and as
word beginnings, which covers inflected and compounded forms in any language.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from workpulse.functions.shipping import ship_by_value
from workpulse.llm.tables import id_bucket, read_table, saved

ship_by_value(__name__)

WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]+")
STEM_LENGTHS = (4, 5, 6)

# Word classes of the grammar: English, German, French and Spanish.
THREATS = frozenset("kill hurt destroy burn shoot stab töten schlagen vernichten tuer frapper détruire matar golpear destruir".split())
TARGETS = frozenset("you your yours du dich dir dein deine ihr euch tu toi ton ta vous votre tú ti tu usted ustedes".split())
NEGATIONS = frozenset("not no never nicht kein keine nie pas jamais aucun nunca jamás ningún".split())
REPORTS = frozenset("said says wrote quoted claimed reported sagte schrieb zitierte dit écrit rapporté dijo escribió citó".split())

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = CLASSES = range(6)
CLASS_OF = dict.fromkeys(REPORTS, REPORT) | dict.fromkeys(NEGATIONS, NEGATION) | dict.fromkeys(TARGETS, TARGET)
THREAT_WEIGHT = 1.0
NEGATED, REPORTED, ADDRESSED = 0.6, 0.6, 1.5
#: Words that a negation, a target or a hostile word still acts on.
REACH = 4

LABELLED_SAMPLE = 10_000
LEAST_TEXTS = 5
LEAST_LOG_ODDS = 3.0


def countdown(opened_by: int, closed_by: tuple[int, ...] = ()) -> dict[tuple[int, int], int]:
    """A transducer that remembers for ``REACH`` words that it read the class ``opened_by``."""
    moves = {}
    for left, read in product(range(REACH + 1), CLASSES):
        moves[left, read] = REACH if read == opened_by else 0 if read in closed_by else max(left - 1, 0)
    return moves


def compose_grammar() -> tuple[dict[tuple[int, int], tuple[int, float, float]], dict[int, float]]:
    """Compose the five transducers: (state, word class) -> (state, now, again).

    ``now`` scales the weight of the word itself. ``again`` is the further share of the last
    hostile word's weight that an address behind it adds. State 0 begins a clause. The second
    result says by state how far negation and report leave a hostile word's weight standing.
    """
    insult = countdown(INSULT, closed_by=(THREAT, TARGET))
    threat = countdown(THREAT, closed_by=(INSULT, TARGET))
    target, negation = countdown(TARGET), countdown(NEGATION)
    report = {(seen, read): int(seen or read == REPORT) for seen in (0, 1) for read in CLASSES}
    parts = (insult, threat, target, negation, report)
    number = {(0,) * len(parts): 0}
    moves, meant_in, queue = {}, {}, [(0,) * len(parts)]
    for state in queue:
        open_insult, open_threat, addressed, negated, reported = state
        meant = meant_in[number[state]] = (NEGATED if negated else 1.0) * (REPORTED if reported else 1.0)
        for read in CLASSES:
            reached = tuple(part[at, read] for part, at in zip(parts, state))
            # A hostile word that was already bound to the person before it is not bound again.
            if addressed and read in (INSULT, THREAT):
                reached = (0, 0, *reached[2:])
            if reached not in number:
                number[reached] = len(number)
                queue.append(reached)
            now = {INSULT: meant * (ADDRESSED if addressed else 1.0), THREAT: meant * ADDRESSED if addressed else 0.0}.get(read, 0.0)
            again = 0.0 if read != TARGET else ADDRESSED if open_threat else ADDRESSED - 1 if open_insult else 0.0
            moves[number[state], read] = number[reached], now, again
    return moves, meant_in


GRAMMAR, MEANT = compose_grammar()


@dataclass(frozen=True)
class ToxicityModel:
    """Insult weights by word and by word beginning, and the logistic curve over document measures."""

    words: dict[str, float]
    stems: dict[str, float]
    curve: tuple[float, ...] = (-3.0, 2.0, 0.0)

    def insult_weight(self, word: str) -> float:
        weight = self.words.get(word, 0.0)
        for length in STEM_LENGTHS:
            if len(word) > length:
                weight = max(weight, self.stems.get(word[:length], 0.0))
        return weight


def clause_weights(text: str, model: ToxicityModel) -> list[float]:
    """Weights of the clauses that the grammar matches, in order."""
    lowered = text.lower()
    hostile = {w: v for w in set(WORD.findall(lowered)) if (v := model.insult_weight(w)) or w in THREATS}
    if not hostile:
        return []
    matched = []
    for clause in CLAUSE_END.split(lowered):
        words = WORD.findall(clause)
        if hostile.keys().isdisjoint(words):
            continue
        state, mass, last = 0, 0.0, 0.0
        for word in words:
            weight = 0.0
            if word in hostile:
                weight = hostile[word]
                read = INSULT if weight else THREAT
                weight = weight or THREAT_WEIGHT
                last = weight * MEANT[state]
            else:
                read = CLASS_OF.get(word, OTHER)
            state, now, again = GRAMMAR[state, read]
            mass += weight * now + last * again
        if mass:
            matched.append(mass)
    return matched


def document_measures(text: str, model: ToxicityModel) -> tuple[float, float]:
    """Total weight of the matched clauses, damped, and their weight per hundred words, damped."""
    total = sum(clause_weights(text, model))
    return math.log1p(total), math.log1p(100 * total / (1 + text.count(" "))) if total else 0.0


def learn_lexicon(labelled: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Words and word beginnings that mark toxic texts, with their log-odds.

    ``labelled`` has ``text`` and ``toxic``. Counts are texts, not occurrences, and are summed
    inside each batch before the shuffle. The sample of labelled texts bounds the lexicon, as
    every term must occur in ``LEAST_TEXTS`` of its toxic ones.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch.text, batch.toxic):
                words = set(WORD.findall(text.lower()))
                terms = {"=" + w for w in words} | {w[:n] for w in words for n in STEM_LENGTHS if len(w) > n}
                seen[int(toxic)].update(terms)
            terms = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"term": terms, "clean": [seen[0][t] for t in terms], "toxic": [seen[1][t] for t in terms]})

    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    clean_texts, toxic_texts = sizes.get(0, 0), sizes.get(1, 0)
    log_odds = F.log((F.col("toxic") + 0.5) / (toxic_texts + 1)) - F.log((F.col("clean") + 0.5) / (clean_texts + 1))
    terms = (
        labelled.mapInPandas(count, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= LEAST_TEXTS)
        .withColumn("weight", log_odds)
        .where(F.col("weight") >= LEAST_LOG_ODDS)
        .collect()
    )
    words = {r.term[1:]: r.weight for r in terms if r.term.startswith("=")}
    stems = {r.term: r.weight for r in terms if not r.term.startswith("=")}
    return words, stems


def fit_curve(measures: np.ndarray, toxic: np.ndarray, weights: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> tuple[float, ...]:
    """Logistic regression by Newton steps on a few measures; the first coefficient is the intercept."""
    x = np.column_stack([np.ones(len(measures)), measures])
    beta = np.zeros(x.shape[1])
    penalty = ridge * weights.sum() / max(len(weights), 1) * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weights * (toxic - p)) - penalty @ beta
        hessian = (x * (weights * p * (1 - p))[:, None]).T @ x + penalty
        change = np.linalg.solve(hessian, gradient)
        beta += change
        if np.abs(change).max() < 1e-6:
            break
    return tuple(float(b) for b in beta)


def train_toxicity(documents: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> ToxicityModel:
    """Learn lexicon and curve from at most ``sample`` labelled texts of each class.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``; null
    labels are left out. The bound keeps the list of chosen ids small enough to broadcast, so
    the texts are never shuffled. The curve is fitted on texts that the lexicon was not learned
    from, weighted back to the classes' true shares. Without labels of both classes every text
    gets the share of toxic labels as its score.
    """
    usable = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, {}, (4.0 if 1 in sizes else -4.0, 0.0, 0.0))
    order = F.xxhash64(F.lit("toxicity"), "doc_id")
    chosen = None
    for label in (0, 1):
        part = usable.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = saved(texts.join(F.broadcast(chosen), "doc_id").withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(4))), "labelled-texts")
    words, stems = learn_lexicon(labelled.where("fold > 0").select("text", "toxic"))
    measured = add_measures(labelled.where("fold = 0"), ToxicityModel(words, stems)).select("toxic", "measures").toPandas()
    if measured.toxic.nunique() < 2:
        return ToxicityModel(words, stems)
    weights = measured.toxic.map({k: v / min(v, sample) for k, v in sizes.items()}).to_numpy(float)
    return ToxicityModel(words, stems, fit_curve(np.stack(measured.measures), measured.toxic.to_numpy(float), weights))


def add_measures(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    @pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([list(document_measures(t or "", model)) for t in texts])

    return documents.withColumn("measures", measure("text"))


def score_toxicity(documents: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic.

    Null and empty texts match no clause and get the lowest score. Whole texts are read, each
    row by itself; repeated rows get equal scores. Columns other than ``into``, which is
    replaced, pass through, and an empty table stays empty.
    """

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        intercept, total, density = model.curve
        for texts in batches:
            measures = (document_measures(t or "", model) for t in texts)
            yield pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, intercept + total * a + density * b)))) for a, b in measures], dtype="float64")

    return documents.withColumn(into, score("text"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic is each document? A fifth of the ids is kept out of training to check the scores."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_bucket("doc_id", 5) == 0
    model = train_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(documents, model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )
