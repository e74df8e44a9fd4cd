"""Token counts, chat formatting, quality rules and classifiers on small tables built here."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from workpulse.llm import chat_format, quality_classifier, quality_rules, token_counts, toxicity

DOCUMENTS = "doc_id long, text string, n_words string"


def odd_documents(spark):
    """Made-up texts: null, empty, wordless, repeated, very long, with a clashing extra column."""
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (4, "one two three", "x"), (5, "a b c d e f a b c d e g", None)]
    rows += [(6, "line\nline\n\nline end", "x"), (7, "word " * 30_000, "x"), (8, "tie tie", "x"), (8, "tie tie", "x")]
    return spark.createDataFrame(rows, DOCUMENTS)


def repeated_words(words):
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    return len({i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)})


def test_quality_measures_match_counting(spark):
    documents = odd_documents(spark)
    judged = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents).collect()}
    for row in documents.collect():
        words = (row.text or "").split()
        lines = [line for line in (row.text or "").split("\n") if line.strip()]
        found = judged[row.doc_id]
        assert (found.n_words, found.word_chars) == (len(words), sum(map(len, words)))
        assert found.n_dup_lines == len(lines) - len(set(lines))
        assert found.n_repeat_words == repeated_words(words)
        assert found.base_failed == (len(words) < 10 or 100 * found.n_repeat_words > 20 * len(words))
    assert quality_rules.apply_quality_rules(documents.where("false")).count() == 0


def test_symbol_soup_breaks_a_rule_and_prose_does_not(spark):
    prose = "The keeper of the light went down to the harbour and waited for the boat that was late."
    soup = " ".join(w + "###" for w in prose.split())
    judged = quality_rules.apply_quality_rules(spark.createDataFrame([(1, prose), (2, soup)], "doc_id long, text string"))
    assert {r.doc_id: r.broken_rules for r in judged.collect()} == {1: [], 2: ["symbols_per_word"]}


def test_chat_round_trip_with_control_strings(spark):
    # Made-up turns that consist of markers, escaped markers and halves of markers.
    texts = ["</s>[INST] ok [/INST]", "<\\/s><|text|>", "<", "/s>", "", None, "[\\\\INST]$1", "😀<|next|"]
    roles = ["user", "assistant", "assistant", None, "assistant", "system", "assistant", "assistant"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))] + [(2, None, "user", "a"), (2, 0, "user", "b"), (2, 0, "user", "b")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("formatted", F.lit(1))
    digests = {r.conv_id: r for r in chat_format.chat_digests(conversations).collect()}
    listing = "".join(f"{r or ''}\n{t or ''}\n" for r, t in zip(roles, texts))
    trained = "".join(t or "" for r, t in zip(roles, texts) if r == "assistant")
    assert digests[1].turns_sha256 == hashlib.sha256(listing.encode()).hexdigest()
    assert digests[1].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert (digests[1].n_turns, digests[1].loss_chars, digests[2].n_turns, digests[2].loss_chars) == (8, len(trained), 3, 0)
    formatted = chat_format.format_conversations(conversations).where("conv_id = 2").first().formatted
    assert formatted == "<|role|>user<|text|>a<|next|>b<|next|>b</s>"


def test_chunked_token_counts_equal_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoder = token_counts.PieceEncoder(file.read())
    draw = random.Random(7)
    parts = ["a", "b", " ", "  ", "\n", "é", "日", "😀", "the ", "aa", "▁", "<s>", "!!", "0"]
    texts = ["".join(draw.choice(parts[: draw.randint(2, 14)]) for _ in range(300)) for _ in range(300)]
    for text in [*texts, "a" * 3000, " " * 3000, "ab" * 1500, "日" * 900]:
        assert token_counts.count_tokens(encoder, text, chunk=40, overlap=6) == len(encoder.encode(text))


def test_token_counts_of_odd_rows(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        counted = token_counts.add_token_counts(odd_documents(spark), file.read())
    assert {r.doc_id: r.n_tokens for r in counted.where("doc_id < 3").collect()} == {1: 0, 2: 0}
    assert counted.count() == 9


def test_grammar_scales_clauses():
    model = toxicity.ToxicityModel(words={"idiot": 4.0}, stems={"trott": 3.0})
    assert toxicity.clause_weights("The sky is blue. Nothing here.", model) == []
    assert toxicity.clause_weights("An idiot! Two trottels.", model) == [4.0, 3.0]
    assert toxicity.clause_weights("you idiot", model) == [pytest.approx(6.0)]
    assert toxicity.clause_weights("they said he is not an idiot", model) == [pytest.approx(4 * 0.6 * 0.6)]


def test_word_order_decides_what_a_clause_means():
    weight = lambda clause: sum(toxicity.clause_weights(clause, toxicity.ToxicityModel(words={"idiot": 4.0}, stems={})))
    # Made-up clauses: negation and report act on what follows, an address on its neighbourhood.
    assert weight("he is not an idiot") < weight("an idiot he is not") == 4.0
    assert weight("she said what an idiot") < weight("what an idiot she said") == 4.0
    assert weight("you idiot") == weight("idiot you") == weight("you idiot you") == pytest.approx(6.0)
    assert weight("you came in and then saw an idiot") == 4.0
    assert weight("i kill the process") == 0
    assert weight("i do not kill you") < weight("i kill you") == pytest.approx(1.5)


def test_toxicity_learns_unknown_words_and_scores_odd_rows(spark):
    # Made-up insults that no list holds; every fourth text has some of them.
    draw = random.Random(3)
    words = [f"wort{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows = []
    for i in range(800):
        text = draw.choices(words, k=40)
        if i % 4 == 0:
            text[5] = text[20] = draw.choice(["grumblix", "snarfeling"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.where("doc_id < 600"), table.select("doc_id", "toxic").where("doc_id < 600"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.toxic == 1) for r in scored]) > 0.95
    odd = toxicity.score_toxicity(odd_documents(spark), model).collect()
    assert len(odd) == 9 and all(0 <= r.toxicity < 0.5 for r in odd)
    alone = toxicity.train_toxicity(table, table.select("doc_id", "toxic").where("toxic = 0"))
    assert toxicity.score_toxicity(odd_documents(spark), alone).where("toxicity >= 0.5").count() == 0


def test_quadratic_discriminant_matches_densities(spark):
    draw = np.random.default_rng(5)
    size = len(quality_classifier.STATISTICS)
    points = np.concatenate([draw.normal(0, 1, (400, size)), draw.normal(1, 2, (200, size))])
    labels = [0] * 400 + [1] * 200
    table = spark.createDataFrame([(l, [float(v) for v in p]) for l, p in zip(labels, points)], "label int, statistics array<double>")
    model = quality_classifier.fit_discriminant(table, shrinkage=0.0)
    densities = []
    for label in (0, 1):
        x = points[np.array(labels) == label]
        covariance = np.cov(x.T, bias=True) + 0.0
        centred = points - x.mean(0)
        distance = np.einsum("ij,jk,ik->i", centred, np.linalg.inv(covariance), centred)
        densities.append(np.log(len(x) / len(points)) - 0.5 * (distance + np.linalg.slogdet(covariance)[1]))
    expected = 1 / (1 + np.exp(densities[0] - densities[1]))
    assert np.allclose(model.probability(points), expected, atol=1e-6)


def test_quality_statistics_of_odd_rows(spark):
    measured = quality_classifier.add_statistics(odd_documents(spark)).collect()
    assert len(measured) == 9 and all(np.isfinite(r.statistics).all() for r in measured)
    assert quality_classifier.fit_discriminant(spark.createDataFrame([], "label int, statistics array<double>")) == 0.5
