"""Toxicity scores from a weighted finite-state grammar over clauses.

Five small transducers each follow one thing in a clause: insults, threats, the
person they aim at, negation, and reported speech.  Composed, they read the
clause once, and its score is settled where it ends: by then it is known
whether it aims at somebody, before or after the insult, and whether it is
somebody else's speech.  A threat at nobody scores nothing.  Which word stems
insult, and how strongly, is learned from labelled documents; so is the curve
that turns the summed scores of a text's clauses into one from 0 to 1.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genefold.llm.common import read_landed, stored

#: Words of each class in the languages of the corpus.
THREATS = "kill hurt destroy crush matar destruir tuer détruire töten vernichten".split()
TARGETS = "you your yours he him she her they them tú usted ustedes tu vous toi du ihr sie".split()
NEGATIONS = "not never nobody isn't aren't nunca tampoco jamais aucun nicht kein keine niemals".split()
REPORTS = "said says wrote called quoted dijo llamó disait écrit sagte schrieb nannte".split()
#: What ends a clause.
STOPS = ".!?;:\n"
WORD = regex.compile(r"\p{L}+")

#: Labelled documents that are read at most to learn the stems, for each label.
SAMPLE = 5000
STEM_LETTERS = range(3, 10)
#: Stems kept, and how much surer than chance (log-likelihood ratio) a stem must be.
MOST_STEMS, LEAST_EVIDENCE = 400, 12.0

#: Each transducer: (state, symbol) -> (next state, factor on an insult or threat). Other symbols leave the
#: state alone, with factor 1. The first arc starts in the first state.
INSULT = {("civil", "insult"): ("insulting", 1.0), ("insulting", "insult"): ("insulting", 1.25)}
THREAT = {("calm", "threat"): ("threatening", 1.0), ("threatening", "insult"): ("threatening", 1.5)}
TARGET = {("open", "target"): ("aimed", 1.0)}
NEGATION = {("plain", "negation"): ("denied", 1.0), ("denied", "insult"): ("plain", 0.4), ("denied", "threat"): ("plain", 0.2)}
REPORTED = {("own", "report"): ("quoted", 1.0)}
#: What a state means at the end of the clause: factors on its insults and on its threats.
ENDINGS = {"open": (1.0, 0.0), "aimed": (1.5, 3.0), "quoted": (0.5, 0.4)}
SYMBOLS = ("insult", "threat", "target", "negation", "report")


def compose(*machines: dict) -> tuple[tuple, dict, dict]:
    """One transducer that runs all ``machines`` side by side: its first state, arcs, and factors at the end; factors multiply."""
    start = tuple(next(iter(m))[0] for m in machines)
    arcs, endings, open_states = {}, {}, [start]
    while open_states:
        state = open_states.pop()
        if state in endings:
            continue
        insults, threats = zip(*(ENDINGS.get(s, (1.0, 1.0)) for s in state))
        endings[state] = math.prod(insults), math.prod(threats)
        for symbol in SYMBOLS:
            steps = [m.get((s, symbol), (s, 1.0)) for m, s in zip(machines, state)]
            arcs[state, symbol] = tuple(s for s, _ in steps), math.prod(f for _, f in steps)
            open_states.append(arcs[state, symbol][0])
    return start, arcs, endings


class ClauseGrammar:
    """Finds the words that matter in a text and scores its clauses.

    ``stems`` have weights up to 1, for the surest insults.
    """

    def __init__(self, stems: dict[str, float]):
        self.start, self.arcs, self.endings = compose(INSULT, THREAT, TARGET, NEGATION, REPORTED)
        self.automaton = ahocorasick.Automaton()
        for symbol, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("threat", THREATS)):
            for word in words:
                self.automaton.add_word(word, (len(word), symbol, 1.0, True))
        for stem, weight in stems.items():
            self.automaton.add_word(stem, (len(stem), "insult", weight, False))
        for stop in STOPS:
            self.automaton.add_word(stop, (0, "stop", 0.0, False))
        self.automaton.make_automaton()

    def clause_scores(self, text: str | None) -> Iterator[float]:
        """The score of every clause that holds an insult or a threat, in order."""
        low = (text or "").lower()
        state, held = self.start, {"insult": 0.0, "threat": 0.0}
        for end, (length, symbol, weight, whole) in chain(self.automaton.iter(low), [(0, (0, "stop", 0.0, False))]):
            if symbol == "stop":
                if held["insult"] or held["threat"]:
                    insults, threats = self.endings[state]
                    yield insults * held["insult"] + threats * held["threat"]
                    held = {"insult": 0.0, "threat": 0.0}
                state = self.start
                continue
            start = end + 1 - length
            if start and low[start - 1].isalpha() or whole and low[end + 1 : end + 2].isalpha():
                continue
            state, factor = self.arcs[state, symbol]
            if symbol in held:
                held[symbol] += weight * factor

    def weight(self, text: str | None) -> float:
        """The summed scores of all clauses; 0 for null or empty text."""
        return sum(self.clause_scores(text))


def _evidence(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """How much surer the stem's documents are toxic than documents at large."""
    share = n_toxic / (n_toxic + n_clean)
    rate = toxic / (toxic + clean)
    other = F.when(clean > 0, clean * F.log((1 - rate) / F.lit(1 - share))).otherwise(0.0)
    return F.when(rate > share, toxic * F.log(rate / F.lit(share)) + other).otherwise(0.0)


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Word stems with weights from ``text`` and ``label``; at most ``MOST_STEMS`` reach Spark's driver."""
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return {}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                words = set(WORD.findall((text or "").lower()))
                found[label].update({w[:n] for w in words for n in STEM_LETTERS if len(w) >= n})
            for label, stems in found.items():
                if stems:
                    yield pd.DataFrame({"stem": list(stems), "toxic": [n * label for n in stems.values()],
                                        "clean": [n * (1 - label) for n in stems.values()]})

    counted = sample.mapInPandas(count, "stem string, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter("toxic > 0")
    ranked = counted.withColumn("evidence", _evidence(F.col("toxic"), F.col("clean"), n_toxic, n_clean)).filter(
        F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem").limit(4 * MOST_STEMS)
    chosen: dict[str, float] = {}
    for row in ranked.collect():
        stem = row["stem"]
        # A stem that begins with a chosen one, or the other way round, would count a word twice.
        if len(chosen) < MOST_STEMS and not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            odds = (row["toxic"] + 0.5) / (n_toxic + 1) / ((row["clean"] + 0.5) / (n_clean + 1))
            chosen[stem] = max(0.0, math.log(odds))
    surest = max(chosen.values(), default=0.0)
    return {stem: weight / surest for stem, weight in chosen.items() if weight}


def fit_curve(weights: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve over ``log(1 + weight)``, with a little ridge."""
    x = np.column_stack([np.ones(len(weights)), np.log1p(weights)])
    at = np.array([-2.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ at))
        slope = x.T @ (labels - p) - 0.1 * at
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        at += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(max(at[1], 0.0))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fifth of all ids, by checksum; null ids are."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[dict[str, float], tuple[float, float]]:
    """Stems and curve from up to ``sample`` documents of each label that are not held out.

    ``labels`` holds ``doc_id`` and ``toxic``.  Of contradicting labels the
    toxic one counts.  Without documents of both labels nothing is learned, and
    only threats count.
    """
    usable = labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label"))
    chosen = None
    for label in (0, 1):
        part = usable.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.union(part)
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), "toxicity-sample")
    stems = learn_stems(rows)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar = ClauseGrammar(stems)
        for batch in batches:
            yield pd.DataFrame({"weight": [grammar.weight(t) for t in batch["text"]], "label": batch["label"]})

    found = rows.mapInPandas(weigh, "weight double, label int").toPandas()
    if found["label"].nunique() < 2:
        return stems, (-2.0, 1.0)
    return stems, fit_curve(found["weight"].to_numpy(), found["label"].to_numpy())


def score_texts(text: Column, stems: dict[str, float], curve: tuple[float, float]) -> Column:
    """The score of a text column, from 0 to 1; null and empty texts get the score of no match."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = ClauseGrammar(stems)
        for texts in batches:
            weights = np.array([grammar.weight(t) for t in texts], dtype=np.float64)
            yield pd.Series(1 / (1 + np.exp(-(curve[0] + curve[1] * np.log1p(weights)))))

    return F.pandas_udf(each, "double")(text)


def score_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    Repeated rows each get theirs.  Null and empty texts have the score of a
    text without a match; texts of any length are read whole.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    stems, curve = train(docs, labels, sample)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_texts(F.col("text"), stems, curve).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every landed document."""
    return score_documents(read_landed(spark, folder, "documents"), read_landed(spark, folder, "labels"))
