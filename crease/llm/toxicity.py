"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon transducer turns the words of a clause into classes: insults
(learned from labelled documents, with weights), threats, speakers, targets,
negations and words of reported speech.  Scope transducers mark what reaches
each insult or threat: some read the clause forwards, others backwards, since
"you" may come before or after.  Composed, they name the pattern that a match
is part of: "I will kill you" is a threat by the speaker against someone, and
is no longer one behind "not" or "she said".

A match weighs as much as its word, times the share of documents with that
pattern that are toxic.  The labels teach these shares, from defaults that
hold where they show nothing.  A logistic model turns a document's sum into
its score.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import labelled_sample
from crease.session import ship_package

WORD, INSULT, THREAT, SPEAKER, TARGET, NEGATION, LATE_NEGATION, REPORT = range(8)

# Words of English, German, French and Spanish that make threats and set the scope of a clause.
CLASSES = {
    THREAT: "kill hurt stab strangle töten töte umbringen erwürgen tuer tue frapper étrangler matar mato golpear estrangular",
    SPEAKER: "i i'll i'm we we'll we're ich wir je j'vais nous yo voy vamos nosotros",
    TARGET: "you your yourself he she they them him du dich dir ihr euch tu te toi vous ils elles tú usted ustedes ellos",
    NEGATION: "not never no isn't aren't don't won't can't cannot wouldn't didn't doesn't kein keine ne aucun nunca jamás ningún",
    LATE_NEGATION: "nicht nie niemals pas jamais",  # these may also follow their verb
    REPORT: "said says told tells called calls wrote quoted sagte sagt nannte schrieb dit disait appelle écrit dijo dice llamó escribió",
}

CLAUSE_END = re.compile(r"[.!?;\n]+")
TOKEN = re.compile(r"[\w']+")
STEMS = (4, 5, 6)
SCOPE = 3  # words that a speaker, a target or a negation reaches
THREAT_WEIGHT = 15.0  # as two insults, each some 2,000 times as frequent in toxic documents
TRUST = 20  # documents that a pattern's default share counts for


def _counter(*on: int) -> dict:
    """A transducer that is active for SCOPE words after one of the classes ``on``: state, class -> state, active."""
    return {(s, c): (SCOPE if c in on else max(0, s - 1), s > 0) for s in range(SCOPE + 1) for c in range(8)}


def _latch(on: int) -> dict:
    """A transducer that stays active until the clause ends once class ``on`` was read."""
    return {(s, c): (int(s or c == on), bool(s)) for s in range(2) for c in range(8)}


def compose(*machines: dict) -> dict:
    """One transducer that reads a class once for all machines and writes which of them are active."""
    states = [sorted({s for s, _ in m}) for m in machines]
    moves = {(s, c): [m[x, c] for m, x in zip(machines, s, strict=True)] for s in product(*states) for c in range(8)}
    return {at: (tuple(s for s, _ in to), tuple(active for _, active in to)) for at, to in moves.items()}


FORWARDS = compose(_counter(SPEAKER), _counter(TARGET), _counter(NEGATION, LATE_NEGATION), _latch(REPORT))
BACKWARDS = compose(_counter(TARGET), _counter(LATE_NEGATION))
FIXED = {w: c for c, words in CLASSES.items() for w in words.split()}

# Insult or threat; by the speaker; aimed at someone; negated; reported.
PATTERNS = [(match, *flags) for match in (INSULT, THREAT) for flags in product((False, True), repeat=4)]
PLACE = {p: i for i, p in enumerate(PATTERNS)}


def _default_share(match: int, spoken: bool, aimed: bool, negated: bool, reported: bool) -> float:
    if negated or reported:
        return 0.02
    if match == INSULT:
        return 0.9 if aimed else 0.5
    return 1.0 if spoken and aimed else 0.02


DEFAULTS = np.array([_default_share(*p) for p in PATTERNS])


def _run(machine: dict, classes: list[int]) -> list[tuple]:
    state, out = (0,) * len(next(iter(machine))[0]), []
    for c in classes:
        state, active = machine[state, c]
        out.append(active)
    return out


def clause_patterns(classes: list[int]) -> list[tuple[int, int]]:
    """The position and the pattern (its place in PATTERNS) of each insult and threat of a clause."""
    before, after = _run(FORWARDS, classes), _run(BACKWARDS, classes[::-1])[::-1]
    found = []
    for i, c in enumerate(classes):
        if c in (INSULT, THREAT):
            (spoken, aimed, negated, reported), (aimed_later, negated_later) = before[i], after[i]
            negated |= negated_later and c == THREAT
            found.append((i, PLACE[c, spoken, aimed or aimed_later, negated, reported]))
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """``lexicon``: weight of each insulting word or stem; ``shares``: of toxic documents by pattern; ``weights``: slope and intercept."""

    lexicon: dict[str, float]
    shares: np.ndarray
    weights: np.ndarray

    def word_weight(self, word: str) -> float:
        return max(self.lexicon.get(word, 0.0), *(self.lexicon.get(word[:n] + "*", 0.0) for n in STEMS))

    def matches(self, text: str, known: dict[str, float]) -> np.ndarray:
        """The summed word weights of each pattern; ``known`` caches word weights."""
        out = np.zeros(len(PATTERNS))
        text = text.lower().replace("\u2019", "'")
        words = set(TOKEN.findall(text))
        for w in words.difference(known):
            known[w] = THREAT_WEIGHT if FIXED.get(w) == THREAT else self.word_weight(w)
        telling = {w for w in words if known[w]}
        if telling:
            for clause in CLAUSE_END.split(text):
                words = TOKEN.findall(clause)
                if not telling.isdisjoint(words):
                    for i, pattern in clause_patterns([FIXED.get(w, INSULT if known[w] else WORD) for w in words]):
                        out[pattern] += known[words[i]]
        return out

    def score(self, matched: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.log1p(matched @ self.shares) * self.weights[0] + self.weights[1])))


def _count_units(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word and stem, the toxic and other documents of this partition that hold it."""
    seen = (Counter(), Counter())
    for part in texts:
        for text, label in zip(part["text"], part["label"], strict=True):
            words = {w for w in TOKEN.findall(text.lower()) if len(w) > 2}
            seen[label].update(words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n})
    units = list(seen[0].keys() | seen[1].keys())
    for at in range(0, len(units), 50_000):
        some = units[at : at + 50_000]
        yield pd.DataFrame({"unit": some, "toxic": [seen[1][u] for u in some], "other": [seen[0][u] for u in some]})


def _one_of_copies(sample: DataFrame) -> DataFrame:
    """One text of each label and smallest hash of three words; else copies of a long text would make insults of its rare words."""
    triples = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    whole = F.slice(triples, F.lit(1), F.greatest(F.lit(1), F.size("words") - 2))
    hashed = sample.withColumn("words", F.split(F.lower("text"), r"\s+")).withColumn("sketch", F.array_min(whole))
    return hashed.groupBy("label", "sketch").agg(F.min(F.struct("doc_id", "text")).alias("one")).select("one.text", "label")


def learn_toxicity(docs: DataFrame, labels: DataFrame, where: Column = None, max_labelled: int = 20_000) -> ToxicityModel:
    """Learn the insult lexicon and the weights of patterns from at most ``max_labelled`` labelled documents.

    ``where`` limits the labels that may be learned from (over ``doc_id``).
    A word or stem is an insult when it is at least 20 times as frequent
    among toxic documents and occurs in enough of them.  Near copies mostly
    count once.
    """
    ship_package(docs.sparkSession)
    sample = _one_of_copies(labelled_sample(docs, labels, "toxic", max_labelled, where)).persist()
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    units = (
        sample.mapInPandas(_count_units, "unit string, toxic long, other long")
        .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .filter(F.col("toxic") >= max(2, 0.01 * toxic))
        .withColumn("ratio", (F.col("toxic") / max(1, toxic)) / ((F.col("other") + 0.5) / (other + 1)))
        .filter("ratio >= 20").collect()
    )
    lexicon = {r["unit"]: float(np.log(r["ratio"])) for r in units if r["unit"] not in FIXED}
    draft = ToxicityModel(lexicon, DEFAULTS, START)
    rows = sample.mapInPandas(_matcher(draft), "label int, matched array<double>").toPandas()
    sample.unpersist()
    matched, label = np.array(rows["matched"].tolist()).reshape(-1, len(PATTERNS)), rows["label"].to_numpy(float)
    shares = pattern_shares(matched, label)
    return ToxicityModel(lexicon, shares, _logistic(np.log1p(matched @ shares), label))


def _matcher(model: ToxicityModel):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            known: dict[str, float] = {}
            yield pd.DataFrame({"label": part["label"], "matched": [model.matches(t, known) for t in part["text"]]})

    return run


def pattern_shares(matched: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The share of toxic documents by pattern.

    A document tells about its most telling pattern alone; otherwise a
    negated insult would take the blame for a plain one beside it.
    """
    some = matched.any(axis=1)
    top = np.where(matched[some] > 0, DEFAULTS, -1.0).argmax(axis=1)
    toxic, all_ = (np.bincount(top, w, len(PATTERNS)) for w in (label[some], None))
    return (toxic + TRUST * DEFAULTS) / (all_ + TRUST)


START = np.array([2.5, -3.0])  # slope and intercept without labels


def _logistic(x: np.ndarray, y: np.ndarray, l2: float = 0.05, steps: int = 30) -> np.ndarray:
    """Slope and intercept by Newton's method; the penalty draws them to START."""
    x, w = np.column_stack([x, np.ones(len(x))]), START
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - l2 * (w - START)
        w = w + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + l2 * np.eye(2), slope), -2, 2)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null and empty texts have no match."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            known: dict[str, float] = {}
            found = np.array([model.matches(t or "", known) for t in part]).reshape(-1, len(PATTERNS))
            yield pd.Series(model.score(found))

    return docs.select("doc_id", score(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("score"))
