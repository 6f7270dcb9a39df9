"""Toxicity of whole texts by a weighted finite-state grammar.

Each word gets a symbol: insult, threat, target, negation, report or other. Insults are known words, and word stems that
labelled texts show to be toxic. Five small transducers rewrite a clause's symbols one after the other: they join
insults in a row, aim insults and threats at targets, and weaken what is negated or reported. Their composition reads a
clause once. A text's score is a logistic function of what the grammar found in its clauses.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import LETTERS, Texts, Words, slices, with_text_columns

# Labelled texts of each label that the model is fitted to at most.
MAX_LABELLED = 15_000
# A stem is an insult if it is so many times as frequent in toxic texts, beyond chance by this likelihood ratio.
STEM_RATIO, STEM_EVIDENCE = 80.0, 24.0
STEM_LENGTHS = range(3, 9)
TASK_STEMS = 1_000_000
REMEMBERED = 500_000

# Common words in English, French, German and Spanish. Words that are ordinary in one of them are left out.
INSULTS = "idiot idiots idiota idioten stupid stupide estúpido moron loser scum trash pathetic worthless disgusting imbecile imbécile imbécil crétin connard trottel abschaum dummkopf basura escoria"
THREATS = "kill murder destroy strangle tuer étrangler töten umbringen matar asesinar"
TARGETS = "you your they them he she vous tu toi ils du dich ihr euch tú usted ellos"
NEGATIONS = "not never pas jamais nicht kein keine niemals nunca jamás"
REPORTS = "said says called claimed wrote dit écrit sagte schrieb dijo escribió"

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, REPEATED, AIMED, THREATENED, WEAKENED = range(10)
# What the grammar can find, with the weight that each has before labels are seen.
FOUND = {INSULT: 3.0, REPEATED: 3.0, AIMED: 4.0, THREATENED: 3.0, WEAKENED: 0.5}
BIAS = -3.0

SCORE_FIELDS = T.StructType([T.StructField("score", T.DoubleType())])
# A colon goes on with the clause, as reported speech may follow it.
_CLAUSE_END = np.isin(np.arange(256), list(b".!?;\n"))
# Words are read with their apostrophes; bytes above 127, and so the curly one, are letters already.
_JOINED = LETTERS | (np.arange(256) == ord("'"))

Transducer = dict[tuple[int, int], tuple[int, int]]


def _transducer(states: int, rules: dict[tuple[int, int], tuple[int, int]], fades: bool = False) -> Transducer:
    """Rules by state and symbol; any other symbol stays, and leads one state back if the state fades."""
    return {(s, x): rules.get((s, x), (max(0, s - 1) if fades else s, x)) for s in range(states) for x in range(10)}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that reads what ``first`` writes as ``second`` would. Both start in state 0."""
    names, out, todo = {(0, 0): 0}, {}, [(0, 0)]
    while todo:
        a, b = pair = todo.pop()
        for symbol in range(10):
            next_a, middle = first[a, symbol]
            next_b, written = second[b, middle]
            if (next_a, next_b) not in names:
                names[next_a, next_b] = len(names)
                todo.append((next_a, next_b))
            out[names[pair], symbol] = names[next_a, next_b], written
    return out


def grammar() -> Transducer:
    """Insults in a row, threats, targets, negation and reported speech, in this order."""
    insults = _transducer(2, {(0, INSULT): (1, INSULT), (1, INSULT): (1, REPEATED)})
    near = range(1, 5)
    threats = _transducer(5, {(0, THREAT): (4, OTHER), **{(s, THREAT): (4, OTHER) for s in near}, **{(s, TARGET): (0, THREATENED) for s in near}}, fades=True)
    targets = _transducer(5, {**{(s, TARGET): (4, TARGET) for s in range(5)}, **{(s, x): (s, AIMED) for s in near for x in (INSULT, REPEATED)}}, fades=True)
    harsh = (INSULT, REPEATED, AIMED, THREATENED)
    negation = _transducer(4, {**{(s, NEGATION): (3, OTHER) for s in range(4)}, **{(s, x): (0, WEAKENED) for s in range(1, 4) for x in harsh}}, fades=True)
    reports = _transducer(2, {(0, REPORT): (1, OTHER), **{(1, x): (1, WEAKENED) for x in harsh}})
    whole = insults
    for step in (threats, targets, negation, reports):
        whole = compose(whole, step)
    return whole


@dataclass
class ToxicityModel:
    """Symbols of known words, insult stems, and the logistic weights of what the grammar finds, the bias last."""

    words: dict[str, int]
    stems: frozenset[str]
    weights: np.ndarray

    def symbol(self, word: str) -> int:
        """What a word is to the grammar; of one with an apostrophe, what its first telling part is."""
        parts = word.replace("\u2019", "'").strip("'").split("'")
        if len(parts) > 1 and (parts[-1] == "t" and parts[-2].endswith("n")):
            return NEGATION
        return next((x for p in parts if (x := self._part(p)) != OTHER), OTHER)

    def _part(self, word: str) -> int:
        known = self.words.get(word)
        if known is None:
            known = INSULT if word + "$" in self.stems or any(word[:k] in self.stems for k in STEM_LENGTHS) else OTHER
        return known


class ClauseReader:
    """Reads the clauses of texts; remembers the symbols of words it has seen."""

    def __init__(self, model: ToxicityModel):
        self.model, self.grammar, self.known = model, grammar(), {}

    def found(self, texts: Texts) -> np.ndarray:
        """How often the grammar found each kind in each text, as log(1 + n), and a last column of ones."""
        w = Words(texts, _JOINED, lower=True)
        hashes, first, of = np.unique(w.hashes(), return_index=True, return_inverse=True)
        data, hashes = w.data.tobytes(), hashes.tolist()
        if len(self.known) > REMEMBERED:
            self.known = {}
        known = self.known
        for i, h in enumerate(hashes):
            if h not in known:
                known[h] = self.model.symbol(data[w.start[first[i]] : w.end[first[i]]].decode().lower())
        symbols = np.array([known[h] for h in hashes], np.int8)[of] if hashes else np.zeros(0, np.int8)
        ends = np.cumsum(_CLAUSE_END[texts.data], dtype=np.int64)
        text_of = w.text_of()
        clause = (ends[w.start] if len(w) else np.zeros(0, np.int64)) + text_of
        counts = np.zeros((len(texts), len(FOUND) + 1))
        kinds = {x: i for i, x in enumerate(FOUND)}
        harsh = np.unique(clause[(symbols == INSULT) | (symbols == THREAT)])
        for a, b in zip(np.searchsorted(clause, harsh).tolist(), np.searchsorted(clause, harsh, "right").tolist()):
            state, row = 0, counts[text_of[a]]
            for x in symbols[a:b].tolist():
                state, x = self.grammar[state, x]
                if x in kinds:
                    row[kinds[x]] += 1
        counts = np.log1p(counts)
        counts[:, -1] = 1
        return counts


def _known_words() -> dict[str, int]:
    groups = ((INSULTS, INSULT), (THREATS, THREAT), (TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT))
    return {w: symbol for words, symbol in groups for w in words.split()}


def _stem_counts(batches):
    """Numbers of clean and toxic texts with each stem; a whole word ends in $."""
    seen = (Counter(), Counter())

    def flush():
        stems = list(seen[0] | seen[1])
        if stems:
            yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in seen)], names=["stem", "clean", "toxic"])
        for c in seen:
            c.clear()

    for batch in batches:
        for rows, texts in slices(batch, "text"):
            w = Words(texts, LETTERS, lower=True)
            data, start, end, first = w.data.tobytes(), w.start.tolist(), w.end.tolist(), w.first.tolist()
            for i, toxic in enumerate(rows.column("toxic").to_pylist()):
                words = {data[start[k] : end[k]] for k in range(first[i], first[i + 1])}
                words = [x.decode().lower() for x in words]
                seen[toxic].update({x[:k] for x in words for k in STEM_LENGTHS if len(x) >= k} | {x + "$" for x in words})
            if len(seen[0]) + len(seen[1]) > TASK_STEMS:
                yield from flush()
    yield from flush()


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """A model fitted to texts with a label of 0 or 1, ``MAX_LABELLED`` of each at most, chosen by a hash of the id.

    Where a label has more texts than that, the chosen ones weigh as much as all of them, so scores keep to the share
    of toxic texts among all labelled ones. Without a labelled text the known words and first weights stay as they are.
    """
    labels = labels.where(F.col(id).isNotNull() & F.col(toxic).isin(0, 1)).select(id, F.col(toxic).cast("int").alias("toxic"))
    weight = {r.toxic: max(1.0, r["count"] / MAX_LABELLED) for r in labels.groupBy("toxic").count().collect()}
    ids = [labels.where(F.col("toxic") == value).orderBy(F.xxhash64(id), id).limit(MAX_LABELLED) for value in (0, 1)]
    some = docs.where(F.col(id).isNotNull() & F.col(text).isNotNull()).select(id, F.col(text).alias("text")).join(F.broadcast(ids[0].union(ids[1])), id).select("text", "toxic")
    texts = {r.toxic: r["count"] for r in some.groupBy("toxic").count().collect()}
    clean, bad = texts.get(0, 0), texts.get(1, 0)
    model = ToxicityModel(_known_words(), frozenset(), np.array([*FOUND.values(), BIAS]))
    if not clean or not bad:
        return model
    counted = some.mapInArrow(_stem_counts, "stem string, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = (F.col("clean") + F.col("toxic")) / float(clean + bad)
    evidence = 2 * (F.col("toxic") * F.ln(F.col("toxic") / (share * bad)) + F.when(F.col("clean") > 0, F.col("clean") * F.ln(F.col("clean") / (share * clean))).otherwise(0.0))
    stems = counted.where("toxic > 0").where((F.col("toxic") + 0.5) / bad >= STEM_RATIO * (F.col("clean") + 0.5) / clean).where(evidence >= STEM_EVIDENCE)
    # Every stem that passes; the fitted texts bound their number.
    model.stems = frozenset(r.stem for r in stems.select("stem").collect())

    def features(batches):
        reader = ClauseReader(model)
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                found = reader.found(texts)
                yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.float64())), rows.column("toxic").cast(pa.int32())], names=["found", "toxic"])

    # Alike texts are one row with a count.
    rows = some.mapInArrow(features, "found array<double>, toxic int").groupBy("found", "toxic").count().collect()
    model.weights = _fit(np.array([r.found for r in rows]), np.array([r.toxic for r in rows]), np.array([r["count"] * weight[r.toxic] for r in rows]), model.weights)
    return model


def _fit(x: np.ndarray, y: np.ndarray, n: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Logistic weights by Newton's method, held near the first ones where labels say little."""
    w = first.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (p - y)) + (w - first)
        w = w - np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.eye(len(w)), slope)
        w = np.clip(w, first - 20, first + 20)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``score``, from 0 to 1: higher if the label toxic is likelier, by the whole text alone.

    Null and empty texts have the score of a text without findings. An input column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        reader = ClauseReader(shared.value)
        return lambda texts: [1 / (1 + np.exp(-np.clip(reader.found(texts) @ reader.model.weights, -30, 30)))]

    return with_text_columns(docs, text, SCORE_FIELDS, setup)
