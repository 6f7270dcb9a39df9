"""Language identification with a character language model for each language.

The models are interpolated Kneser-Ney models of all character runs inside words, worked out in Spark. A character's
log-probability is a sum of what each shorter run and context before it adds. These terms stand in sorted hash arrays,
one column a language, so one search answers for all languages; a large model is split by hash into parts, and each part
adds its own terms. A text gets the language of the lowest cross-entropy per character. It is rejected if even that is
far above what the language's own text has.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .text import LETTERS, Texts, Words, mix, slices, with_text_columns

ORDER = 4
# Terms of a part of the model: what the driver and a task hold at a time.
PART_TERMS = 8_000_000
# Different words a task counts or remembers before it starts anew.
TASK_WORDS = 400_000
# Bits a character above the language's own text, and standard errors, at which a text is rejected.
TOLERANCE_BITS = 2.0
TOLERANCE_ERRORS = 5.0
UNKNOWN = "und"
# Stands before a context where a run would begin; no run holds it.
CONTEXT = "\x00"
# Characters that count as evidence for the score; more don't make it surer.
EVIDENCE = 100

_LETTERS = regex.compile(r"\p{L}+")

LANGUAGE_FIELDS = T.StructType(
    [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("cross_entropy", T.DoubleType()), T.StructField("rejected", T.BooleanType())]
)


@dataclass
class LanguageModel:
    """Languages by name, and the terms of their log2 probabilities: ``hash, lang, value`` and the ``part`` that each is in."""

    languages: list[str]
    terms: DataFrame
    parts: int
    floor: float  # log2 probability of a character never seen
    mean: list[float]  # cross-entropy of the training text
    spread: list[float]  # standard deviation of a character's


@dataclass
class ModelPart:
    """Terms of some runs and contexts by sorted hash, a column for each language."""

    keys: np.ndarray
    values: np.ndarray


def _padded(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words' letters between spaces, and the word that each is from."""
    parts = ["".join(f"{' ' * (ORDER - 1)}{p} " for p in _LETTERS.findall(w.lower())) for w in words]
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.repeat(np.arange(len(words)), [len(p) for p in parts])


def _predicted(codes: np.ndarray) -> np.ndarray:
    """Places of letters and of the space that ends a word."""
    return np.flatnonzero((codes != 32) | np.concatenate([[False], codes[:-1] != 32])) if len(codes) else np.zeros(0, int)


def _run_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Hash of the characters in ``columns``, first to last."""
    h = np.zeros(len(columns[0]) if columns else 1, np.uint64)
    for c in columns:
        h = mix(h * np.uint64(31) + c.astype(np.uint64) + np.uint64(1))
    return h


def count_runs(docs: DataFrame, label: str, text: str) -> DataFrame:
    """``lang``, ``run`` and ``count`` of each run of ``ORDER`` characters in all labelled texts."""

    def counted(words: dict[str, Counter]):
        for lang, own in words.items():
            codes, word = _padded([w.decode() for w in own])
            at = _predicted(codes)
            weights = np.fromiter(own.values(), np.int64, len(own))[word[at]]
            hashes = _run_hashes([codes[at - k] for k in range(ORDER - 1, -1, -1)])
            _, first, run = np.unique(hashes, return_index=True, return_inverse=True)
            runs = np.stack([codes[at[first] - k] for k in range(ORDER - 1, -1, -1)], 1).astype(np.uint32)
            raw = runs.tobytes().decode("utf-32-le", "surrogatepass")
            strings = [raw[i : i + ORDER] for i in range(0, len(raw), ORDER)]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), pa.array(strings, pa.string()), pa.array(np.bincount(run, weights, len(first)).astype(np.int64))], names=["lang", "run", "count"])

    def task(batches):
        words: dict[str, Counter] = {}
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                langs, code = np.unique(np.array(rows.column("lang").to_pylist(), object).astype(str), return_inverse=True)
                w = Words(texts, LETTERS, lower=True)
                code, data = code[w.text_of()].astype(np.uint64), w.data.tobytes()
                _, first, n = np.unique(mix(w.hashes() + code), return_index=True, return_counts=True)
                for lang in range(len(langs)):
                    own = code[first] == lang
                    new = {data[a:b]: c for a, b, c in zip(w.start[first[own]].tolist(), w.end[first[own]].tolist(), n[own].tolist())}
                    words.setdefault(str(langs[lang]), Counter()).update(new)
                if sum(map(len, words.values())) > TASK_WORDS:
                    yield from counted(words)
                    words = {}
        yield from counted(words)

    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(F.col(label).cast("string").alias("lang"), F.col(text).alias("text"))
    return labelled.mapInArrow(task, "lang string, run string, count long").groupBy("lang", "run").agg(F.sum("count").alias("count"))


def train_language_model(docs: DataFrame, label: str = "lang", text: str = "text") -> LanguageModel | None:
    """A model of every labelled language in ``docs``, or None if no text has a label and a letter.

    All runs count, however many there are. The driver sees a few numbers for each language.
    """
    level = materialize(count_runs(docs, label, text).withColumnRenamed("count", "c"))
    levels = [level]  # by order: runs with their counts; below the top, the number of characters seen before them
    for _ in range(ORDER - 1):
        level = materialize(level.groupBy("lang", F.expr("substring(run, 2)").alias("run")).agg(F.count("*").alias("c")))
        levels.insert(0, level)
    floor = 1 / (levels[0].select("run").distinct().count() + 1)
    lower, terms = None, []
    for k, level in enumerate(levels, 1):
        seen = level.groupBy("lang").agg(F.count_if(F.col("c") == 1).alias("once"), F.count_if(F.col("c") == 2).alias("twice"))
        discount = F.greatest(F.lit(0.1), F.least(F.lit(0.9), F.col("once") / F.greatest(F.col("once") + 2 * F.col("twice"), F.lit(1))))
        runs = level.join(F.broadcast(seen.select("lang", discount.alias("discount"))), "lang").withColumn("context", F.substring("run", 1, k - 1))
        contexts = runs.groupBy("lang", "context").agg(F.sum("c").alias("total"), (F.first("discount") * F.count("*") / F.sum("c")).alias("weight"))
        runs = runs.join(contexts, ["lang", "context"]).withColumn("suffix", F.expr("substring(run, 2)"))
        runs = runs.withColumn("below", F.lit(floor)) if lower is None else runs.join(lower, ["lang", "suffix"])
        p = (F.col("c") - F.col("discount")) / F.col("total") + F.col("weight") * F.col("below")
        runs = materialize(runs.select("lang", "run", "c", p.alias("p"), F.log2(p / F.col("weight") / F.col("below")).alias("value")))
        lower = runs.select("lang", F.col("run").alias("suffix"), F.col("p").alias("below"))
        terms += [runs.select("lang", "run", "value"), contexts.select("lang", F.concat(F.lit(CONTEXT), "context").alias("run"), F.log2("weight").alias("value"))]
    bits = -F.log2("p")
    each = runs.groupBy("lang").agg((F.sum(F.col("c") * bits) / F.sum("c")).alias("mean"), (F.sum(F.col("c") * bits * bits) / F.sum("c")).alias("square")).orderBy("lang").collect()
    if not each:
        return None
    languages = [r.lang for r in each]
    together = terms[0]
    for more in terms[1:]:
        together = together.union(more)
    found = materialize(together.mapInArrow(lambda batches: _hashed(batches, languages), "hash long, lang int, value float"))
    parts = found.count() // PART_TERMS + 1
    spread = [max(r.square - r["mean"] ** 2, 0.0) ** 0.5 for r in each]
    return LanguageModel(languages, found.withColumn("part", F.pmod("hash", F.lit(parts))), parts, float(np.log2(floor)), [r["mean"] for r in each], spread)


def _hashed(batches, languages: list[str]):
    for batch in batches:
        runs = batch.column("run").to_pylist()
        hashes = np.zeros(len(runs), np.uint64)
        for size in set(map(len, runs)):
            own = np.flatnonzero([len(r) == size for r in runs])
            codes = np.frombuffer("".join(runs[i] for i in own).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, size)
            hashes[own] = _run_hashes([*codes.T])
        lang = np.searchsorted(languages, batch.column("lang").to_pylist()).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(lang), batch.column("value").cast(pa.float32())], names=["hash", "lang", "value"])


def model_part(model: LanguageModel, part: int) -> ModelPart:
    """One part of the model, of about ``PART_TERMS`` terms."""
    table = model.terms.where(F.col("part") == part).select("hash", "lang", "value").toArrow()
    hashes, lang, value = (table.column(c).to_numpy() for c in ("hash", "lang", "value"))
    keys, at = np.unique(hashes.view(np.uint64), return_inverse=True)
    values = np.zeros((len(keys), len(model.languages)), np.float32)
    values[at, lang] = value
    return ModelPart(keys, values)


def word_scores(part: ModelPart, words: list[str]) -> np.ndarray:
    """For each word what the part adds to its log2 probability by language, and last the number of characters predicted."""
    codes, word = _padded(words)
    at = _predicted(codes)
    bits = np.zeros((len(at), part.values.shape[1]), np.float32)
    mark = np.full(len(at), ord(CONTEXT), np.uint32)
    for k in range(1, ORDER + 1):
        run = [codes[at - i] for i in range(k - 1, -1, -1)]
        for columns in (run, [mark, *run[:-1]]):
            hashes = _run_hashes(columns)
            i = np.minimum(np.searchsorted(part.keys, hashes), len(part.keys) - 1)
            bits += np.where((part.keys[i] == hashes)[:, None], part.values[i], 0)
    return np.stack([np.bincount(word[at], b, len(words)) for b in [*bits.T, np.ones(len(at))]], 1)


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, by the whole text alone.

    ``lang_pred`` is the model's language of the lowest cross-entropy per character, the first by name if several
    tie; ``score`` is its share against the others, from 0 to 1. Null texts and texts without a letter get ``und``,
    score 0, no cross-entropy, and are rejected; so are all texts if there is no model. Columns of ``docs`` that have
    the names of new ones are replaced.
    """
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c not in LANGUAGE_FIELDS.names])
    if model is None:
        return kept.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("cross_entropy"), F.lit(True).alias("rejected"))
    scored, sums = kept, []
    for part in range(model.parts):
        scored = _with_part_scores(materialize(scored) if part else scored, model_part(model, part), text, f"_bits{part}")
        sums.append(F.col(f"_bits{part}"))
    bits = sums[0]
    for more in sums[1:]:
        bits = F.zip_with(bits, more, lambda a, b: a + b)
    # Every part counts the characters.
    scored = scored.withColumn("_bits", bits).withColumn("_chars", F.element_at("_bits", -1) / model.parts)
    some, size = F.greatest(F.col("_chars"), F.lit(1.0)), len(model.languages)
    scored = scored.withColumn("_entropy", F.transform(F.slice("_bits", 1, size), lambda b: -b / some - model.floor)).withColumn("_low", F.array_min("_entropy"))
    best, none = F.array_position("_entropy", F.col("_low")).cast("int"), F.col("_chars") == 0
    at_best = lambda values: F.element_at(F.array(*map(F.lit, values)), best)
    others = F.aggregate("_entropy", F.lit(0.0), lambda total, e: total + F.pow(F.lit(2.0), (F.col("_low") - e) * F.least(some, F.lit(float(EVIDENCE)))))
    return scored.select(
        *[f"`{c}`" for c in kept.columns],
        F.when(none, F.lit(UNKNOWN)).otherwise(at_best(model.languages)).alias("lang_pred"),
        F.when(none, F.lit(0.0)).otherwise(1 / others).alias("score"),
        F.when(~none, F.col("_low")).alias("cross_entropy"),
        (none | (F.col("_low") > at_best(model.mean) + TOLERANCE_BITS + TOLERANCE_ERRORS * at_best(model.spread) / F.sqrt(some))).alias("rejected"),
    )


def _with_part_scores(docs: DataFrame, part: ModelPart, text: str, name: str) -> DataFrame:
    """``docs`` plus the column ``name``: what the part adds to each text by language, and its number of characters."""
    shared = docs.sparkSession.sparkContext.broadcast(part)

    def setup():
        own, known = shared.value, {}
        scores = np.zeros((0, own.values.shape[1] + 1))

        def work(texts: Texts) -> list:
            nonlocal scores
            w = Words(texts, LETTERS, lower=True)
            hashes, first, of = np.unique(w.hashes(), return_index=True, return_inverse=True)
            if len(known) > TASK_WORDS:
                known.clear()
                scores = scores[:0]
            hashes = hashes.tolist()
            new = [i for i, h in enumerate(hashes) if h not in known]
            data, start, end = w.data.tobytes(), w.start[first], w.end[first]
            fresh = word_scores(own, [data[start[i] : end[i]].decode() for i in new])
            known.update(zip((hashes[i] for i in new), range(len(scores), len(scores) + len(new))))
            scores = np.concatenate([scores, fresh])
            each = scores[[known[h] for h in hashes]][of] if hashes else scores[:0]
            return [np.stack([np.bincount(w.text_of(), x, len(texts)) for x in each.T], 1).tolist()]

        return work

    return with_text_columns(docs, text, T.StructType([T.StructField(name, T.ArrayType(T.DoubleType()))]), setup)


def held_out(id: str | Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text falls into the given one of ``folds`` parts. A null id doesn't."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % folds == fold, F.lit(False))
