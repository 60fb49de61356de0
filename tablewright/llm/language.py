"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its letter n-grams; a linear softmax on that mean
gives the language.  Both layers are trained by stochastic gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.text import append_from_text, built_once, mix, slices, text_bytes

UNDETERMINED = "und"
GRAMS = (2, 3, 4)

# ASCII letters in lower case; other ASCII bytes end a word; bytes of other characters stay.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def gram_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of every subword n-gram, number of n-grams of each text).

    N-grams are taken over UTF-8 bytes inside a word and its two ends.
    """
    data, at = text_bytes(texts)
    data = _FOLD[data]
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    buckets, owners = [], []
    for n in GRAMS:
        if len(data) < n:
            continue
        size = len(data) - n + 1
        code = np.zeros(size, np.uint64)
        blank = np.zeros(size, bool)
        for k in range(n):
            code = (code << np.uint64(8)) | data[k : k + size]
            if 0 < k < n - 1:
                blank |= data[k : k + size] == 32
        if n == 2:
            blank = (data[:size] == 32) & (data[1 : 1 + size] == 32)
        keep = ~blank & (owner[:size] == owner[n - 1 :])
        keep &= (data[:size] != 32) | (data[n - 1 :] != 32)
        buckets.append(mix(code[keep] + np.uint64(n)) % np.uint64(n_buckets))
        owners.append(owner[:size][keep])
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    owners, buckets = np.concatenate(owners), np.concatenate(buckets).astype(np.int64)
    order = np.argsort(owners, kind="stable")
    return buckets[order], np.bincount(owners, minlength=len(texts))


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """``table``: for each n-gram bucket, its embedding times the output layer."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        buckets, counts = gram_buckets(texts, len(self.table))
        means = np.zeros((len(texts), len(self.languages)), np.float64)
        some = counts > 0
        if some.any():
            starts = np.concatenate([[0], np.cumsum(counts)[:-1]])[some]
            for k in range(means.shape[1]):
                means[some, k] = np.add.reduceat(self.table[buckets, k], starts) / counts[some]
        return softmax((means + self.bias) / self.temperature)


def fit_language(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    rows_per_language: int = 1_000, n_buckets: int = 1 << 15, dim: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 7,
) -> LanguageModel:
    """A model learned from rows with a text and a language.

    At most ``rows_per_language`` rows of each language are used, those with the smallest hash
    of their id, so that a rare language is learned too; one in five of them only sets the temperature, so that the probabilities are honest.  Without
    any such row the model knows the single value ``und``.
    """
    known = labelled.filter(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    place = F.row_number().over(Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col))
    chosen = known.select(id_col, lang_col).withColumn("_place", place).filter(F.col("_place") <= rows_per_language).select(id_col)

    def shares(batches):
        for part in slices(batches, "text"):
            buckets, counts = gram_buckets(part["text"], n_buckets)
            found = [np.unique(x, return_counts=True) for x in np.split(buckets, np.cumsum(counts)[:-1])]
            yield pa.record_batch(
                [part["key"], part["lang"], pa.array([x for x, _ in found], pa.list_(pa.int32())),
                 pa.array([n / max(n.sum(), 1) for _, n in found], pa.list_(pa.float64()))],
                names=["key", "lang", "ids", "shares"],
            )

    # a row is as large as n_buckets at most, however long its text is
    rows = known.join(chosen, id_col, "left_semi").select(
        F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).mapInArrow(shares, "key long, lang string, ids array<int>, shares array<double>").toArrow()
    order = np.argsort(rows["key"].to_numpy(), kind="stable")
    langs = rows["lang"].take(order).to_pylist()
    languages = sorted(set(langs)) or [UNDETERMINED]
    label = np.array([languages.index(x) for x in langs], np.int64)
    # views of the Arrow columns: as Python numbers they would take many times the memory
    ids, shares_of = ([x.values.to_numpy() for x in rows[name]] for name in ("ids", "shares"))
    docs = [(ids[i], shares_of[i]) for i in order]
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 1 / dim, (n_buckets, dim))
    out, bias = np.zeros((dim, len(languages))), np.zeros(len(languages))
    train = [i for i in range(len(docs)) if i % 5 and len(docs[i][0])]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(train):
            ids, share = docs[i]
            hidden = share @ embed[ids]
            error = softmax((hidden @ out + bias)[None])[0]
            error[label[i]] -= 1
            back = out @ error
            out -= step * np.outer(hidden, error)
            bias -= 0.01 * step * error
            # rare n-grams would hardly move with steps in proportion to their share
            embed[ids] -= step * np.minimum(share * len(ids), 10)[:, None] * back
    model = LanguageModel(languages, (embed @ out).astype(np.float32), bias)
    held = [i for i in range(len(docs)) if i % 5 == 0]
    if held and len(languages) > 1:
        logits = np.array([share @ model.table[ids] + bias for ids, share in (docs[i] for i in held)])
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(held)), label[held]].clip(1e-12)).mean()
        model.temperature = float(min((0.1, 0.2, 0.3, 0.5, 0.7, 1.0, 1.5, 2.0, 3.0), key=loss))
    return model


def identify_language(df: DataFrame, model: LanguageModel, text_col: str = "text", reject_below: float = 0.0) -> DataFrame:
    """``df`` with ``language`` and ``language_score``, the calibrated probability of it.

    The language is ``und`` with score 0 for null texts and texts without a letter, and
    ``und`` where the probability is under ``reject_below``.
    """
    shared = df.sparkSession.sparkContext.broadcast([vars(model)])  # n_buckets rows

    def prepare():
        model = built_once(shared, lambda fields: LanguageModel(**fields))

        def compute(texts):
            p = model.probabilities(texts)
            best = p.argmax(axis=1)
            score = p[np.arange(len(p)), best]
            letters = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
            names = [model.languages[k] if ok and s >= reject_below else UNDETERMINED for k, ok, s in zip(best, letters, score)]
            return [pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0), pa.float64())]

        return compute

    return append_from_text(df, text_col, "language string, language_score double", prepare)
