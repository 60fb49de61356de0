"""Toxicity scores from the toxic passages of a text.

Every word has a score: the log-odds of meeting it in toxic rather than clean documents,
shrunk by a Dirichlet prior.  One linear scan finds all maximal-scoring segments of the
word sequence.  How often a segment that good turns up by chance in a clean text of that
length follows an extreme-value law; the fit of that law turns the segments of a document
into its score.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.text import append_from_text, built_once, slices

STEM_LENGTHS = (4, 5)
_WORD = re.compile(r"\w+")


def features(word: str) -> list[str]:
    """The word itself and its first letters, which catch inflected forms."""
    return [word, *(word[:n] + "*" for n in STEM_LENGTHS if len(word) > n)]


class _WordScores(dict):
    """Scores of the words met so far; forgets all of them when it grows too large."""

    LIMIT = 300_000

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        score = next((s for f in features(word) if (s := self.weights.get(f)) is not None), 0.0)
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = score
        return score


@dataclass
class ToxicityModel:
    """Word and stem log-odds, and the fitted law of chance segments."""

    weights: dict[str, float]
    drift: float = 0.1  # what each word without evidence takes from a segment
    decay: float = 1.0  # lambda of the extreme-value law
    chance: float = 1.0  # its K: chance segments for each word of clean text
    even: float = 1.0  # expected chance segments at which both labels are as likely
    _words: _WordScores | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_words": None}

    def segments(self, text: str | None) -> tuple[int, list[tuple[float, int, int]]]:
        """(number of words, maximal-scoring segments as (score, first word, last word))."""
        if not text:
            return 0, []
        if self._words is None:
            self._words = _WordScores(self.weights)
        words = _WORD.findall(text.lower())
        scores = list(map(self._words.__getitem__, words))
        hits = [(i, s) for i, s in enumerate(scores) if s] if any(scores) else []
        return len(words), maximal_segments(hits, self.drift)

    def score(self, n_words: int, best: Iterable[float]) -> float:
        """Probability-like score of a text of ``n_words`` whose segments score ``best``.

        What the segments exceed the chance level of a text of that length by adds up.
        """
        return self.score_of(self.excess(n_words, best))

    def excess(self, n_words: int, best: Iterable[float]) -> float:
        """What segments that score ``best`` exceed the chance level of ``n_words`` by."""
        level = math.log1p(self.chance * n_words) / self.decay
        best = list(best)
        return max(max(best, default=0.0) - level, sum(s - level for s in best if s > level))

    def score_of(self, excess: float) -> float:
        return 1 / (1 + math.exp(-min(50.0, max(-50.0, self.decay * excess + math.log(self.even)))))


def maximal_segments(hits: list[tuple[int, float]], drift: float) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments of a sequence where position i scores s for (i, s) in
    ``hits`` and every other position scores -``drift``: (score, first, last), in order.

    One pass: a candidate links to the nearest earlier one that starts from a lower sum,
    so that the search for a merge skips what it can't merge with.
    """
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, link
    total, position = 0.0, 0
    for i, s in hits:
        total -= drift * (i - position)
        position = i + 1
        if s <= 0:
            total += s
            continue
        left, right, first = total, total + s, i
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= left:
                k = found[k][4]
            if k < 0 or found[k][1] >= right:
                break
            left, first = found[k][0], found[k][2]
            del found[k:]
        found.append((left, right, first, i, k))
        total = right
    return [(right - left, first, last) for left, right, first, last, _ in found]


def fit_toxicity(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_rows: int = 20_000, min_rows: int = 3, prior: float = 20.0, min_z: float = 3.0, min_ratio: float = 4.0,
) -> ToxicityModel:
    """A model learned from the rows of ``labelled`` with label 0 or 1.

    At most ``max_rows`` rows are used, those with the smallest hash of their id.  Two
    thirds of them give the log-odds, the others fit the extreme-value law.  Without rows
    of both labels every text scores below one half.

    A word counts if it raises the odds of the toxic label ``min_ratio`` times or more, and does
    so beyond chance (``min_z``).  The more rows there are, the more common words pass the second
    test with odds near one; they would add up over any long text.
    """
    known = labelled.filter(F.col(label_col).isin(0, 1))
    chosen = F.broadcast(known.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    rows = known.join(chosen, id_col, "left_semi").select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"),
        (F.pmod(F.xxhash64(F.lit("fit"), id_col), F.lit(3)) > 0).alias("fit"),
    )

    def count(batches):
        counts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for part in slices(batches, "text"):
            for text, label in zip(part["text"].to_pylist(), part["label"].to_pylist()):
                counts[""][label] += 1
                for f in {f for w in set(_WORD.findall((text or "").lower())) for f in features(w)}:
                    counts[f][label] += 1
        names = list(counts)
        yield pa.record_batch(
            [pa.array(names, pa.string()), *(pa.array([counts[n][y] for n in names], pa.int64()) for y in (0, 1))],
            names=["feature", "clean", "toxic"],
        )

    counts = rows.filter("fit").mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    ).persist()
    n_clean, n_toxic = next(iter(counts.filter("feature = ''").select("clean", "toxic").collect()), (0, 0))
    if not n_clean or not n_toxic:
        counts.unpersist()
        return ToxicityModel({}, even=1e-6)
    rate = (F.col("clean") + F.col("toxic")) / (n_clean + n_toxic)
    toxic = F.col("toxic") + prior * rate
    clean = F.col("clean") + prior * rate
    odds = F.log(toxic / (n_toxic + prior - toxic)) - F.log(clean / (n_clean + prior - clean))
    z = odds / F.sqrt(1 / toxic + 1 / clean)
    found = (
        counts.filter((F.col("feature") != "") & (F.col("clean") + F.col("toxic") >= min_rows) & (rate < 0.5))
        .select("feature", odds.alias("odds"), z.alias("z")).filter((F.col("z") >= min_z) & (F.col("odds") >= math.log(min_ratio)))
        .orderBy(F.desc("z"), "feature").collect()
    )
    counts.unpersist()
    model = ToxicityModel({r["feature"]: r["odds"] for r in found})

    def seen(value: Callable[[int, list[float]], float]) -> list:
        """(number of words, ``value`` of the segments' scores, label) of each row left for the law."""
        def run(batches):
            for part in slices(batches, "text"):
                found = [(n, value(n, [s for s, _, _ in x])) for n, x in map(model.segments, part["text"].to_pylist())]
                yield pa.record_batch(
                    [pa.array([n for n, _ in found], pa.int64()), pa.array([v for _, v in found], pa.float64()), part["label"]],
                    names=["n", "value", "label"],
                )

        return rows.filter("NOT fit").mapInArrow(run, "n long, value double, label int").collect()

    # the tail of segment scores in clean text is exponential: its mean excess gives the decay
    clean = [(n, best) for n, best, y in seen(lambda n, scores: max(scores, default=0.0)) if y == 0]
    tail = [s for _, s in clean if s > 0]
    words = sum(n for n, _ in clean) or 1
    model.decay = min(1.0, max(0.2, len(tail) / sum(tail))) if tail else 1.0
    model.chance = (len(tail) + 0.5) / words
    return _set_level(model, [(model.score_of(excess), y) for _, excess, y in seen(model.excess)])


def _set_level(model: ToxicityModel, scored: list[tuple[float, int]]) -> ToxicityModel:
    """Set the level at which both labels are as likely to what separates them best."""
    ranked = sorted(scored, reverse=True)
    if not ranked or not any(y for _, y in ranked):
        return model
    # cut between two neighbouring scores so that the fewest rows lie on the wrong side
    wrong = sum(y for _, y in ranked)
    cuts = [(wrong, 1.0, ranked[0][0])]
    for k, (score, y) in enumerate(ranked):
        wrong += 1 - 2 * y
        after = ranked[k + 1][0] if k + 1 < len(ranked) else 0.0
        if after < score:
            cuts.append((wrong, score, after))
    fewest = min(c[0] for c in cuts)
    logit = lambda p: math.log(max(p, 1e-15) / max(1 - p, 1e-15))
    _, above, below = max((c for c in cuts if c[0] == fewest), key=lambda c: logit(c[1]) - logit(c[2]))
    model.even = math.exp(-(logit(above) + logit(below)) / 2)
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text", passages: bool = False) -> DataFrame:
    """``df`` with ``toxicity`` (0 to 1; 0.5 and more: toxic is likelier) and, if asked for,
    ``toxic_passages``: score, first and last word of every segment above chance.

    Null and empty texts score as texts without any toxic word.
    """
    # as many entries as max_rows texts can teach
    shared = df.sparkSession.sparkContext.broadcast([{f: v for f, v in vars(model).items() if f != "_words"}])
    kind = pa.list_(pa.struct([("score", pa.float64()), ("first", pa.int64()), ("last", pa.int64())]))

    def prepare():
        model = built_once(shared, lambda fields: ToxicityModel(**fields))

        def compute(texts):
            seen = [model.segments(t) for t in texts.to_pylist()]
            out = [pa.array([model.score(n, [s for s, _, _ in x]) for n, x in seen], pa.float64())]
            if passages:
                keep = [[{"score": s, "first": a, "last": b} for s, a, b in x if model.score(n, [s]) >= 0.5] for n, x in seen]
                out.append(pa.array(keep, kind))
            return out

        return compute

    more = ", toxic_passages array<struct<score:double,first:bigint,last:bigint>>" if passages else ""
    return append_from_text(df, text_col, "toxicity double" + more, prepare)
