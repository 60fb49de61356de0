"""Remove passages that occur more than once in a corpus.

Rounds of recompression name pairs of neighbouring symbols, starting from the words: each
symbol falls into one of two classes by its name, and a pair merges where a symbol of the
first class meets one of the second.  A name depends on the content alone, so equal
passages get equal symbols wherever they stand, but for a few words at their ends.  A
symbol that occurs once rules out every window around it; the windows left are compared
as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.text import mix, slices, window_hashes, word_hashes

ROUNDS = 3
LONGEST = 2**ROUNDS  # words in a symbol at most
MARGIN = LONGEST - 1  # words at each end of a passage where its symbols depend on what stands outside
SHORTEST = 4  # words of a symbol worth counting


def symbols(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, first word, words) of the symbols with at least SHORTEST words after all rounds.

    ``at`` has the offsets of the texts in ``hashes``; no symbol spans two texts.  Runs of
    one word keep their symbols, as equal neighbours are in the same class.
    """
    name, start = hashes, np.arange(len(hashes))
    opens = np.zeros(len(hashes) + 1, bool)
    opens[at] = True
    for level in range(ROUNDS):
        second = (mix(name + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
        pair = ~second[:-1] & second[1:] & ~opens[start[1:]]
        merged = mix(name[:-1] * np.uint64(0x9E3779B97F4A7C15) + mix(name[1:] + np.uint64(77)))
        name = np.concatenate([np.where(pair, merged, name[:-1]), name[-1:]])
        keep = np.ones(len(name), bool)
        keep[1:] = ~pair
        name, start = name[keep], start[keep]
    size = np.diff(np.append(start, len(hashes)))
    long = size >= SHORTEST
    return name[long], start[long], size[long]


def possible_windows(hashes: np.ndarray, at: np.ndarray, repeated: np.ndarray, width: int) -> np.ndarray:
    """First words of the windows without a symbol that occurs only once.

    ``repeated`` has the first words of the symbols that occur again.
    """
    _, start, size = symbols(hashes, at)
    single = ~np.isin(start, repeated)
    start, end = start[single], start[single] + size[single]
    # a window from first to last holds the symbol well inside
    first, last = np.maximum(end + MARGIN - width, 0), start - MARGIN
    some = last >= first
    change = np.zeros(len(hashes) + 2, np.int64)
    np.add.at(change, first[some], 1)
    np.add.at(change, last[some] + 1, -1)
    ends = np.repeat(at[1:], np.diff(at))
    place = np.arange(len(hashes))
    return place[(np.cumsum(change)[: len(hashes)] == 0) & (place + width <= ends)]


def _spread(names: np.ndarray, owner: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys to group by, whether a name occurs again in this slice).

    Only one row of a slice keeps a name that is already known to repeat; the others get
    keys of their own, so that a name of many documents isn't left to one task.
    """
    _, at, inverse, counts = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    again = counts[inverse] > 1
    own = again & (at[inverse] != np.arange(len(names)))
    salt = mix(mix(owner.astype(np.uint64)) + first.astype(np.uint64) + names)
    return np.where(own, salt, names), again


def _occurrences(hashes: np.ndarray, first: np.ndarray, at: np.ndarray, docs: pa.Array) -> pa.RecordBatch:
    """A row for each hash that starts at word ``first`` of the slice."""
    owner = np.searchsorted(at, first, side="right") - 1
    docs = docs.take(pa.array(owner))
    keys, again = _spread(hashes, docs.fill_null(0).to_numpy(), first)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), docs, pa.array((first - at[owner]).astype(np.int32)), pa.array(again)], names=["key", "doc", "first", "again"]
    )


def _repeated(occurrences: DataFrame, out: str) -> DataFrame:
    """Per document the first words, as array ``out``, of what occurs more than once."""
    several = F.count("*").over(Window.partitionBy("key")) > 1
    return occurrences.withColumn("several", several).filter("several OR again").groupBy("doc").agg(F.collect_list("first").alias(out))


def _local(lists: pa.Array, at: np.ndarray) -> np.ndarray:
    """Positions in a slice from one list of positions in each text; null has none."""
    counts = pa.compute.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(at[:-1], counts)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """Per document: its id, n_words, n_removed and ``text``, the words kept, joined by spaces.

    A word goes if it lies in a window of ``width`` consecutive words that also starts
    anywhere else, in the same document or another; all copies go.  Words are separated by
    ASCII white space.  Null and empty texts have no words and become empty.  ``id_col``
    holds integers, each for one text; rows without an id keep all words and count for no
    other.  Other columns are left out.
    """
    if width < 2 * MARGIN + LONGEST:
        raise ValueError(f"a window needs at least {2 * MARGIN + LONGEST} words")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))

    def name(batches):
        for part in slices(batches, "text"):
            hashes, at = word_hashes(part["text"])
            if len(hashes):
                names, start, _ = symbols(hashes, at)
                yield _occurrences(names, start, at, part["doc"])

    rows = "key long, doc long, first int, again boolean"
    repeated = _repeated(texts.mapInArrow(name, rows), "symbols")

    def compare(batches):
        for part in slices(batches, "text"):
            hashes, at = word_hashes(part["text"])
            if len(hashes) >= width:
                first = possible_windows(hashes, at, _local(part["symbols"], at), width)
                yield _occurrences(window_hashes(hashes, width)[first], first, at, part["doc"])

    found = _repeated(texts.join(repeated, "doc", "left").mapInArrow(compare, rows), "windows")

    def remove(batches):
        for part in slices(batches, "text"):
            words = [(t or "").encode().split() for t in part["text"].to_pylist()]
            at = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
            first = _local(part["windows"], at)
            first = first[first + width <= at[-1]]  # rows that share an id may differ in length
            change = np.zeros(at[-1] + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + width, -1)
            gone = np.cumsum(change) > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[at])
            kept = [
                b" ".join(w if not n else [x for x, g in zip(w, gone[a:b].tolist()) if not g]).decode()
                for w, n, a, b in zip(words, removed, at, at[1:])
            ]
            yield pa.RecordBatch.from_arrays(
                [part["doc"], pa.array(np.diff(at)), pa.array(removed), pa.array(kept, pa.string())], names=[id_col, "n_words", "n_removed", "text"]
            )

    return texts.join(found, "doc", "left").mapInArrow(remove, f"`{id_col}` long, n_words long, n_removed long, text string")
