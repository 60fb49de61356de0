"""Near-duplicate documents: an exact join on the Jaccard similarity of their shingles.

The join is size-aware.  Small sets enumerate all subsets of the size that two similar
sets must share, so that equal subsets are links.  Large sets go into inverted lists: two
similar sets share one of their first shingles in an order that puts rare ones first.
The lists gather the sets that may be similar, and scans of the full inverted lists of
such a gathering give the exact overlaps.  The boundary between both ways is the size from
which enumerating costs more than scanning.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.stored import stored
from tablewright.llm.text import mix, slices, window_hashes, word_hashes

SCAN_COST = 8  # cost of an entry of an inverted list, in enumerated subsets
# Sets above this size are ordered by a quarter of all shingles, chosen by hash.  A set with more
# shingles in that quarter than a linked set can lack shares one of them with each linked set.
# The few sets with fewer are ordered by all shingles too, so that they meet each other.
SAMPLED_ABOVE = 60
BLOCK_SHINGLES = 2_000_000


@dataclass(frozen=True)
class Similarity:
    """Two sets link if 100 * |intersection| >= percent * |union|."""

    percent: int

    def overlap(self, a: int, b: int) -> int:
        """Least intersection of linked sets of sizes a and b."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def partners(self, n: int) -> range:
        """Sizes of sets that a set of size n can link with."""
        return range(-(-self.percent * n // 100), 100 * n // self.percent + 1)

    def first(self, n):
        """How many first shingles of a set of size n meet those of each linked set."""
        return n + (self.percent * n) // -100 + 1

    def boundary(self) -> int:
        """Largest size up to which enumerating subsets is the cheaper way."""
        n = 0
        while n < 64 and sum(comb(n + 1, self.overlap(n + 1, m)) for m in self.partners(n + 1)) <= SCAN_COST * self.first(n + 1):
            n += 1
        return n


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(owner text, hash) of the distinct shingles of each text, by owner, then hash.

    A text with fewer than ``width`` words has all of them as one shingle.
    """
    words, at = word_hashes(texts)
    counts = np.diff(at)
    full = window_hashes(words, width)
    starts = np.arange(len(full))
    owner = np.searchsorted(at, starts, side="right") - 1
    keep = starts + width <= at[owner + 1]
    owners, hashes = [owner[keep]], [full[keep]]
    short = np.flatnonzero((counts > 0) & (counts < width))
    for n in np.unique(counts[short]):
        some = short[counts[short] == n]
        owners.append(some)
        hashes.append(window_hashes(words, int(n), seed=100 + int(n))[at[some]])
    owner, hashes = np.concatenate(owners), np.concatenate(hashes)
    # by owner, then hash: a stable sort of few distinct owners is a fast radix sort
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(texts) <= 1 << 16 else np.int64), kind="stable")]
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def _lists(values: np.ndarray, owner: np.ndarray, rows: int) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def describe_sets(texts: DataFrame, width: int, rule: Similarity) -> DataFrame:
    """Per text: doc, its number of shingles n, a 128-bit fingerprint of the set, and what
    linked sets meet by: subsets of small sets, and shingles of larger ones, all of them, a
    quarter or both."""
    small = rule.boundary()

    def subsets(hashes: list[int]) -> list[tuple[int, int]]:
        n, out = len(hashes), []
        for m in rule.partners(n):
            if min(n, m) <= small and rule.overlap(n, m) <= min(n, m):
                tag = 1_000 * min(n, m) + max(n, m)
                out += [(hash((tag, *c)), min(n, m)) for c in combinations(hashes, rule.overlap(n, m))]
        return out

    def run(batches):
        for part in slices(batches, "text"):
            owner, hashes = shingle_sets(part["text"], width)
            rows = len(part)
            sizes = np.bincount(owner, minlength=rows)
            some = np.flatnonzero(sizes)
            starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
            prints = np.zeros((2, rows), np.uint64)
            for k in range(2):
                prints[k, some] = np.add.reduceat(mix(hashes + np.uint64(k + 1)), starts[some]) if len(some) else 0
            size = sizes[owner]
            sampled = hashes % np.uint64(4) == 0
            unsure = np.bincount(owner[sampled], minlength=rows) < rule.first(sizes)
            whole = (size > small) & ((size <= 100 * SAMPLED_ABOVE // rule.percent) | unsure[owner])
            quarter = (size > SAMPLED_ABOVE) & sampled
            light = [
                [{"key": k, "size": s} for k, s in subsets(hashes[starts[i] : starts[i] + sizes[i]].tolist())]
                if 0 < sizes[i] <= 100 * small // rule.percent else [] for i in range(rows)
            ]
            yield pa.RecordBatch.from_arrays([
                part["doc"], pa.array(sizes.astype(np.int64)), *(pa.array(p.view(np.int64)) for p in prints),
                *(_lists(hashes[kept], owner[kept], rows) for kept in (whole, quarter)),
                pa.array(light, pa.list_(pa.struct([("key", pa.int64()), ("size", pa.int64())]))),
            ], names=["doc", "n", "print1", "print2", "whole", "quarter", "subsets"])

    return texts.mapInArrow(run, "doc long, n long, print1 long, print2 long, whole array<long>, quarter array<long>, subsets array<struct<key:long,size:long>>")


def shared_firsts(sets: DataFrame, shingles: str, copies: DataFrame, rule: Similarity) -> DataFrame:
    """Edges (a, b) between sets that share one of their first shingles, the rarest of those
    in the column ``shingles``; each edge leads to the smallest document of such a group.

    Shingles of a single set link nothing, so only their number is kept.
    """
    same = Window.partitionBy("key")
    n = F.col("n")
    several = (
        sets.select("doc", "n", F.size(shingles).alias("all"), F.explode(shingles).alias("key"))
        .withColumn("sets", F.count("*").over(same)).filter("sets > 1")
        .groupBy("doc").agg(F.first("n").alias("n"), F.first("all").alias("all"), F.array_sort(F.collect_list(F.struct("sets", "key"))).alias("shared"))
        .join(copies.select(F.col("a").alias("doc")), "doc", "left_anti")
    )
    left = n - F.ceil(n * rule.percent / 100) + 1 - (F.col("all") - F.size("shared"))
    firsts = several.select("doc", F.explode(F.slice("shared", F.lit(1), F.greatest(left, F.lit(0)).cast("int"))).alias("s"))
    return firsts.select(F.col("doc").alias("a"), F.col("s.key").alias("key")).select("a", F.min("a").over(same).alias("b"))


def link_gathered(texts: pa.Array, width: int, rule: Similarity) -> np.ndarray:
    """Component number of each text under the links among ``texts``.

    Scanning the inverted lists of one set finds all its links.  Scans go on until the sets
    not scanned lie in one component, where no link between them can matter.
    """
    k = len(texts)
    owner, hashes = shingle_sets(texts, width)
    sizes = np.bincount(owner, minlength=k)
    own = np.concatenate([[0], np.cumsum(sizes)])
    _, term = np.unique(hashes, return_inverse=True)
    posting = owner[np.argsort(term, kind="stable")]
    lists = np.concatenate([[0], np.cumsum(np.bincount(term))])
    component, waiting = np.arange(k), np.ones(k, bool)
    while True:
        left = np.bincount(component[waiting], minlength=k)
        groups = np.flatnonzero(left)
        if len(groups) < 2:
            return component
        group = groups[np.argmin(left[groups])]
        i = int(np.flatnonzero(waiting & (component == group))[0])
        terms = term[own[i] : own[i + 1]]
        lengths = lists[terms + 1] - lists[terms]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        shared = np.bincount(posting[np.repeat(lists[terms], lengths) + inside], minlength=k)
        linked = 100 * shared >= rule.percent * (sizes[i] + sizes - shared)
        joined = np.unique(component[linked])
        component[np.isin(component, joined)] = joined[0]
        waiting[i] = False


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80,
) -> DataFrame:
    """Per document: its id, n_shingles and component_id, the smallest id that a chain of
    links leads to.

    Words are separated by ASCII white space, A-Z count as a-z, and a set holds the distinct
    runs of ``width`` words.  Two documents link if their sets have a Jaccard similarity of
    ``percent`` / 100 or more.  Documents without words link with nothing.  ``id_col`` holds
    integers; rows that share one count as one document, and rows without one have no
    component.  Other columns are left out.
    """
    rule = Similarity(percent)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.col(text_col)
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), lowered.alias("text"))
    sets = stored(describe_sets(texts, width, rule))

    # equal sets link, and the first document of them stands for all
    prints = ["n", "print1", "print2"]
    firsts = sets.filter("n > 0").groupBy(*prints).agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    copies = sets.select("doc", *prints).join(firsts.filter("copies > 1"), prints).select(F.col("doc").alias("a"), F.col("first").alias("b")).filter("a != b")
    copies = stored(copies)

    subsets = sets.filter("size(subsets) > 0").select("doc", "n", F.explode("subsets").alias("s")).select("doc", "n", "s.key", "s.size")
    hubs = subsets.groupBy("key").agg(F.min(F.struct("n", "doc")).alias("hub"), F.count("*").alias("sets")).filter("sets > 1")
    # sets of the larger size link through one of the smaller size only
    links = subsets.join(hubs, "key").filter("hub.n = size").select(F.col("doc").alias("a"), F.col("hub.doc").alias("b"))

    gathered = connected_components(
        shared_firsts(sets, "whole", copies, rule).unionByName(shared_firsts(sets, "quarter", copies, rule))
    )
    members = gathered.join(sets.select(F.col("doc").alias("node"), "n"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # a gathering too large for one task is cut into blocks, and each pair of blocks is compared
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = members.join(blocks, "component").select(
        F.col("node").alias("doc"), "component", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select("doc", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        component = link_gathered(pa.array(group["text"], pa.string()), width, rule)
        docs = group["doc"].to_numpy()
        return pd.DataFrame({"a": docs, "b": docs[component]})

    verified = texts.join(members, "doc").groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")
    linked = connected_components(verified.unionByName(links).unionByName(copies))
    return sets.select("doc", "n").join(linked.withColumnRenamed("node", "doc"), "doc", "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )
