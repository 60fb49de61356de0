"""Ranked lexical search of many queries at once over a corpus.

Queries of one kind share many terms.  Sets of terms that several queries have in common are
mined first and become nodes of a graph in which every node is the sum of two others.  For a
block of documents the partial scores of each node are worked out once, and each query adds
up the few nodes it consists of.  All scores are integers, so the order of adding changes
nothing.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.stored import stored
from tablewright.llm.text import slices, text_bytes

# ASCII letters and digits and all bytes of other characters make terms; A-Z is lower-cased
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
QUERY_TERMS = 1 << 18  # terms of the queries that are answered in one pass
BLOCK_CELLS = 1 << 23  # partial scores held at a time


@dataclass
class SharingGraph:
    """``queries`` as lists of node numbers.  The first ``len(leaves)`` nodes are sets of terms
    that occur in the same queries only; node ``len(leaves) + i`` is the sum of the two nodes
    ``sums[i]``."""

    leaves: list[list[int]]
    sums: list[tuple[int, int]]
    queries: list[list[int]]


def share_terms(queries: list[list[int]]) -> SharingGraph:
    """Find the sets of terms that ``queries`` (distinct term numbers each) have in common.

    Terms with the same queries are one leaf.  Each query lists its leaves by falling
    frequency, so common sets stand side by side, and neighbours that occur together in
    several queries are replaced by their sum until none are left.
    """
    holders = defaultdict(list)
    for q, terms in enumerate(queries):
        for t in terms:
            holders[t].append(q)
    alike = defaultdict(list)
    for t in sorted(holders):
        alike[tuple(holders[t])].append(t)
    order = sorted(alike, key=lambda qs: (-len(qs), qs))
    left: list[list[int]] = [[] for _ in queries]
    for leaf, qs in enumerate(order):
        for q in qs:
            left[q].append(leaf)
    sums: list[tuple[int, int]] = []
    while True:
        together = Counter(pair for nodes in left for pair in zip(nodes, nodes[1:]))
        common = {pair: n for pair, n in together.items() if n > 1}
        if not common:
            return SharingGraph([alike[qs] for qs in order], sums, left)
        numbers: dict[tuple[int, int], int] = {}
        for q, nodes in enumerate(left):
            merged, at = [], 0
            while at < len(nodes):
                pair = tuple(nodes[at : at + 2])
                # the more frequent of two overlapping pairs goes first
                if common.get(pair, 0) and common[pair] >= common.get(tuple(nodes[at + 1 : at + 3]), 0):
                    if pair not in numbers:
                        numbers[pair] = len(order) + len(sums)
                        sums.append(pair)
                    merged.append(numbers[pair])
                    at += 2
                else:
                    merged.append(nodes[at])
                    at += 1
            left[q] = merged


def term_lists(texts: pa.Array) -> Iterator[list[bytes]]:
    """The terms of each text in order, with repeats; null has none."""
    data, at = text_bytes(texts)
    terms = data.tobytes().translate(TERM_BYTES)
    return (terms[a:b].split() for a, b in zip(at.tolist(), at[1:].tolist()))


def corpus_postings(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """id, length (terms with repeats), terms (numbers in ``vocabulary``) and counts of every
    document with at least one term."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for part in slices(batches, "text"):
            lengths, sizes, terms, counts = [], [], [], []
            for found in term_lists(part["text"]):
                tally = Counter(map(number, found))
                tally.pop(None, None)
                lengths.append(len(found))
                sizes.append(len(tally))
                terms += tally.keys()
                counts += tally.values()
            ends = pa.array(np.cumsum([0, *sizes]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
                names=["id", "length", "terms", "counts"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, length long, terms array<int>, counts array<long>").filter("length > 0")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest entries of each line, ties to smaller ids."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _score_postings(postings: DataFrame, graph: SharingGraph, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """query (its number in the graph), id and score: the ``k`` best documents of each task."""
    leaf_of = np.zeros(len(weights), np.int64)
    for leaf, terms in enumerate(graph.leaves):
        leaf_of[terms] = leaf
    n_leaves, sums, queries = len(graph.leaves), graph.sums, graph.queries
    rows_at_once = max(BLOCK_CELLS // (n_leaves + len(sums) + len(queries)), 16)

    def scores(block: pa.RecordBatch) -> np.ndarray:
        """One line per query, one column per document."""
        size = block.num_rows
        terms, counts = (block[c].flatten().to_numpy() for c in ("terms", "counts"))
        doc = np.repeat(np.arange(size), block["terms"].value_lengths().to_numpy())
        norm = 100 - 90 + 90 * block["length"].to_numpy() * n_docs // n_terms
        nodes = np.zeros((n_leaves + len(sums), size), np.int64)
        np.add.at(nodes, (leaf_of[terms], doc), weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[doc])))
        for i, (a, b) in enumerate(sums):
            np.add(nodes[a], nodes[b], out=nodes[n_leaves + i])
        return np.stack([nodes[q].sum(axis=0) for q in queries])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(queries), 0), np.int64)
        ids = best
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                block = batch.slice(at, rows_at_once)
                found = scores(block)
                own = block["id"].to_numpy()
                if found.shape[1] > k:
                    # everything that equals the last of the k best stays, for the ids to decide
                    least = -np.partition(-found, k - 1, axis=1)[:, k - 1]
                    if best.shape[1] == k:
                        least = np.maximum(least, best[:, -1])
                    hit = np.flatnonzero((found >= np.maximum(least, 1)[:, None]).any(axis=0))
                    found, own = found[:, hit], own[hit]
                best, ids = _best(np.hstack([best, found]), np.hstack([ids, np.broadcast_to(own, found.shape)]), k)
        query, place = np.nonzero(best > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), pa.array(ids[query, place]), pa.array(best[query, place])], names=["query", "id", "score"]
        )

    return postings.select("id", "length", "terms", "counts").mapInArrow(run, "query int, id long, score long")


def search_ranked(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text", query_terms: int = QUERY_TERMS,
) -> DataFrame:
    """The ``k`` documents that match each query best: the query's id, rank, the document's
    id and score.  Only scores above 0 count; equal ones are ranked by ascending id.

    A term weighs floor(1000 * ln((2N + 2) / (2 df + 1))) and adds that weight times
    10**9 tf div (1000 tf + 8 m), where m is 10 + 90 * length * N div L: N documents with L
    terms in all.  Null and empty texts have no terms.  Rows of one query id are one query
    with the terms of all of them.  Rows without an id count in N and L, but are neither
    found nor answered.  ``query_terms`` bounds the terms of the queries held at a time; more
    of them are answered in several passes over the corpus.
    """
    spark = docs.sparkSession

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            for q, terms in zip(part["query"].to_pylist(), term_lists(part["text"])):
                own = sorted(set(terms))
                yield pa.RecordBatch.from_arrays([pa.array([q] * len(own), pa.string()), pa.array(own, pa.binary())], names=["query", "term"])

    asked = queries.select(F.col(query_id_col).cast("string").alias("query"), F.col(query_text_col).alias("text")).filter("query IS NOT NULL")
    asked = stored(asked.mapInArrow(distinct_terms, "query string, term binary").distinct())
    passes = math.ceil(asked.count() / query_terms)
    answers = None
    for number in range(passes):
        terms_of = defaultdict(list)
        vocabulary: dict[bytes, int] = {}
        for r in asked.filter(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).orderBy("query", "term").toLocalIterator():
            terms_of[r.query].append(vocabulary.setdefault(bytes(r.term), len(vocabulary)))
        if not terms_of:
            continue
        postings = stored(corpus_postings(docs, vocabulary, id_col, text_col))
        corpus = postings.agg(F.count("*").alias("n"), F.sum("length").alias("l")).first()
        holding = np.zeros(len(vocabulary))
        for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holding[r["term"]] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * corpus.n + 2) / (2 * df + 1))) for df in holding], np.int64)
        found = _score_postings(postings.filter("id IS NOT NULL"), share_terms(list(terms_of.values())), weights, corpus.n, corpus.l or 1, k)
        names = spark.createDataFrame(list(enumerate(terms_of)), "query int, name string")
        found = found.join(names, "query").select("name", "id", "score")
        answers = found if answers is None else answers.unionByName(found)
    if answers is None:
        answers = spark.createDataFrame([], "name string, id long, score long")
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("score"), "id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        F.col("name").cast(queries.schema[query_id_col].dataType).alias(query_id_col), "rank", F.col("id").alias(id_col), "score"
    )
