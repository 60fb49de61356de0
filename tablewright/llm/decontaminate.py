"""Benchmark decontamination: which words of a corpus repeat passages of benchmark items.

An item's passages are its windows of consecutive words.  A document can hold a window
only if it holds the window's rarest shingle, so the corpus is joined with one shingle per
window.  Length and position bounds and a comparison of the words themselves follow.  All
steps are DataFrame expressions, and each join leaves its strategy to the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.stored import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3


def words(text: str | Column) -> Column:
    """The words of a text after lower-casing A-Z: runs of ASCII letters, digits and
    characters beyond ASCII.  Null has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # lower() would fold other letters too, but is much faster where there are none
    plain = F.length(text) == F.octet_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def _fingerprint(words: Column) -> Column:
    return F.xxhash64(F.array_join(words, " "))


def _shingle(array: str, at: Column, width: int) -> Column:
    """Hash of ``width`` consecutive words from 0-based position ``at``."""
    return F.xxhash64(F.lit(width), *(F.get(F.col(array), at + k) for k in range(width)))


def _shingles(df: DataFrame, array: str, widths: list[int], *keep: str) -> DataFrame:
    """One row for each shingle: the columns ``keep``, its position ``at`` and ``shingle``."""
    out = None
    for width in widths:
        starts = F.sequence(F.lit(0), F.size(array) - width)
        part = df.filter(F.size(array) >= width).withColumn("at", F.explode(starts))
        part = part.select(*keep, "at", _shingle(array, F.col("at"), width).alias("shingle"))
        out = part if out is None else out.unionByName(part)
    return out


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """item, words and window (a hash of the words) for each run of ``width`` words of an
    item; an item with fewer words is one window."""
    own = items.select(F.col(id_col).cast("string").alias("item"), words(text_col).alias("all")).filter(F.size("all") > 0)
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - (width - 1), F.lit(1))))
    return own.withColumn("start", start).select("item", F.slice("all", F.col("start"), width).alias("words")).withColumn(
        "window", _fingerprint(F.col("words"))
    ).distinct()


def find_contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", width: int = 10,
) -> DataFrame:
    """Per document: id, n_words, n_hit (words inside any occurrence of an item's window)
    and items (sorted ids, as strings, of the items with occurring windows).

    ``id_col`` must be unique.  Null, empty and wordless texts have zeros and no items;
    items without words or id count nowhere.  Other columns are left out.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    windows = stored(benchmark_windows(items, item_id_col, item_text_col, width).filter("item IS NOT NULL"))
    distinct = windows.select("window", "words").distinct()
    # windows shorter than a shingle need shingles of their own length: at most SHINGLE lengths
    lengths = sorted(r[0] for r in distinct.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect())
    tokens = [
        _shingles(distinct.filter(F.least(F.size("words"), F.lit(SHINGLE)) == n), "words", [n], "window", "words")
        for n in lengths
    ]
    if not tokens:
        return texts.select(
            F.col("doc").alias(id_col), F.size(words("text")).cast("long").alias("n_words"),
            F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"),
        )
    of_items = tokens[0]
    for part in tokens[1:]:
        of_items = of_items.unionByName(part)

    corpus = _shingles(texts.select("doc", words("text").alias("words")), "words", lengths, "doc")
    vocabulary = stored(of_items.select("shingle").distinct())
    counts = corpus.join(vocabulary, "shingle", "left_semi").groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = stored(
        of_items.join(counts, "shingle")  # a window with a shingle that no document has can't occur
        .groupBy("window")
        .agg(F.min(F.struct("n", "shingle", "at")).alias("first"), F.count("*").alias("known"), F.first(F.size("words")).alias("length"))
        .filter(F.col("known") == F.col("length") - F.least(F.col("length"), F.lit(SHINGLE)) + 1)
        .select("window", "length", "first.shingle", F.col("first.at").alias("offset"))
    )
    found = (
        corpus.join(rarest, "shingle")
        .select("doc", (F.col("at") - F.col("offset")).alias("start"), "length", "window")
        .filter(F.col("start") >= 0)
        .groupBy("doc").agg(F.collect_list(F.struct("start", "length", "window")).alias("candidates"))
    )

    occurs = lambda c: (c.start + c.length <= F.size("words")) & (
        _fingerprint(F.slice("words", c.start + 1, c.length)) == c.window
    )
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda c: F.sequence(c.start, c.start + c.length - 1))))
    judged = stored(
        texts.join(found, "doc", "left")
        .withColumn("words", words("text"))
        .select("doc", F.size("words").alias("n_words"), F.filter("candidates", occurs).alias("hits"))
        .select("doc", "n_words", F.when(F.size("hits") > 0, F.size(covered)).otherwise(0).alias("n_hit"),
                F.array_distinct(F.transform("hits", lambda c: c.window)).alias("windows"))
    )
    named = (
        judged.filter("n_hit > 0").select("doc", F.explode("windows").alias("window"))
        .join(windows.select("window", "item"), "window")
        .groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    return judged.join(named, "doc", "left").select(
        F.col("doc").alias(id_col), F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
