"""Secrets in texts: assigned passwords and tokens, access keys, hex strings, and other
strings that look drawn at random.

For the last kind a battery of randomness tests (uniform use of the alphabet, runs, serial
correlation, letter pairs of written language) runs on every string with enough bits, each
against the alphabet that its characters suggest.  A string counts as structured only if few random strings look like it,
whatever its length and the rest of the corpus; the false discovery rate over the whole
corpus can only lower that share.  What isn't structured is reported.  All steps are
DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
MIXED = "[A-Za-z0-9+/_-]"
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


BLOCK = 128  # entries handled together, as building an array entry by entry copies it each time


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), use), 0)


def blocks(array: Column) -> Column:
    """The entries of an array in arrays of at most ``BLOCK``."""
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(BLOCK)), lambda at: at <= F.size(array))
    return F.transform(starts, lambda at: F.slice(array, at, BLOCK))


def running_sums(array: Column) -> Column:
    """For each number of an array the sum of those up to it."""
    def walk(numbers: Column) -> Column:
        step = lambda acc, x: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)) + x))
        return F.aggregate(numbers, F.array().cast("array<int>"), step)

    total = lambda numbers: F.coalesce(F.try_element_at(numbers, F.lit(-1)), F.lit(0))
    shifted = lambda parts: F.zip_with(parts, walk(F.transform(parts, total)), lambda p, end: F.transform(p, lambda x: x + end - total(p)))
    return let(F.transform(blocks(array), walk), lambda parts: F.flatten(shifted(parts)))


def matches(text: Column, pattern: str) -> Column:
    """Start, end (code points, end exclusive) and text of all matches, leftmost first.

    The lengths of the matches and of the texts between them give the offsets.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")
    steps = lambda f: F.arrays_zip(f.alias("found"), F.slice(gaps, 1, F.size(f)).alias("gap"))
    ends = lambda s: running_sums(F.transform(s, lambda x: x["gap"] + F.length(x["found"])))
    placed = lambda s: F.zip_with(s, ends(s), lambda x, end: F.struct((end - F.length(x["found"])).alias("start"), end.alias("end"), x["found"].alias("found")))
    return F.when(text.rlike(pattern), let(let(found, steps), placed)).otherwise(empty)


# Narrow encodings; a string counts as the first that fits.
ENCODINGS = {
    "^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$": "0123456789abcdef",
    "^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$": "0123456789ABCDEF",
    "^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
}
# Other strings draw from all groups that they have characters of.  A random string that
# lacks a group is as random among the others.
GROUPS = {
    "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "[a-z]": "abcdefghijklmnopqrstuvwxyz", "[0-9]": "0123456789", "[+/]": "+/", "[_-]": "-_",
}

# The most frequent letter pairs of English, French, German and Spanish words.
PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea "
    "ra ce li ch ll be ma si om ur ie ei ge un sc da di au qu ue ai us la os ad ci do ta el em tr il ss et"
).split()


def alphabet_of(token: Column) -> Column:
    """The characters that a string like ``token`` is drawn from."""
    alphabet = F.concat(*(F.when(token.rlike(group), letters).otherwise("") for group, letters in GROUPS.items()))
    for pattern, letters in reversed(ENCODINGS.items()):
        alphabet = F.when(token.rlike(pattern), letters).otherwise(alphabet)
    return alphabet


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, within 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(500.0))))


def randomness(tokens: DataFrame, column: str = "found") -> DataFrame:
    """``tokens`` with ``bits`` (length times bits per character) and ``p``:
    how likely a string drawn uniformly from its alphabet looks at least as structured.

    ``p`` combines chi-squared uniformity, the runs test, serial correlation and the number
    of letter pairs that are frequent in written language; the smallest of the four counts
    four times.
    """
    token = F.col(column)
    df = tokens.select("*", alphabet_of(token).alias("_alphabet"), F.split(token, "(?!^)").alias("_chars"))
    df = df.select("*", F.transform("_chars", lambda c: F.position(c, F.col("_alphabet")).cast("double")).alias("_x"))
    n, k = F.size("_x").cast("double"), F.length("_alphabet").cast("double")
    total = lambda array, f: F.aggregate(array, F.lit(0.0), lambda acc, x: acc + f(x))
    df = df.select("*", n.alias("_n"), k.alias("_k"), (total("_x", lambda x: x) / n).alias("_mean"), F.arrays_zip(
        F.slice("_x", 1, F.size("_x") - 1).alias("a"), F.slice("_x", 2, F.size("_x") - 1).alias("b")).alias("_pairs"))
    n, k, mean = F.col("_n"), F.col("_k"), F.col("_mean")
    counts = F.transform(F.array_distinct("_x"), lambda v: F.size(F.filter("_x", lambda x: x == v)).cast("double"))
    chi = k / n * total(counts, lambda c: c * c) - n
    free = k - 1
    uniform = _tail((F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
    half = k / 2
    high = total("_x", lambda x: F.when(x > half, 1.0).otherwise(0.0))
    turns = total("_pairs", lambda p: F.when((p["a"] > half) != (p["b"] > half), 1.0).otherwise(0.0))
    expected = 2 * high * (n - high) / n
    spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
    runs = 2 * _tail(F.abs(turns - expected) / F.greatest(spread, F.lit(0.5)))
    # all characters on one side of the alphabet: as unlikely as that many equal coin tosses
    runs = F.when((high == 0) | (high == n), F.pow(F.lit(2.0), 1 - n)).otherwise(runs)
    power = total("_x", lambda x: (x - mean) * (x - mean))
    serial = total("_pairs", lambda p: (p["a"] - mean) * (p["b"] - mean)) / F.greatest(power, F.lit(1e-9))
    correlation = 2 * _tail(F.abs(serial) * F.sqrt(n))
    # Chernoff's bound on so many frequent pairs; each can be spelled in as many ways as the alphabet has cases
    cases = F.when(F.col("_alphabet").rlike("[A-Z]"), 1).otherwise(0) + F.when(F.col("_alphabet").rlike("[g-z]"), 1).otherwise(0)
    usual = F.greatest(len(PAIRS) * cases * cases / (k * k), F.lit(1e-9))
    share = F.regexp_count(token, F.lit(f"(?i)(?={'|'.join(PAIRS)})")) / (n - 1)
    excess = share * F.log(F.greatest(share, F.lit(1e-9)) / usual) + (1 - share) * F.log(F.greatest(1 - share, F.lit(1e-9)) / (1 - usual))
    language = F.when(share > usual, F.exp(-(n - 1) * excess)).otherwise(1.0)
    hidden = [c for c in df.columns if c.startswith("_")]
    return df.select("*", (n * F.log2(k)).alias("bits"), F.least(F.lit(1.0), 4 * F.least(uniform, runs, correlation, language)).alias("p")).drop(*hidden)


def structured_below(tests: DataFrame, rate: float) -> float:
    """The largest value of ``weighted`` that counts as structured at false discovery
    ``rate`` over all rows, from a histogram of fixed size."""
    steps = 20  # bins for each power of ten, down to 1e-30
    bins = tests.groupBy(F.floor(-F.log10(F.greatest("weighted", F.lit(1e-30))) * steps).alias("bin")).count().collect()
    total, below, cut = sum(r["count"] for r in bins), 0, 0.0
    for r in sorted(bins, key=lambda r: -r["bin"]):
        below += r["count"]
        edge = 10 ** (-r["bin"] / steps)
        if edge <= rate * below / total:
            cut = edge
    return cut


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.2, min_bits: float = 80.0, loss: float = 0.01,
) -> DataFrame:
    """Per document: its id and ``secrets``, an array of kind, start and end (code points,
    end exclusive) by start, then kind.

    Strings of kind ``random`` have at least ``min_bits`` bits, aren't structured, and overlap
    no other secret.  A string is structured if at most a share
    ``loss`` of random strings looks so, and at false discovery ``rate`` (longer strings give
    more evidence and weigh more).  Null and empty texts have an empty array.
    ``id_col`` must be unique; other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assign, access = matches(text, ASSIGN), matches(text, ACCESS)
    value = F.regexp_extract
    long_enough = lambda m: F.length(value(m.found, ASSIGN, 2)) >= 6
    span = lambda kind: lambda m: F.struct(F.lit(kind).alias("kind"), m.start.cast("long").alias("start"), m.end.cast("long").alias("end"))
    plain = F.concat(
        F.transform(F.filter(assign, long_enough), span("assign")),
        F.transform(F.filter(access, lambda m: F.length(m.found) >= 20), span("access")),
        F.transform(matches(text, HEX), span("hex")),
    )
    shortest = ceil(min_bits / log2(sum(map(len, GROUPS.values()))))
    mixed = matches(text, f"{MIXED}{{{shortest},}}")
    groups = F.transform(blocks(F.col("plain")), lambda b: F.struct(F.array_min(b["start"]).alias("start"), F.array_max(b["end"]).alias("end"), b.alias("spans")))
    meets = lambda m: lambda s: (s["start"] < m.end) & (m.start < s["end"])
    free = lambda m: ~F.exists("groups", lambda g: meets(m)(g) & F.exists(g["spans"], meets(m)))
    found = docs.select(F.col(id_col).alias("doc"), plain.alias("plain"), mixed.alias("mixed")).withColumn("groups", groups).select(
        "doc", "plain", F.filter("mixed", free).alias("mixed")
    ).checkpoint()
    tokens = found.select("doc", F.explode("mixed").alias("m")).select("doc", "m.*")
    # stored, as the optimizer would repeat the tests in each condition on their results
    tests = randomness(tokens).select("doc", "start", "end", "bits", "p").checkpoint()
    tests = tests.filter(F.col("bits") >= min_bits).withColumn("weighted", F.col("p") * 128 / F.col("bits"))
    structured = (F.col("p") <= loss) & (F.col("weighted") <= structured_below(tests, rate))
    random = tests.filter(~structured).groupBy("doc").agg(
        F.collect_list(F.struct(F.lit("random").alias("kind"), F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"))).alias("random")
    )
    order = F.array(*map(F.lit, KINDS))
    by_start = F.transform(
        F.array_sort(F.transform(
            F.concat("plain", F.coalesce("random", F.array().cast(SPANS))),
            lambda s: F.struct(s.start.alias("start"), F.array_position(order, s.kind).alias("place"), s.end.alias("end"), s.kind.alias("kind")),
        )),
        lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")),
    )
    return found.join(random, "doc", "left").select(F.col("doc").alias(id_col), by_start.alias("secrets"))
