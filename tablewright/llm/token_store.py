"""Token ids of a corpus in succinct binary shards.

A shard holds the ids of consecutive documents as a wavelet matrix: one bit-plane for each
bit of an id, with counts that make rank and select fast.  Any id can be read, and any id
counted and located, without unpacking the others.  A shard is one row of a compressed
Parquet file, so it can live in every store that Spark writes to, and a task that is lost
leaves nothing behind.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.text import built_once, slices

SHARD_TOKENS = 1 << 20
BLOCK = 512  # bits between two stored counts
SHARD_SCHEMA = (
    "shard long, n_tokens long, zeros array<long>, planes array<binary>, counts array<binary>, "
    "ids array<long>, ends array<long>"
)


@dataclass
class WaveletMatrix:
    """A sequence of ids below 2**len(planes), from the highest bit-plane to the lowest."""

    size: int
    zeros: list[int]
    planes: list[bytes]
    counts: list[bytes]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes, counts = [], [], []
        for bit in reversed(range(bits)):
            one = (ids & ids.dtype.type(1 << bit)) != 0
            plane = np.packbits(one, bitorder="little")
            low = ids[np.flatnonzero(~one)]  # several times as fast as a mask where bits are mixed
            ids = np.concatenate([low, ids[np.flatnonzero(one)]])
            zeros.append(len(low))
            planes.append(plane.tobytes())
            blocks = np.add.reduceat(np.bitwise_count(plane).astype(np.uint32), np.arange(0, len(plane), BLOCK // 8)) if len(plane) else np.zeros(0)
            counts.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<u4").tobytes())
        return cls(len(ids), zeros, planes, counts)

    def _ones(self, level: int, at: int) -> int:
        """Ones of a plane before position ``at``."""
        block = at // BLOCK
        before = int(np.frombuffer(self.counts[level], "<u4", 1, 4 * block)[0])
        rest = int.from_bytes(self.planes[level][block * BLOCK // 8 : (at + 7) // 8], "little")
        return before + (rest & ((1 << (at - block * BLOCK)) - 1)).bit_count()

    def __getitem__(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level, plane in enumerate(self.planes):
            one = plane[at // 8] >> (at % 8) & 1
            ones = self._ones(level, at)
            at = self.zeros[level] + ones if one else at - ones
            value = value * 2 + one
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the lowest plane's order holds ``value`` of the positions start .. end-1."""
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs in positions start .. end-1."""
        a, b = self._range(value, start, self.size if end is None else end)
        return b - a

    def select(self, value: int, k: int) -> int:
        """Position of occurrence ``k`` (from 0) of ``value``."""
        first, end = self._range(value, 0, self.size)
        at = first + k
        if not first <= at < end:
            raise IndexError(k)
        for level in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - level) & 1
            nth = at - self.zeros[level] if one else at
            low, high = 0, self.size  # the position with nth equal bits before it
            while high - low > 1:
                middle = (low + high) // 2
                ones = self._ones(level, middle)
                if (ones if one else middle - ones) <= nth:
                    low = middle
                else:
                    high = middle
            at = low
        return at

    def decode(self) -> np.ndarray:
        """All ids."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            one = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.size, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[np.flatnonzero(~one)] = ids[:zeros]
            above[np.flatnonzero(one)] = ids[zeros:] | ids.dtype.type(1 << bit)
            ids = above
        return ids


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never cross white space, each distinct
    word once per worker.

    That holds for vocabularies that drop white space before they merge.  ``remember``
    bounds the words that stay encoded; beyond it the older half of them goes.
    """

    # letters and closing punctuation, which such tokenizers encode apart
    _WORD = re.compile(r"([a-zß-öø-ÿ]+)([.,!?;:]*)")
    _OTHER = re.compile(r"[^\x00-\xff]|<\|")
    # str.split() also splits at these control characters, which the tokenizers encode
    _CONTROL = re.compile(r"[\x1c-\x1f]")
    _SPACES = re.compile(r"[^\S\x1c-\x1f]+")

    def __init__(self, tokenizer: str, remember: int = 224 << 20):
        from tokenizers import Tokenizer

        self.remember = remember
        self.library = Tokenizer.from_str(tokenizer)
        # texts that differ in case only have the same ids
        self.folds = self.library.normalizer is not None and self.library.normalizer.normalize_str("AÉ") == "aé"
        if [t for t, _ in self.library.pre_tokenizer.pre_tokenize_str("a b")] != ["a", "b"]:
            raise ValueError("tokenizers with tokens that hold white space aren't supported")
        suffix = self.library.model.end_of_word_suffix
        self.closing = None
        if suffix:
            self.closing = np.zeros(self.library.get_vocab_size(), bool)
            self.closing[[i for token, i in self.library.get_vocab().items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def _add(self, words: list[str]) -> None:
        """Encode words one by one in a single call."""
        if words:
            found = self.library.encode(words, is_pretokenized=True, add_special_tokens=False)
            self._keep(words, found.ids, np.searchsorted(found.word_ids, np.arange(len(words) + 1)))

    def _add_plain(self, words: list[str]) -> None:
        """Encode words of letters or of punctuation alone, as one text: each ends with the
        first id that closes a word."""
        if words:
            (found,) = self.library.encode_batch_fast([" ".join(words)], add_special_tokens=False)
            self._keep(words, found.ids, np.append(0, np.flatnonzero(self.closing[found.ids]) + 1))

    def _keep(self, words: list[str], ids: list[int], ends: np.ndarray) -> None:
        data, ends = np.array(ids, "<u4").tobytes(), (4 * ends).tolist()
        self.known.update((w, data[a:b]) for w, a, b in zip(words, ends[:-1], ends[1:], strict=True))

    def _learn(self, words: set[str]) -> None:
        if self.size > self.remember // 2:
            self.older, self.known, self.size = self.known, {}, 0
        before = len(self.known)
        split, plain, other = [], set(), []
        for word in words.difference(self.known):
            ids = self.older.get(word)
            if ids is not None:
                self.known[word] = ids
            elif self.closing is not None and (m := self._WORD.fullmatch(word)):
                split.append((word, m[1], m[2]))
                plain.add(m[1])
                plain.add(m[2])
            else:
                other.append(word)
        plain.discard("")
        self._add_plain(list(plain.difference(self.known)))
        self._add(other)
        self.known.update((w, self.known[a] + (self.known[b] if b else b"")) for w, a, b in split)
        # a text and a byte string of their own, and their place in the dictionary
        self.size += 220 * (len(self.known) - before) + 5 * sum(len(w) for w in other if len(w) > 20)

    def _words(self, text: str) -> list[str]:
        if self.folds and not (self._OTHER.search(text) if not text.isascii() else "<|" in text):
            text = text.lower()
        return [w for w in self._SPACES.split(text) if w] if self._CONTROL.search(text) else text.split()

    def encode(self, texts: list[str], end_id: int | None) -> list[np.ndarray]:
        """The ids of each text, with ``end_id`` behind them."""
        words = [self._words(t) for t in texts]
        self._learn(set().union(*words))
        end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
        find = self.known.__getitem__
        return [np.frombuffer(b"".join(map(find, w)) + end, "<u4") for w in words]


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Write the ids of all texts, in ascending order of ``id_col``, as shards to ``path``.

    ``id_col`` holds integers; nulls come first, and rows that share one come in any order.
    ``tokenizer`` is the content of a tokenizer file.
    Null and empty texts have no ids but ``end_id``.  A shard ends with the document that
    fills it, and a longer document fills one alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast([tokenizer])

    def pack(shard: int, ids: list[int], tokens: list[np.ndarray], bits: int) -> pa.RecordBatch:
        flat = np.concatenate(tokens)
        matrix = WaveletMatrix.build(flat.astype(np.uint16) if bits <= 16 else flat, bits)
        row = [shard, matrix.size, matrix.zeros, matrix.planes, matrix.counts, ids, np.cumsum([len(t) for t in tokens]).tolist()]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names=[c.split()[0] for c in SHARD_SCHEMA.split(", ")])

    def run(batches):
        encoder = built_once(shared, WordEncoder)
        bits = max(encoder.library.get_vocab_size() - 1, end_id or 0).bit_length()
        ids, tokens, size = [], [], 0
        shard = TaskContext.get().partitionId() << 32  # grows with the ids
        for part in slices(batches, "text", limit=8 << 20):
            for i, t in zip(part["id"].to_pylist(), encoder.encode([t or "" for t in part["text"].to_pylist()], end_id)):
                ids.append(i)
                tokens.append(t)
                size += len(t)
                if size >= SHARD_TOKENS:
                    yield pack(shard, ids, tokens, bits)
                    ids, tokens, size, shard = [], [], 0, shard + 1
        if ids:
            yield pack(shard, ids, tokens, bits)

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_matrix(row) -> WaveletMatrix:
    """The wavelet matrix of one row of a shard file."""
    return WaveletMatrix(row["n_tokens"], list(row["zeros"]), [bytes(p) for p in row["planes"]], [bytes(c) for c in row["counts"]])


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id", tokens: bool = True) -> DataFrame:
    """Per document of the shards in ``path``: its id, ``start`` (ids of all documents
    before it), ``n_tokens``, ``crc32`` of its ids as little-endian 32-bit integers and,
    unless ``tokens`` is false, the ids themselves."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # one short row per shard, each of which holds about a million ids
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))
    names = ["shard", "id", "start", "n_tokens", "crc32"] + ["tokens"] * tokens

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                ids = read_matrix(row).decode().astype("<u4")
                ends = np.array(row["ends"], np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                columns = [
                    pa.array([row["shard"]] * len(ends), pa.int64()), pa.array(row["ids"], pa.int64()), pa.array(begins), pa.array(ends - begins),
                    pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)], pa.int64()),
                ]
                if tokens:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "shard long, id long, start long, n_tokens long, crc32 long" + ", tokens array<int>" * tokens
    docs = shards.mapInArrow(run, schema)
    return docs.join(starts, "shard").select(
        F.col("id").alias(id_col), (F.col("start") + F.col("shard_start")).alias("start"), *names[3:]
    )
