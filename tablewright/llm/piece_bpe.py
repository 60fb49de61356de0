"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text splits into chunks at the starts of words, which no piece of such a vocabulary
crosses.  A worker remembers the chunks that it has encoded.  For a new one an agenda, ordered
by score and position, holds all adjacent symbol pairs that form a piece, and the best pair
merges first.  The library encodes the same chunks as a check.
"""

from __future__ import annotations

import codecs
import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from tablewright.llm.text import append_from_text, built_once

SPACE = "▁"
_CHUNK = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_NO_PAIR = float("inf")
SHORT = 48  # characters up to which a plain list is faster than a heap


class PieceCodec:
    """Encoder and decoder for one vocabulary file.

    ``remember`` bounds the bytes of the chunks that stay encoded; beyond it the older half
    of them goes.
    """

    def __init__(self, model: bytes, check: bool = True, remember: int = 128 << 20):
        self.check, self.remember = check, remember
        # The library replaces each byte that is no part of a character by itself.
        codecs.register_error("each_byte", lambda e: ("\ufffd", e.start + 1))
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only merge-type vocabularies with byte fallback and leading word marks are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces:
            raise ValueError("only the identity normalisation with a leading space is supported")
        kinds = {p.type for p in spec.pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}
        if kinds or any(SPACE in p.piece.lstrip(SPACE) for p in spec.pieces if p.type == NORMAL):
            raise ValueError("pieces that span words or are user-defined aren't supported")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.cost = {p.piece: -p.score for p in spec.pieces if p.type == NORMAL}
        self.bytes = [0] * 256
        self.spelled: list[bytes] = []
        for i, p in enumerate(spec.pieces):
            if p.type == BYTE:
                value = int(p.piece[1:-1], 16)  # written <0x0A>
                self.bytes[value] = i
                self.spelled.append(bytes([value]))
            else:
                special = {CONTROL: "", UNKNOWN: " ⁇ "}
                self.spelled.append(special.get(p.type, p.piece.replace(SPACE, " ")).encode())
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def merge(self, chunk: str) -> list[int]:
        """Ids of one chunk, from the agenda of its adjacent pairs."""
        out = []
        for s in self._merge_short(chunk) if len(chunk) <= SHORT else self._merge_long(chunk):
            i = self.ids.get(s)
            out += [i] if i is not None else [self.bytes[b] for b in s.encode()]
        return out

    def _merge_short(self, chunk: str) -> list[str]:
        """The pieces of a word, whose agenda is short enough to be looked through."""
        symbols = list(chunk)
        cost = self.cost
        agenda = [cost.get(a + b, _NO_PAIR) for a, b in zip(symbols, symbols[1:])]
        while agenda:
            best = min(agenda)
            if best == _NO_PAIR:
                break
            k = agenda.index(best)
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
            del agenda[k]
            if k:
                agenda[k - 1] = cost.get(symbols[k - 1] + symbols[k], _NO_PAIR)
            if k < len(agenda):
                agenda[k] = cost.get(symbols[k] + symbols[k + 1], _NO_PAIR)
        return symbols

    def _merge_long(self, chunk: str) -> list[str]:
        """The pieces of a chunk of any length, with the agenda in a heap."""
        symbols: list[str | None] = list(chunk)
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        price = self.cost.get
        agenda = [(p, k) for k, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if (p := price(pair)) is not None]
        heapify(agenda)
        while agenda:
            p, k = heappop(agenda)
            other = after[k]
            # entries of pairs that have changed since are left behind
            if symbols[k] is None or other == len(symbols) or price(symbols[k] + symbols[other]) != p:
                continue
            symbols[k] += symbols[other]
            symbols[other] = None
            after[k] = right = after[other]
            if right < len(symbols):
                before[right] = k
                if (p := price(symbols[k] + symbols[right])) is not None:
                    heappush(agenda, (p, k))
            left = before[k]
            if left >= 0 and (p := price(symbols[left] + symbols[k])) is not None:
                heappush(agenda, (p, left))
        return [s for s in symbols if s]

    def chunks(self, text: str) -> list[str]:
        """The chunks of a text, each without the space mark that starts it."""
        # a space at the start follows the one that the library puts there
        if "  " not in text and SPACE not in text and not text.startswith(" "):
            return text.split(" ") if text else []
        return _CHUNK.findall(SPACE + text.replace(" ", SPACE))

    def learn(self, chunks: set[str]) -> None:
        """Have the ids of all ``chunks`` in ``known``."""
        if self.size > self.remember // 2:
            self.older, self.known, self.size = self.known, {}, 0
        new = []
        for chunk in chunks.difference(self.known):
            ids = self.older.get(chunk)
            if ids is None:
                new.append(chunk)
            else:
                self.known[chunk] = ids
        merged = [self.merge(SPACE + chunk) for chunk in new]
        if self.check:
            # the library adds the first space mark itself, but not to an empty text
            texts = [c.replace(SPACE, " ") for c in new]
            for chunk, ids, expected in zip(new, merged, self.library.encode(texts, num_threads=1)):
                if chunk and ids != expected:
                    raise ValueError(f"encoded {chunk!r} as {ids}, the sentencepiece library as {expected}")
        self.known.update((c, np.array(ids, "<i4").tobytes()) for c, ids in zip(new, merged))
        # a text and a byte string of their own, and their place in the dictionary
        self.size += sum(200 + len(c) + 4 * len(ids) for c, ids in zip(new, merged))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without begin and end ids."""
        parts = [self.chunks(t) for t in texts]
        self.learn(set().union(*parts))
        find = self.known.__getitem__
        return [np.frombuffer(b"".join(map(find, p)), "<i4") for p in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "each_byte")
        return text.removeprefix(" ")


def encode_pieces(df: DataFrame, model: bytes, text_col: str = "text", check: bool = True, decode: bool = False) -> DataFrame:
    """``df`` with ``piece_ids``, the ids of its texts as the sentencepiece library gives
    them; null and empty texts have none.  ``model`` is the content of a vocabulary file.
    With ``decode`` the column ``decoded`` holds the text that the ids stand for."""
    shared = df.sparkSession.sparkContext.broadcast([model])

    def prepare():
        codec = built_once(shared, lambda model: PieceCodec(model, check))

        def compute(texts):
            ids = codec.encode([t or "" for t in texts.to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            made = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()))]
            return [*made, pa.array(map(codec.decode, ids), pa.string())] if decode else made

        return compute

    return append_from_text(df, text_col, "piece_ids array<int>" + ", decoded string" * decode, prepare)


def decode_pieces(df: DataFrame, model: bytes, ids_col: str = "piece_ids") -> DataFrame:
    """``df`` with ``decoded``, the text of its ids; null ids give null."""
    shared = df.sparkSession.sparkContext.broadcast([model])
    kept = df.drop("decoded")
    schema = StructType([*kept.schema.fields, StructField("decoded", StringType())])

    def run(batches):
        codec = built_once(shared, PieceCodec)
        for batch in batches:
            ids = batch.column(ids_col)
            values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            texts = [codec.decode(values[a:b]) if ok else None for ok, a, b in zip(ids.is_valid().to_pylist(), ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return kept.mapInArrow(run, schema)
