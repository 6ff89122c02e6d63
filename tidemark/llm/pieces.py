"""SentencePiece BPE encoding and decoding of text columns.

The encoder finds the one tokenization that merging would give, without
running the merges over the text.  It walks left to right taking the longest
piece that starts at each place (Aho-Corasick), and keeps it only if it can
stand beside the piece before it: two neighbours are compatible when merging
their joined text from single characters gives the same two pieces again.
When no piece fits, it steps back, and a bit field remembers the places from
which the rest of the text cannot be reached, so that no place is tried twice.

Characters outside the vocabulary never merge; they become byte pieces.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from operator import eq

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
NORMAL, BYTE = 1, 6
# Encodings of short frequent chunks are kept up to this many per Python worker.
KEPT_CHUNKS, KEPT_LENGTH = 250_000, 15


class PieceEncoder:
    """Encodes and decodes with one SentencePiece BPE model given as bytes."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that keep the text as it is are supported")
        self.prefix = SPACE if spec.normalizer_spec.add_dummy_prefix else ""
        self.begin, self.end = (np.array([i], "<i4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        self.score = {p.piece: p.score for p in spec.pieces if p.type == NORMAL}
        self.bytes_of = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.piece: dict[int, str] = {}
        self.steps: dict[int, list[tuple[float, str, str]]] = {}
        for i, p in enumerate(spec.pieces):
            if p.type == NORMAL:
                parts, steps = self.merge(p.piece)
                if parts == [p.piece]:
                    self.piece[i], self.steps[i] = p.piece, steps
        number = {p: i for i, p in self.piece.items()}
        self.shorter = {i: next((number[p[:k]] for k in range(len(p) - 1, 0, -1) if p[:k] in number), -1) for p, i in number.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in number.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.chunks = self._chunk_pattern()
        self.known: dict[str, bytes] = {}
        self.fitting: dict[tuple[int, int], int] = {}
        self.size = {i: len(p) for i, p in self.piece.items()}

    def _chunk_pattern(self) -> re.Pattern:
        """Parts of a text that encode independently.

        A character that is no piece of its own never merges and stands alone.
        Where no piece has a space mark after another character, nothing
        merges across such a place either.
        """
        known = "".join(re.escape(c) for c in self.score if len(c) == 1 and c != SPACE)
        if any(SPACE in p.lstrip(SPACE) for p in self.score):
            return re.compile(f"[{SPACE}{known}]+|.", re.S)
        return re.compile(f"{SPACE}*[{known}]+|{SPACE}+|.", re.S)

    def merge(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """Byte-pair merging of a short text: best score first, then leftmost.

        Returns the parts that are left, and for each merge its score and the
        first and last part after it.
        """
        parts, steps = list(text), []
        while len(parts) > 1:
            joined = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            steps.append((best, parts[0], parts[-1]))
        return parts, steps

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives both again.

        The merges inside each are known, and those of one don't touch the
        other.  They are gone through again, best first; the pieces fall apart
        only if a merge across their border comes before what is left of both.
        """
        score, none = self.score.get, (-np.inf, "", "")
        ours, theirs = iter(self.steps[left]), iter(self.steps[right])
        last, first = self.piece[left][-1], self.piece[right][0]
        a, b = next(ours, none), next(theirs, none)
        while True:
            across = score(last + first, -np.inf)
            if across > a[0] and across >= b[0]:
                return False
            if a is none and b is none:
                return True
            if a[0] >= b[0]:
                last, a = a[2], next(ours, none)
            else:
                first, b = b[1], next(theirs, none)

    def beside(self, left: int, right: int) -> int:
        """The longest of a piece and its shorter beginnings that can stand
        right of another piece in a merged text, -1 if none can."""
        pair = (left, right)
        while right >= 0 and not self.compatible(left, right):
            right = self.shorter[right]
        if len(self.fitting) < KEPT_CHUNKS:
            self.fitting[pair] = right
        return right

    def tokens(self, text: str) -> list[int]:
        """Piece ids of a chunk, all of whose characters are pieces."""
        fitting, size, longest = self.fitting.get, self.size, self.automaton.iter_long
        found = [i for _, i in longest(text)]
        fits = list(map(fitting, zip(found, found[1:])))
        if fits == found[1:]:
            return found  # the longest pieces fit together all along
        kept = 1 + list(map(eq, fits, found[1:])).index(False)
        failed = bytearray(len(text) // 8 + 1)  # a bit for each place
        token, found = found[kept], found[:kept]
        at = sum(map(size.__getitem__, found))
        while True:
            if found and token >= 0:
                fits = fitting((found[-1], token))
                token = self.beside(found[-1], token) if fits is None else fits
            if token < 0:  # the text from here can't follow what stands before
                failed[at >> 3] |= 1 << (at & 7)
                last = found.pop()
                at -= size[last]
                token = self.shorter[last]
                continue
            end = at + size[token]
            if failed[end >> 3] >> (end & 7) & 1:
                token = self.shorter[token]
                continue
            found.append(token)
            if end == len(text):
                return found
            at, token = end, next(longest(text, end))[1]

    def chunk(self, text: str) -> bytes:
        if text in self.score or len(text) > 1:
            ids = self.tokens(text)
        else:
            ids = [self.bytes_of[b] for b in text.encode()]
        packed = struct.pack(f"<{len(ids)}i", *ids)
        if len(text) <= KEPT_LENGTH and len(self.known) < KEPT_CHUNKS:
            self.known[text] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """All ids of a text with begin and end, as little-endian 32-bit integers."""
        if not text:
            return self.begin + self.end
        known, chunk = self.known.get, self.chunk
        marked = self.prefix + text.replace(" ", SPACE)
        return b"".join([self.begin, *[known(c) or chunk(c) for c in self.chunks.findall(marked)], self.end])


@lru_cache(maxsize=2)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def read_model(path: str | os.PathLike) -> bytes:
    """A model file's bytes; they travel to the executors with the column."""
    with open(path, "rb") as f:
        return f.read()


def vocabulary(model: bytes) -> list[str]:
    """The pieces of a model that stand for text, in order of their ids."""
    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(model)
    return [p.piece for p in spec.pieces if p.type == NORMAL]


def encode(text: Column | str, model: bytes) -> Column:
    """Ids of each text as ``array<int>``, begin and end included.

    A null text counts as empty and gives the begin and end ids alone.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encode_one = encoder(model).encode
        packed, offsets = bytearray(), [0]  # one buffer for the batch, whose ids outweigh its texts
        for text in texts:
            packed += encode_one(text.as_py())
            offsets.append(len(packed) // 4)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(packed, "<i4")))

    # So marked, Spark keeps the ids it has instead of encoding again for each
    # expression that reads them; the ids of a text are always the same.
    return ids.asNondeterministic()(text)


def rows_of(ids: pa.Array) -> Iterator[np.ndarray | None]:
    """Each row of a list column as a view of its values."""
    values, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    for row, valid in enumerate(ids.is_valid().to_pylist()):
        yield values[offsets[row] : offsets[row + 1]] if valid else None


def decode(ids: Column | str, model: bytes) -> Column:
    """Text of each array of ids; control ids give nothing, null gives null."""

    @F.arrow_udf("string")
    def text(batches: pa.Array) -> pa.Array:
        library = processor(model)
        return pa.array([None if row is None else library.decode(row.tolist()) for row in rows_of(batches)], pa.string())

    return text(ids)


def digests(text: Column | str, model: bytes) -> Column:
    """``n_tokens, ids_sha256, decoded_sha256`` of each text's ids and of the text decoded from them.

    Ids are hashed as little-endian unsigned 32-bit integers, text as UTF-8; a
    null text counts as empty.  Both steps run on a text at a time, so a batch
    never holds more than the texts it came with.
    """

    @F.arrow_udf("struct<n_tokens bigint, ids_sha256 string, decoded_sha256 string>")
    def of(texts: pa.Array) -> pa.Array:
        coder, rows = encoder(model), []
        for text in texts:
            ids = coder.encode(text.as_py())
            decoded = coder.library.decode(np.frombuffer(ids, "<i4").tolist())
            rows.append((len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded.encode()).hexdigest()))
        columns = list(zip(*rows)) or [()] * 3
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))], names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return of(text)


def encode_checked(text: Column | str, model: bytes) -> Column:
    """``ids, exact``: the ids of each text, and whether they decode to it.

    A null text counts as empty.
    """

    @F.arrow_udf("struct<ids array<int>, exact boolean>")
    def of(texts: pa.Array) -> pa.Array:
        coder, packed, offsets, exact = encoder(model), bytearray(), [0], []
        for text in texts:
            text = text.as_py() or ""
            ids = coder.encode(text)
            packed += ids
            offsets.append(len(packed) // 4)
            exact.append(coder.library.decode(np.frombuffer(ids, "<i4").tolist()) == text)
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(packed, "<i4")))
        return pa.StructArray.from_arrays([ids, pa.array(exact, pa.bool_())], names=["ids", "exact"])

    return of(text)


def round_trip(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds the ids of every text and the text decoded from them.

    Columns of the same names are replaced.
    """
    return docs.withColumn(ids, encode(text, model)).withColumn(decoded, decode(ids, model))
