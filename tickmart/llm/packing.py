"""Packing: vector bin packing of token sequences under three limits at once.

Every sequence has a limit on its tokens, on its number of segments (pieces of examples) and
on its loss-bearing tokens. Sequences are filled one at a time: of the waiting pieces that fit
all three limits, the one with the largest dot product with the room left goes in next. When
nothing fits, a piece is cut to fill the room. A sequence that ends up short is divided at
powers of two, so that a trainer that pads to the full length, except at powers of two, pads
nothing.

Each task packs the rows it reads, so nothing is shuffled and memory holds one batch of rows
and a few hundred waiting pieces. Only the last sequence of a task can be short.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.sources.tables import read_table

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
          " sequence_id bigint, offset bigint, loss_tokens bigint")
#: Id written after each document.
END_OF_DOCUMENT = 1
#: Waiting pieces that are compared when a sequence is filled.
POOL = 256
#: Characters of the words whose ids a worker keeps; beyond that it starts afresh.
#: A word takes some 200 bytes, so this comes to about 60 MB.
CACHED_CHARS = 3_000_000


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass
class Piece:
    """A part of an example: its ids, and where its loss-bearing ids begin."""

    key: object
    start: int
    ids: np.ndarray
    total: int
    loss_from: int = 0

    @property
    def loss(self) -> int:
        return len(self.ids) - min(len(self.ids), self.loss_from)

    def cut(self, tokens: int, loss: int | None = None) -> tuple[Piece, Piece]:
        """The longest head within both limits, and the rest."""
        n = tokens if loss is None else min(tokens, self.loss_from + loss)
        return (Piece(self.key, self.start, self.ids[:n], self.total, self.loss_from),
                Piece(self.key, self.start + n, self.ids[n:], self.total, max(0, self.loss_from - n)))


@dataclass
class Packer:
    """Fills sequences from a stream of pieces."""

    limits: Limits
    waiting: list[Piece] = field(default_factory=list)

    def add(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Take pieces in; give the sequences that are complete."""
        for piece in pieces:
            while len(piece.ids) >= self.limits.tokens or piece.loss > self.limits.loss_tokens:
                head, piece = piece.cut(self.limits.tokens, self.limits.loss_tokens)
                yield from divided([head], self.limits.tokens)
            if len(piece.ids):
                self.waiting.append(piece)
            if len(self.waiting) >= 2 * POOL:
                yield from self.fill(POOL)

    def fill(self, left: int = 0) -> Iterator[list[Piece]]:
        """Complete sequences until at most ``left`` pieces wait."""
        full = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        sizes = np.array([(len(p.ids), 1, p.loss) for p in self.waiting], float).reshape(-1, 3)
        there = np.ones(len(sizes), bool)
        while there.sum() > left:
            room, sequence = full.copy(), []
            while room[0] and room[1] and there.any():
                fits = there & (sizes <= room).all(axis=1)
                if fits.any() and (room[1] > 1 or not (there & (sizes[:, 0] > room[0])).any()):
                    best = int(np.argmax(np.where(fits, (sizes / full) @ (room / full), -1)))
                    there[best], piece = False, self.waiting[best]
                else:
                    best = int(np.argmax(np.where(there, sizes[:, 0], -1)))
                    piece, rest = self.waiting[best].cut(int(room[0]), int(room[2]))
                    if not len(piece.ids):
                        break
                    self.waiting[best], sizes[best] = rest, (len(rest.ids), 1, rest.loss)
                    there[best] = len(rest.ids) > 0
                sequence.append(piece)
                room -= (len(piece.ids), 1, piece.loss)
            yield from divided(sequence, self.limits.tokens)
        self.waiting = [p for p, t in zip(self.waiting, there) if t]


def divided(sequence: list[Piece], full: int) -> Iterator[list[Piece]]:
    """The sequence itself if it is full; else parts with the powers of two that its length is the sum of."""
    left = sum(len(p.ids) for p in sequence)
    if left == full:
        yield sequence
        return
    rest = list(sequence)
    while left:
        size = 1 << (left.bit_length() - 1)
        left -= size
        part = []
        while size:
            head, tail = rest[0].cut(size)
            part.append(head)
            size -= len(head.ids)
            rest[:1] = [tail] if len(tail.ids) else []
        yield part


class Encoder:
    """Token ids of texts; remembers the ids of words.

    A text of ASCII and Latin-1 letters is divided into words the way the tokenizer itself divides it,
    and the tokenizer's model encodes each word once. The different words of many texts are looked up
    together, and Arrow puts their ids in the place of the words. Any other text is encoded whole.
    """

    plain = re.compile("[\t\n\r -~À-ÖØ-öø-ÿ]*")
    words = re.compile("[a-zß-öø-ÿ]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^\\sa-z0-9ß-öø-ÿ]+")

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.byte_letters = {c: spell(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def forget(self) -> None:
        self.known = {}
        self.chars = 0

    def learn(self, word: str) -> bytes:
        """Encode a new word."""
        ids = [t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.byte_letters))]
        self.known[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        self.chars += len(word)
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.chars > CACHED_CHARS:
            self.forget()
        split = [self.words.findall(t.lower()) if "<|" not in t and self.plain.fullmatch(t) else None for t in texts]
        words = pa.array([w for s in split if s for w in s], pa.large_string()).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = [ids or self.learn(w) for w, ids in zip(different, map(self.known.get, different))]
        starts = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.LargeListArray.from_arrays(starts, np.frombuffer(b"".join(found), "<u4")).take(words.indices)
        cuts = ids.offsets.to_numpy()[np.cumsum([0, *(len(s or ()) for s in split)])].tolist()
        ids, end = ids.values.to_numpy(), np.array([END_OF_DOCUMENT], "<u4")
        return [np.concatenate([ids[a:b], end]) if s is not None else
                np.array([*self.tokenizer.encode(t, add_special_tokens=False).ids, END_OF_DOCUMENT], "<u4")
                for s, t, a, b in zip(split, texts, cuts, cuts[1:])]


_encoders: dict[int, Encoder] = {}  # one for each worker and tokenizer: the tokenizer serves later tasks too


def encoder(definition: str) -> Encoder:
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def pack_documents(docs: DataFrame, tokenizer_file: str, limits: Limits = Limits(), prompt_chars: str | None = None) -> DataFrame:
    """One row for each piece of a document, with its place in a packed sequence.

    Each text is followed by one end id; all its ids bear loss, unless ``prompt_chars`` names a
    column with the length in characters of the prompt that each text begins with. A null text
    counts as empty (one end id), a null ``doc_id`` stays null, and repeated rows are packed as
    often as they come. An empty table gives no rows. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = encoder(shared.value), Packer(limits)
        encode = tokenizer.encode
        number = TaskContext.get().partitionId() << 33
        types = {"ids_crc32": pa.int64()}

        def rows(sequences: Iterable[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            out = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    out.append((p.key, p.start, len(p.ids), zlib.crc32(p.ids), p.total, number, offset, p.loss))
                    offset += len(p.ids)
                number += 1
            names = [c.split()[0] for c in PIECES.split(", ")]
            columns = zip(*out) if out else [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.int64())) for n, c in zip(names, columns)], names)

        def pieces(keys: list, texts: list[str], prompts: list) -> Iterator[Piece]:
            for key, text, prompt, ids in zip(keys, texts, prompts, encode(texts)):
                before = len(encode([text[:prompt]])[0]) - 1 if prompt else 0
                yield Piece(key, 0, ids, len(ids), before)

        for batch in batches:
            for k in range(0, batch.num_rows, 250):
                keys, texts, prompts = (c.to_pylist() for c in batch.slice(k, 250).columns)
                yield rows(packer.add(pieces(keys, [t or "" for t in texts], prompts)))
        yield rows(packer.fill())
        tokenizer.forget()  # the worker lives on; its memory is for other jobs now

    prompt = F.col(prompt_chars).cast("int") if prompt_chars else F.lit(0)
    return docs.select("doc_id", "text", prompt.alias("prompt")).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, cut wherever that fills a sequence."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file or default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
