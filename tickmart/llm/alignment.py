"""Cross-tokenizer alignment: which tokens of one tokenizer stand for which of another.

The first tokenizer is byte-level BPE (``tokenizers``), the second BPE with byte fallback
(``sentencepiece``). Both encode a text with one space in front. The decoded bytes of the tokens
spell the text, so their lengths tell where each token ends, also inside a character. Where tokens
of both sides end together, a group ends; two tokens are linked if their bytes overlap.

Neither tokenizer merges across the space in front of a word, so texts are aligned word by word,
and a worker remembers the words it has aligned.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.common import saved
from tickmart.sources.tables import read_table

#: Characters of words whose alignment a worker keeps; beyond that it starts afresh.
CACHED_CHARS = 6_000_000
#: New words that the second tokenizer gets as one text: its time for a character grows with the text.
WORDS_AT_ONCE = 50
#: Bytes of texts that are aligned together.
BYTES_AT_ONCE = 2_000_000
#: Most pairs of ids whose corpus-wide counts are sent to every executor at once.
BLOCK_PAIRS = 1_500_000
ALIGNED = "groups string, n_a bigint, n_b bigint, n_groups bigint, pairs array<bigint>, times array<int>"


def byte_alphabet() -> dict[str, int]:
    """The character that byte-level BPE writes for each byte: printable Latin-1 stands for itself."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Aligns the tokens of texts; remembers the links of words.

    A link is a 64-bit number: the pair of ids, then one bit for each side that tells whether its
    token ends there. A group ends where both do, so the links of a word tell all about its alignment.
    """

    other_space = re.compile(r"[^\S \n]")

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        letters, vocabulary = byte_alphabet(), self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters[c] for c in token) if set(token) <= letters.keys() else token.encode()
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.b_size = self.b.get_piece_size()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b_size)))]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, spelled))) for spelled in (self.a_bytes, self.b_bytes))
        # words can be taken one by one if no piece has a space or a new line after another character
        self.by_word = not any(re.search(r".( |\n)", b.decode("utf-8", "replace").lstrip(" "), re.S) for b in self.b_bytes)
        self.names = pa.array([f"{i}{mark}" for i in range(max(len(self.a_bytes), self.b_size)) for mark in ",|;"], pa.large_string())
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def tokens(self, *texts: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of both sides, and the byte at which each token ends; None if either side does not spell the texts.

        Several texts count as one that may be cut between them.
        """
        text = "".join(texts)
        whole = text.encode("utf-8", "surrogatepass")
        a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = list(chain.from_iterable(self.b.encode(t[1:]) for t in texts))
        sides = []
        for ids, spelled, lengths in (a, self.a_bytes, self.a_lengths), (b, self.b_bytes, self.b_lengths):
            if b"".join(map(spelled.__getitem__, ids)) != whole:
                return None
            ids = np.array(ids)
            sides += ids, np.cumsum(lengths[ids])
        return tuple(sides)

    def align(self, texts: list[str], words: list[str]) -> list[bytes] | None:
        """The links of each of the ``words`` that ``texts`` consist of; None if either side does not spell them."""
        found = self.tokens(*texts)
        if found is None:
            return None
        a, a_ends, b, b_ends = found
        ending = np.zeros(a_ends[-1] + 1, "u1")
        ending[a_ends] = 2
        ending[b_ends] += 1
        ends = np.flatnonzero(ending)  # between two of these lies one link
        ending = ending[ends].astype("<i8")
        a_ended, b_ended = ending >> 1, ending & 1
        links = (a[np.cumsum(a_ended) - a_ended] * self.b_size + b[np.cumsum(b_ended) - b_ended] << 2 | ending).tobytes()
        cuts = np.cumsum([len(w) if w.isascii() else len(w.encode("utf-8", "surrogatepass")) for w in words])
        cuts = (8 * np.searchsorted(ends, cuts, "right")).tolist()
        return [links[i:j] for i, j in zip([0, *cuts], cuts)]

    def learn(self, words: list[str]) -> None:
        """Align new words, all at once if both tokenizers spell them; others have no links."""
        parts = [[" x", *words[k:k + WORDS_AT_ONCE]] for k in range(0, len(words), WORDS_AT_ONCE)]
        together = list(chain.from_iterable(parts))
        links = self.align(list(map("".join, parts)), together)
        if links:
            self.known.update(zip(together, links))
        elif len(words) > 1:
            self.learn(words[:len(words) // 2])
            self.learn(words[len(words) // 2:])
        else:
            self.known[words[0]] = b""

    def look_up(self, words: list[str], whole: set[str]) -> list[bytes]:
        """The links of different words; those in ``whole`` are texts, which are aligned alone and not kept."""
        if self.chars > CACHED_CHARS:
            self.known.clear()
            self.chars = 0
        found = list(map(self.known.get, words))
        missing = [k for k, links in enumerate(found) if links is None]
        new = [words[k] for k in missing if words[k] not in whole]
        self.chars += sum(map(len, new))
        if new:
            self.learn(new)
        for k in missing:
            w = words[k]
            found[k] = (self.align([w], [w]) or [b""])[0] if w in whole else self.known[w]
        return found

    def groups(self, links: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The groups of words as text, each followed by a semicolon; ``starts`` tells where the links of a word begin."""
        pairs, a_ended, b_ended = links >> 2, links >> 1 & 1, links & 1
        both = a_ended & b_ended
        a_count, b_count, group, last = np.cumsum(a_ended), np.cumsum(b_ended), np.cumsum(both) - both, np.flatnonzero(both)
        a, b = np.flatnonzero(a_ended), np.flatnonzero(b_ended)
        # a token comes after those of its side before it, and those of the other side in earlier groups or, for b, its own
        marked = np.empty(len(a) + len(b), "<i8")
        marked[a_count[a] - 1 + np.append(0, b_count[last])[group[a]]] = pairs[a] // self.b_size * 3 + both[a]
        marked[b_count[b] - 1 + a_count[last][group[b]]] = pairs[b] % self.b_size * 3 + 2 * both[b]
        return joined(self.names.take(pa.array(marked)), np.append(0, a_count + b_count)[starts])

    def documents(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of ``ALIGNED`` for texts."""
        spaced = [" " + t if t else "" for t in texts]
        # white space at the end belongs to the last word, which then is aligned with the whole text
        alone = [k for k, t in enumerate(texts) if t and (not self.by_word or t[-1].isspace() or self.other_space.search(t))]
        encoded = [t.encode() for t in spaced]
        at = np.cumsum([0, *map(len, encoded)])
        data = b"".join(encoded)
        letters = np.frombuffer(data, "u1")
        space = (letters == 32) | (letters == 10)
        begins = space & ~np.append(False, space)[:-1]
        for k in alone:
            begins[at[k]:at[k + 1]] = False
        begins[at[:-1][np.diff(at) > 0]] = True
        begins = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, len(data))), pa.py_buffer(data)).dictionary_encode()

        found = self.look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist(), {spaced[k] for k in alone})
        starts = np.cumsum([0, *map(len, found)]) // 8
        links = np.frombuffer(b"".join(found), "<i8")
        word, first = words.indices.to_numpy(), np.searchsorted(begins, at)
        missing = sums(np.diff(starts)[word] == 0, first) > 0  # a text with such a word has no tokens
        if missing.any():
            sizes = np.diff(first)
            word, first = word[np.repeat(~missing, sizes)], np.cumsum(np.append(0, np.where(missing, 0, sizes)))

        groups = joined(self.groups(links, starts).take(pa.array(word)), first)
        linked = pa.LargeListArray.from_arrays(starts, links).take(pa.array(word))
        first = linked.offsets.to_numpy()[first]
        links = linked.values.to_numpy()
        counts = [sums(ended, first) for ended in (links >> 1 & 1, links & 1, links & 3 == 3)]
        span = len(self.a_bytes) * self.b_size  # more than any pair, so that one sort serves all texts
        before = np.arange(len(texts) + 1) * span
        pairs = np.sort((links >> 2) + np.repeat(before[:-1], np.diff(first)))
        different = np.flatnonzero(np.diff(pairs, prepend=-1))
        times = np.diff(different, append=len(pairs))
        pairs = pairs[different]
        first = np.searchsorted(pairs, before)
        pairs -= np.repeat(before[:-1], np.diff(first))
        return [pc.ascii_rtrim(groups.cast(pa.string()), ";"), *map(pa.array, counts),
                *(pa.ListArray.from_arrays(first.astype("i4"), pa.array(v)) for v in (pairs, times.astype("i4")))]


def joined(strings: pa.Array, starts: np.ndarray) -> pa.Array:
    """Neighbouring strings put together; ``starts`` tells where each new one begins, and the end."""
    _, offsets, data = strings.buffers()
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(np.frombuffer(offsets, "<i8")[starts]), data)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of neighbouring values; ``starts`` tells where those of each sum begin, and the end."""
    return np.diff(np.append(0, np.cumsum(values, dtype="i8"))[starts])


_aligners: dict[int, Aligner] = {}  # one for each worker and pair of tokenizers: its words serve later tasks too


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Each document's ``doc_id`` and alignment between two tokenizers, given by their definitions.

    ``groups`` lists the groups of ids, such as ``a1,a2|b1;a3|b2,b3``; ``pairs`` has the different
    linked pairs of ids as ``a * (size of the second vocabulary) + b``, and ``times`` how often each
    is linked. A text that is null or empty, or that either tokenizer does not give back byte by
    byte, has no tokens. Repeated rows and null ids stay rows of their own; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(shared.value[0].encode(), zlib.crc32(shared.value[1]))
        if key not in _aligners:
            _aligners[key] = Aligner(*shared.value)
        align = _aligners[key].documents
        names = ["doc_id", *(c.split()[0] for c in ALIGNED.split(", "))]
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype="i8")
            cuts = [0, *(np.flatnonzero(np.diff(size // BYTES_AT_ONCE)) + 1).tolist(), batch.num_rows]
            for i, j in zip(cuts, cuts[1:]):
                part = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([part.column(0), *align(part.column(1).to_pylist())], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {ALIGNED}")


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``pair``, ``documents`` that hold it linked, and ``best``: no pair of its first id has more."""
    spark = aligned.sparkSession
    counts = saved(spark, aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pairs")
    first = F.floor(F.col("pair") / F.lit(b_size)).alias("first")
    most = counts.groupBy(first).agg(F.max("documents").alias("most"))
    return saved(spark, counts.select("*", first).join(most, "first").select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "pair-counts")


def link_statistics(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``row``, ``n_best`` and ``count_sum`` of each row of ``aligned`` that has links.

    The counts are looked up in blocks of bounded size, so no link is shuffled and no executor
    holds more than one block at a time.
    """
    blocks = max(1, -(-counts.count() // BLOCK_PAIRS))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    parts = []
    for k in range(blocks):
        block = F.broadcast(counts.where(F.pmod("pair", F.lit(blocks)) == k))
        parts.append(links.where(F.pmod("pairs", F.lit(blocks)) == k).join(block, F.col("pairs") == F.col("pair")).groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("documents") * F.col("times")).alias("count_sum")))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")) if blocks > 1 else whole


def aligned_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two public vocabularies align in each document, and how usual its links are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        byte_level = f.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(read_table(spark, root, "documents"), byte_level, pieces)
    aligned = saved(spark, aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
        F.aggregate("times", F.lit(0).cast("bigint"), lambda s, n: s + n).alias("n_links"),
        digest.alias("groups_sha256"), "pairs", "times"), "aligned")
    from sentencepiece import SentencePieceProcessor

    counts = pair_counts(aligned, SentencePieceProcessor(model_proto=pieces).get_piece_size())
    found = aligned.drop("pairs", "times").join(link_statistics(aligned, counts), "row", "left")
    none = F.lit(0).cast("bigint")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
                        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
