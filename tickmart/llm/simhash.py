"""SimHash near-duplicates by multi-index hashing.

A document's fingerprint holds, bit by bit, what most hashes of its word shingles have there.
Texts that share most shingles get fingerprints that differ in few bits. To find all pairs
within ``max_bits`` bits, fingerprints are cut into segments. If two differ in at most
``max_bits`` bits, then in some segment they differ in no more bits than that segment's radius
(the radii plus one sum to more than ``max_bits``). So each segment value is stored in a table,
each fingerprint asks the table for all values within the radius, and the whole distance of
what it finds is checked.

Equal fingerprints are merged before the search. Inside a bucket of the table, links are
reduced to a spanning forest at once, so a large group of near copies gives a row for each
member and not for each pair. Buckets with very many fingerprints are divided among tasks.
Groups are then joined up by passing the smallest id along the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.common import saved, small_side
from tickmart.sources.tables import read_table

#: For each value of a byte, its eight bits, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: Most fingerprints of one bucket that a task compares with others at once.
BLOCK = 20_000
#: Pairs compared at once, which bounds memory.
PAIRS = 2_000_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text, repeats included; 0 without words.

    A-Z count as lower case; words are divided by ASCII white space.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(words) - shingle + 1)]
    ends = ends[min(shingle, len(words)) - 1:]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())]
    parts = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    ones = (np.bincount(parts.ravel(), minlength=2048).reshape(8, 256)[:, :, None] * BYTE_BITS).sum(axis=1)
    return int(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fp`` (the 64 bits as a signed number) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = [fingerprint(t.as_py(), shingle) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp bigint")


def segments(max_bits: int, count: int) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) of each segment; the radii plus one sum to ``max_bits`` + 1."""
    radii = [(max_bits + 1) // count - 1 + (i < (max_bits + 1) % count) for i in range(count)]
    edges = [round(64 * i / count) for i in range(count + 1)]
    return [(a, b - a, r) for a, b, r in zip(edges, edges[1:], radii) if r >= 0]


def ball(width: int, radius: int) -> list[int]:
    """All bit masks of a width with at most ``radius`` bits set."""
    masks = [0]
    for _ in range(radius):
        masks = sorted({m | 1 << i for m in masks for i in range(width)} | set(masks))
    return masks


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its group) that join the same groups as the links a-b."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            keep = label != np.arange(len(nodes))
            return nodes[keep], nodes[label[keep]]
        label = new


def links_in_buckets(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within ``max_bits`` bits between the stored and the asking fingerprints of each bucket.

    Rows (bucket, asks, fp) come sorted by bucket and asks, so that a bucket's stored
    fingerprints come first.
    """
    bucket, stored = None, np.empty(0, np.int64)

    def links(bounds: np.ndarray, table: np.ndarray, asking: np.ndarray) -> Iterator[pa.RecordBatch]:
        """bounds: for each asking fingerprint, the first and last of its candidates in ``table``."""
        sizes = bounds[:, 1] - bounds[:, 0]
        done = np.cumsum(sizes)
        first = 0
        while first < len(asking):
            last = max(first + 1, int(np.searchsorted(done, (done[first - 1] if first else 0) + PAIRS, "right")))
            n = sizes[first:last]
            left = np.repeat(asking[first:last], n)
            right = table[np.repeat(bounds[first:last, 0] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            near = (np.bitwise_count((left ^ right).view(np.uint64)) <= max_bits) & (left != right)
            if near.any():
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest(left[near], right[near])], ["a", "b"])
            first = last

    for b in batches:
        keys, asks, fp = (b.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        if not len(keys):
            continue
        if keys[0] != bucket:
            stored = stored[:0]
        # the stored rows of the bucket that the last batch ended in come first
        keys = np.concatenate([np.full(len(stored), keys[0]), keys])
        asks, fp = np.concatenate([np.zeros(len(stored), asks.dtype), asks]), np.concatenate([stored, fp])
        table, table_keys, probing = fp[asks == 0], keys[asks == 0], asks == 1
        bounds = np.stack([np.searchsorted(table_keys, keys[probing], side) for side in ("left", "right")], axis=1)
        yield from links(bounds, table, fp[probing])
        bucket = keys[-1]
        stored = table[table_keys == bucket]


def near_links(prints: DataFrame, max_bits: int, segment_count: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_bits`` bits."""
    spark = prints.sparkSession
    parts = segments(max_bits, segment_count)

    def bucket(i: int, mask: int = 0) -> F.Column:
        first, width, _ = parts[i]
        value = F.shiftrightunsigned("fp", first).bitwiseAND((1 << width) - 1)
        return value.bitwiseXOR(F.lit(mask)).bitwiseOR(F.lit(i << 56))

    stored = prints.select("fp", F.explode(F.array(*(bucket(i) for i in range(len(parts))))).alias("bucket"))
    asking = prints.select("fp", F.explode(F.array(*(
        bucket(i, m) for i, (_, width, radius) in enumerate(parts) for m in ball(width, radius)))).alias("bucket"))
    # the table of large buckets has at most 1 / BLOCK of the rows
    large = saved(spark, stored.groupBy("bucket").count().where(F.col("count") > BLOCK)
                  .select("bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "large-buckets")
    if large.isEmpty():
        stored, asking = (x.select("bucket", "fp", F.lit(0).alias("block")) for x in (stored, asking))
    else:
        blocks = F.coalesce("blocks", F.lit(1))
        stored = stored.join(small_side(large), "bucket", "left").select("bucket", "fp", F.pmod(F.hash("fp"), blocks).alias("block"))
        asking = asking.join(small_side(large), "bucket", "left").select("bucket", "fp", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    rows = stored.withColumn("asks", F.lit(0)).unionByName(asking.withColumn("asks", F.lit(1)))
    key = F.when(F.col("block") == 0, F.col("bucket")).otherwise(F.xxhash64("bucket", "block")).alias("key")
    return (rows.select(key, "asks", "fp").repartition("key").sortWithinPartitions("key", "asks")
            .mapInArrow(lambda it: links_in_buckets(it, max_bits), "a bigint, b bigint").distinct())


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """For every ``node`` of the links (a, b), the smallest node it is connected with (``root``).

    Each round gives a node the smallest root among its own and its neighbours', and then the
    root of that root, so the rounds grow with the logarithm of a chain's length.
    """
    both = saved(spark, links.union(links.select("b", "a")).toDF("node", "other").distinct(), "links")
    roots = saved(spark, both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "roots")
    while True:
        heard = both.join(roots.withColumnRenamed("node", "other"), "other").select("node", "root")
        nearest = roots.union(heard).groupBy("node").agg(F.min("root").alias("root"))
        nearest = saved(spark, nearest, "roots")
        jump = nearest.select(F.col("node").alias("root"), F.col("root").alias("further"))
        new = saved(spark, nearest.join(jump, "root").select("node", F.col("further").alias("root")), "roots")
        if new.exceptAll(roots).isEmpty():
            return new
        roots = new


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, max_bits: int = 3, segment_count: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that a document is connected with by links of
    at most ``max_bits`` differing bits. Null and empty texts have fingerprint zero and are
    linked like any other. A null ``doc_id`` keeps its row but names no group, unless all
    documents of a group lack one (then null). Repeated rows stay. An empty table gives no
    rows. Three segments suit up to some ten million different fingerprints; with more, two
    segments keep the buckets small, at more lookups for each.
    """
    spark = docs.sparkSession
    prints = saved(spark, fingerprints(docs, shingle), "fingerprints")
    unique = saved(spark, prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "unique-fingerprints")
    links = saved(spark, near_links(unique.select("fp"), max_bits, segment_count), "near-links")
    roots = smallest_reachable(spark, links).toDF("fp", "root")
    linked = unique.join(roots, "fp")
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = saved(spark, linked.join(smallest, "root").select("fp", "component_id"), "components")
    groups = unique.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicate_groups(read_table(spark, root, "documents"), shingle=4, max_bits=4)
