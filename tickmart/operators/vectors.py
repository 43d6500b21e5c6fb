"""Search over dense vectors: for every stored embedding, the most similar others, found exactly.

The vectors are dealt into blocks of bounded size. Every pair of blocks is one matrix product that
serves both blocks, and only the best ``k`` of each row leave it. A task holds two blocks and a slice
of their product, however large the table is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, on average, and the most numbers that they may have together.
BLOCK, BLOCK_VALUES = 16_384, 1 << 23
#: Rows of a product that are held at a time.
SLICE = 128
#: Possible matches, at least, that give a lower bound for the best ones of a vector.
SAMPLE = 2048
#: Similarities that differ by less are ties.
TIE = 1e-9


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding``, where both are there, all elements are finite and one isn't 0."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def best_of_product(ids: np.ndarray, units: np.ndarray, to_ids: np.ndarray, to_units: np.ndarray, k: int) -> list[tuple]:
    """``(ids, matching ids, similarities)`` of the ``k`` best matches of each row of ``units``, in pieces.

    The ``k``-th best score among some of the matches is a lower bound for the ``k`` best of all. Few
    matches reach it, and only these are put in order.
    """
    order = np.argsort(to_ids, kind="stable")
    step = max(1, len(order) // max(SAMPLE, 2 * k))
    places = np.concatenate([np.arange(i, len(order), step) for i in range(step)])  # an even sample comes first
    some = len(order[::step])
    to_ids, to_units = to_ids[order[places]], to_units[order[places]]
    earlier = 1 - (places + 1) / (len(order) + 1)  # of equal similarities, the smaller id wins
    found = []
    for start in range(0, len(ids), SLICE):
        own = ids[start:start + SLICE]
        similarity = (units[start:start + SLICE] / TIE) @ to_units.T  # in units of TIE
        score = np.rint(similarity)
        score += earlier
        least = np.full((len(own), 1), -np.inf)
        if k <= some:
            sample = np.where(own[:, None] == to_ids[:some], -np.inf, score[:, :some])
            least = np.partition(sample, -k, axis=1)[:, -k, None]
        rows, columns = np.divmod(np.flatnonzero(score >= least), len(to_ids))
        others = own[rows] != to_ids[columns]
        rows, columns = rows[others], columns[others]
        best = np.lexsort((-score[rows, columns], rows))
        best = best[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        rows, columns = rows[best], columns[best]
        found.append((own[rows], to_ids[columns], np.clip(similarity[rows, columns] * TIE, -1.0, 1.0)))
    return found


def similar_vectors(embeddings: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """For every vector, the ``k`` others of its length with the greatest cosine similarity.

    ``embeddings`` has ``vec_id`` (different in each row) and ``embedding``. Rows whose embedding is
    null, holds a null, NaN or infinite element, or is all zeros are neither searched for nor found.
    Ties go to the smaller ``vec_id``; a vector with fewer than ``k`` others gets all of them.

    Work grows with the square of the number of vectors, as an exact search over vectors without
    structure must; what is shuffled grows with the number of vectors times the number of blocks.
    """
    vectors = usable_vectors(embeddings)
    total, longest = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks = max(1, -(-total // max(1, min(block, BLOCK_VALUES // (longest or 1)))))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = vectors.select("vec_id", "embedding", F.size("embedding").alias("length"), own.alias("own"), other.alias("other"))
    pairs = dealt.select("vec_id", "embedding", "length", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        values = table["embedding"].combine_chunks()
        units = values.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(float)
        units = units / np.abs(units).max(axis=1, keepdims=True)  # squares of the largest doubles would overflow
        units /= np.sqrt((units ** 2).sum(axis=1, keepdims=True))
        first = table["own"].to_numpy() == table["a"][0].as_py()
        if first.all() and table["a"][0] == table["b"][0]:
            found = best_of_product(ids, units, ids, units, k)
        else:
            one, two = (ids[first], units[first]), (ids[~first], units[~first])
            found = best_of_product(*one, *two, k) + best_of_product(*two, *one, k) if len(one[0]) and len(two[0]) else []
        columns = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, t) for t in (np.int64, np.int64, float))
        return pa.table(dict(zip(("vec_id", "match_id", "similarity"), columns)))

    found = pairs.groupBy("length", "a", "b").applyInArrow(compare, "vec_id bigint, match_id bigint, similarity double")
    ranked = Window.partitionBy("vec_id").orderBy(F.desc(F.rint(F.col("similarity") / TIE)), "match_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("vec_id", "rank", "match_id", "similarity")
