"""Past market setups that are most like today's: exact nearest neighbours of indicator values.

Space is cut into cells. From the cells' counts and bounds alone, each query learns a radius that is
sure to hold k neighbours; only points in cells that this radius touches are compared with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.functions.numeric import nan_to_null

#: Cells for each unit of an indicator, and the least and greatest cell; values beyond share these,
#: so there are at most 25^4 cells, and far fewer with points in them.
CELLS, LEAST_CELL, GREATEST_CELL = 8, -8, 16
#: Distances that differ by less are ties.
TIE = 1e-9
AXES = ["x", "y", "z", "w"]


def market_points(features: DataFrame) -> DataFrame:
    """Feature rows as points, with the symbol's next return and whether there is a later row."""
    series = Window.partitionBy("symbol").orderBy("trade_date")
    scaled = [F.col("rsi_14") / 100.0, F.col("bb_position"), F.col("stoch_k") / 100.0, F.col("stoch_d") / 100.0]
    return features.select("symbol", "trade_date", *(nan_to_null(c).alias(a) for a, c in zip(AXES, scaled)),
                           F.lead("trade_date").over(series).isNotNull().alias("has_next"),
                           F.lead("daily_return_pct").over(series).alias("next_return_pct"))


def similar_setups(points: DataFrame, k: int = 10) -> DataFrame:
    """For each symbol's latest row, the ``k`` nearest rows that have a later row of their symbol.

    ``points`` comes from ``market_points`` and should be a stored table, for it is read three times.
    Rows that lack an indicator are left out. Ties go to the later date, then to the symbol that sorts
    first. Of candidates at the same point, only the first ``k`` in that order can be among the
    results, so a point that very many rows share costs no more than others.
    """
    complete = points.where(" and ".join(f"{a} is not null" for a in AXES))
    cell = F.concat_ws(",", *(F.greatest(F.lit(LEAST_CELL), F.least(F.lit(GREATEST_CELL), F.floor(F.col(a) * CELLS))) for a in AXES))
    same = Window.partitionBy(*AXES).orderBy(F.desc("trade_date"), "symbol")
    candidates = complete.where("has_next").withColumn("place", F.row_number().over(same)).where(F.col("place") <= k)
    candidates = candidates.select(F.col("symbol").alias("match_symbol"), F.col("trade_date").alias("match_date"), "next_return_pct",
                                   *(F.col(a).alias(f"to_{a}") for a in AXES), cell.alias("cell"))
    bounds = candidates.groupBy("cell").agg(F.count("*").alias("n"), *(F.min(f"to_{a}").alias(f"low_{a}") for a in AXES),
                                            *(F.max(f"to_{a}").alias(f"high_{a}") for a in AXES)).toPandas()
    shared = points.sparkSession.sparkContext.broadcast(
        (bounds["cell"].to_numpy(), bounds["n"].to_numpy(), *(bounds[[f"{side}_{a}" for a in AXES]].to_numpy(float) for side in ("low", "high"))))

    def near_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, counts, low, high = shared.value
        for batch in batches:
            at = np.stack([batch.column(a).to_numpy() for a in AXES], axis=1)
            rows, found = [], []
            for i, q in enumerate(at if len(cells) else []):
                nearest = np.sqrt((np.maximum(0, np.maximum(low - q, q - high)) ** 2).sum(axis=1))
                farthest = np.sqrt((np.maximum(abs(low - q), abs(high - q)) ** 2).sum(axis=1))
                order = np.argsort(farthest)
                enough = min(np.searchsorted(np.cumsum(counts[order]), k), len(order) - 1)
                touched = np.flatnonzero(nearest <= farthest[order[enough]] + 2 * TIE)
                rows += [i] * len(touched)
                found += cells[touched].tolist()
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(found, pa.string())], [*batch.schema.names, "cell"])

    latest = complete.where("not has_next").select("symbol", "trade_date", *AXES)
    queries = latest.mapInArrow(near_cells, "symbol string, trade_date date, " + ", ".join(f"{a} double" for a in AXES) + ", cell string")
    distance = F.sqrt(sum(F.pow(F.col(a) - F.col(f"to_{a}"), 2) for a in AXES))
    compared = queries.join(candidates, "cell").select("symbol", "trade_date", "match_symbol", "match_date", "next_return_pct", distance.alias("distance"))
    ranked = Window.partitionBy("symbol").orderBy(F.rint(F.col("distance") / TIE), F.desc("match_date"), "match_symbol")
    return compared.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "symbol", "trade_date", "rank", "match_symbol", "match_date", F.when(F.col("distance") < TIE, 0.0).otherwise(F.col("distance")).alias("distance"),
        "next_return_pct")
