"""Text built for the analyst assistant: per-symbol recent context and full prompts.

The context of a symbol is assembled from its k latest feature rows with
``collect_list`` over at most k structs per symbol, so no group grows with the data.
Number formats follow ``printf``: correctly rounded from the binary value, ties to even,
NULL printed as ``nan``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmart.functions.text import fixed_text
from tickmart.operators.analysis import recent_feature_rows

# The fixed analyst preamble that opens every prompt (text as given to the model).
ANALYST_PREAMBLE = """You are an expert stock market analyst with deep knowledge of technical analysis, fundamental analysis, and market psychology.

You have access to real-time stock data including:
- Price data (open, high, low, close, volume)
- Technical indicators (RSI, MACD, Bollinger Bands, EMAs, Stochastic)
- Daily returns and market analysis

When analyzing stocks, consider:
- Technical signals and chart patterns
- Risk management and position sizing
- Market trends and sector analysis
- Fundamental factors when relevant

Provide clear, actionable insights based on the data available. Be honest about limitations and uncertainties in the market.

"""


def context_line():
    """'Date: d, Close: $c, Return: r%, [RSI: x, ][BB Position: y, ]\\n' for one row."""
    return F.concat(
        F.lit("Date: "),
        F.date_format("trade_date", "yyyy-MM-dd"),
        F.lit(", Close: $"),
        fixed_text("daily_close", 2),
        F.lit(", Return: "),
        fixed_text("daily_return_pct", 2),
        F.lit("%, "),
        F.when(F.col("rsi_14").isNotNull(), F.concat(F.lit("RSI: "), fixed_text("rsi_14", 1), F.lit(", "))).otherwise(F.lit("")),
        F.when(
            F.col("bb_position").isNotNull(),
            F.concat(F.lit("BB Position: "), fixed_text("bb_position", 2), F.lit(", ")),
        ).otherwise(F.lit("")),
        F.lit("\n"),
    )


def symbol_contexts(features: DataFrame, k: int = 10) -> DataFrame:
    """One row per symbol with feature rows: ``context`` = header + k lines, newest first."""
    rows = recent_feature_rows(features, k).select("symbol", "rank", context_line().alias("line"))
    grouped = rows.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("rank", "line"))).alias("_lines"))
    body = F.array_join(F.transform("_lines", lambda x: x["line"]), "")
    return grouped.select("symbol", F.concat(F.lit("Recent data for "), F.col("symbol"), F.lit(":\n"), body).alias("context"))


def analyst_prompts(questions: DataFrame, features: DataFrame, preamble: str = ANALYST_PREAMBLE,
                    k: int = 10) -> DataFrame:
    """Full prompt per question: preamble, optional symbol context, question, 'Analysis:'."""
    ctx = symbol_contexts(features, k)
    q = questions.join(ctx, "symbol", "left")
    context = F.coalesce(F.col("context"), F.concat(F.lit("No data available for "), F.col("symbol")))
    block = F.when(
        F.col("symbol").isNotNull(),
        F.concat(F.lit("\nContext for "), F.col("symbol"), F.lit(":\n"), context, F.lit("\n")),
    ).otherwise(F.lit(""))
    prompt = F.concat(F.lit(preamble), block, F.lit("\nUser Question: "), F.col("question"), F.lit("\n\nAnalysis:"))
    return q.select("question_id", "symbol", prompt.alias("prompt"))
