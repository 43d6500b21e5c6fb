"""tickmart: Spark-native analytics for intraday price bars.

Landed 5-minute OHLCV loads become a keyed raw bar table, staged bars, daily bars,
technical indicators and a per-day feature table; portfolio, watchlist, data-quality,
catalog and streaming jobs sit on top. Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions.
"""

__version__ = "0.1.0"
