"""candlewick: technical-indicator features and next-day direction models on Spark.

The library turns a panel of daily price bars (many symbols, each an ordered
series) or raw trade prints into technical indicators (moving averages, RSI,
MACD, Bollinger bands, percent change), a forward-looking up/down label, and
a gradient-boosted direction model that answers "up or down on this date?"
requests in batch or as a stream.

Every step is a Spark DataFrame plan: windows partitioned by symbol, hash
aggregates with map-side combine, and joins whose broadcast sides have a
checked size.  Nothing is collected to the driver except model parameters,
tuning metrics and a handful of scalar statistics.
"""

__version__ = "0.1.0"
