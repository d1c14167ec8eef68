"""barcast: daily price-bar analytics on Spark.

Lands delivered open/high/low/close/volume bar files, deduplicates them by first
arrival, derives technical features (moving averages, pivot levels, a volume ratio,
the daily range and a seven-bar-ahead label), joins them to a published technical
layer, and trains and scores one random-forest model per series.
"""

__version__ = "0.1.0"
