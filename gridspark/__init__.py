"""gridspark: a Spark-native analytics library for football player data.

It curates weekly player feeds, reconciles player identities across sources,
estimates receiving efficiency per route from play-by-play and snap shares,
and turns season projections into age-adjusted, replacement-relative auction
prices that sum to a fixed budget. Every operator is a function from
DataFrames to DataFrames built from Spark's own expressions.
"""

__all__ = ["settings"]
