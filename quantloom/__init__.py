"""quantloom: daily market-signal analytics on Apache Spark.

Price bars, rate and macro series and news search results go in; technical
indicators, macro surprises, news sentiment, an aligned feature table, model
ensembles, explained daily signals and walk-forward evaluation reports come out.
Every operator is a ``DataFrame -> DataFrame`` function keyed by instrument and
evaluated for every date, so one instrument's latest row is just a filter.
"""

__version__ = "0.1.0"
