"""pipwise: market time-series analytics on Spark.

Turns stored bars, broker tick messages and order logs into clean bars,
current-state tables, 58 technical indicators, normalised feature sets,
model scores and strategy backtests, for all instruments at once.

Modules
-------
sources      readers that type the raw tables, and sinks (CSV, archive, append)
functions    column helpers and the sequenced layout used by every ordered job
operators    DataFrame -> DataFrame operators (bars, indicators, features,
             strategy, market state, orders, instruments, models)
plans        end-to-end jobs over a folder of tables, one per named query
streaming    Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
