"""downfield: forecasting head-to-head games from play-by-play, as Spark jobs.

Subpackages: ``sources`` (feed schemas, readers, landing), ``operators``
(DataFrame-in, DataFrame-out building blocks), ``functions`` (column
expressions), ``plans`` (jobs over a folder of feed tables) and ``streaming``
(jobs that keep tables current from streams).
"""
