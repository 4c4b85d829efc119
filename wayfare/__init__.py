"""wayfare: user-behaviour features and purchase-propensity modelling on Spark.

Subpackages: ``sources`` (declared schemas, Parquet/CSV/JDBC I/O),
``functions`` (column expressions), ``operators`` (DataFrame building
blocks), ``plans`` (jobs over a folder of raw tables) and ``streaming``
(bucketed state for Structured Streaming jobs).  Run ``python -m wayfare``
for the list of jobs.
"""
