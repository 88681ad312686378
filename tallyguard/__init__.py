"""tallyguard: warehouse table monitoring and refresh control on Apache Spark.

The library summarizes tables into labelled cohort counters, keeps those
counters as a type-2 history, checks them for drift between runs, publishes
table functions, reconciles the warehouse catalog with the declared project,
and turns change messages and the run log into refresh decisions.  Every
operator is a function from DataFrames to a DataFrame; jobs in
``tallyguard.plans`` wire them to sources and sinks.
"""

__all__ = ["session"]
