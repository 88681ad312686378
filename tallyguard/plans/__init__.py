"""Jobs: operators wired to the monitored tables, each a function of (spark, data folder).

Every job reads its inputs from a data folder holding one Parquet dataset per
relation, works in UTC and returns a DataFrame.  Jobs that persist results
write below the session's shared work folder (``spark.checkpoint.dir``).
"""
