"""Comparing all members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(members: DataFrame, id_col: str, count_col: str, block_size: int) -> DataFrame:
    """Deal each group into blocks and repeat its rows for every pair of blocks.

    ``count_col`` has the size of a row's group.  Grouping the result by the
    group's key with ``block_a`` and ``block_b`` brings every two members
    together, about two blocks of rows at a time; ``block`` is a row's own
    block.  Groups of up to ``block_size`` rows stay whole.
    """
    blocks = F.ceil(F.col(count_col) / block_size).cast("int")
    return (
        members.withColumn("block", F.pmod(F.xxhash64(id_col), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("block_a", F.least("block", "other"))
        .withColumn("block_b", F.greatest("block", "other"))
        .drop("other")
    )
