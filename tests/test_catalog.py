"""The session-catalog inventory and the materialization sinks."""

from __future__ import annotations

from pyspark.sql import functions as F
from tallyguard.sources.sinks import cluster_rows, materialize_table, write_version


def test_clustered_table_holds_narrow_key_ranges(spark, tmp_path):
    df = spark.range(10_000).select((F.col("id") % 97).cast("string").alias("cluster_field"), "id")
    materialize_table(df, "clustered_probe", cluster_by=["cluster_field"], path=str(tmp_path / "clustered"), files=8)
    back = spark.table("clustered_probe")
    assert back.count() == 10_000
    per_file = back.groupBy(F.input_file_name()).agg(F.countDistinct("cluster_field").alias("keys")).collect()
    assert len(per_file) > 1 and max(r["keys"] for r in per_file) < 97
    sorted_rows = cluster_rows(df, ["cluster_field"], 4).rdd.glom().map(lambda part: [r[0] for r in part]).collect()
    assert all(part == sorted(part) for part in sorted_rows)


def test_versioned_write_switches_the_view_after_writing(spark):
    first = write_version(spark.range(2), "probe/versions", "probe_schema.latest")
    assert spark.table("probe_schema.latest").count() == 2
    second = write_version(spark.range(5), "probe/versions", "probe_schema.latest")
    assert first != second
    assert spark.table("probe_schema.latest").count() == 5
    assert spark.read.parquet(first).count() == 2


def test_labelled_jobs_tag_and_untag(spark):
    from tallyguard.session import labelled_jobs

    with labelled_jobs(spark, "core_member_events") as tags:
        assert set(tags) <= spark.getTags()
        assert "additional_info=core_member_events" in spark.getTags()
    assert not set(tags) & spark.getTags()
    with labelled_jobs(spark) as tags:
        assert "node_id=internal" in spark.getTags()


def test_clustered_rows_split_a_frequent_key(spark):
    from pyspark.sql import functions as F

    from tallyguard.sources.sinks import cluster_rows

    df = spark.range(4000).select(F.lit("north").alias("region"), "id")
    sizes = cluster_rows(df, ["region"], 8).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 1000


def test_an_empty_owner_id_matches_an_owner_without_bytes(spark):
    from tallyguard.operators.table_functions import owner_filter

    df = spark.createDataFrame([(1, bytearray()), (2, bytearray(b"a")), (3, None)], "id int, data_owner_id binary")
    assert [r["id"] for r in owner_filter(df, [""]).collect()] == [1]
