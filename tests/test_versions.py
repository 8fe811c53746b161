"""Lake versions and the layout that lets filters skip files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickwise.plans.versions import cluster_to_version, compact_to_version, latest_version
from clickwise.schema import PARTITION_COLUMNS
from clickwise.session import scratch_dir
from clickwise.sources.lake import lake_paths, read_lake


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def a_few_days(lake):
    return lake.where("day IS NULL OR day < 3")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_filters_open_few_files_of_a_day(spark, data_root, folder):
    lake, root = a_few_days(read_lake(spark, lake_paths(str(data_root / folder)))), scratch_dir(spark, "clustered")
    cluster_to_version(lake, root, rows_per_file=5)
    found = latest_version(spark, root)
    assert same_rows(found, lake)
    files = found.withColumn("file", F.input_file_name()).groupBy(*PARTITION_COLUMNS, "file").agg(
        *[f(c).alias(f"{n}_{c}") for c in ("campaign", "guid") for n, f in (("low", F.min), ("high", F.max))]).collect()
    days = {}
    for r in files:
        days.setdefault((r.year, r.month, r.day), []).append(r)
    large = [d for d in days.values() if len(d) >= 9]
    assert large
    for name in ("campaign", "guid"):
        opened = [sum(r[f"low_{name}"] is not None and r[f"low_{name}"] <= value <= r[f"high_{name}"] for r in d) / len(d)
                  for d in large for value in {r[f"low_{name}"] for r in d} - {None}]
        assert sum(opened) / len(opened) < 0.6
    cluster_to_version(found, root, rows_per_file=5)
    assert same_rows(latest_version(spark, root), lake)


def test_readers_take_complete_versions_only(spark, sf_small):
    lake, root = a_few_days(read_lake(spark, lake_paths(sf_small))), scratch_dir(spark, "versions")
    with pytest.raises(FileNotFoundError):
        latest_version(spark, root)
    compact_to_version(lake, root)
    reader = latest_version(spark, root)
    lake.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(*PARTITION_COLUMNS).parquet(f"{root}/{10**19}")
    assert same_rows(latest_version(spark, root), lake)
    compact_to_version(latest_version(spark, root).where("campaign IS NOT NULL"), root)
    assert same_rows(reader, lake) and same_rows(latest_version(spark, root), lake.where("campaign IS NOT NULL"))
    files = latest_version(spark, root).withColumn("file", F.input_file_name()).groupBy(*PARTITION_COLUMNS).agg(F.count_distinct("file").alias("n"))
    assert files.where("n > 1").isEmpty()
