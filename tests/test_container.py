"""The document container: layout by partition key, pruned reads, snapshots."""

from __future__ import annotations

import os

import pytest

from vertexflow.sources.container import (
    append_documents,
    create_container,
    open_container,
    read_documents,
    read_partition,
    write_snapshot,
)


@pytest.fixture()
def docs_df(spark):
    rows = [(f"v{i}", "Kalo Mirensa" if i % 3 == 0 else f"name {i % 7}", None) for i in range(60)]
    rows += [("e1", None, True), ("e2", "Kalo Mirensa", True)]
    return spark.createDataFrame(rows, "id string, name string, _isEdge boolean")


def test_partition_read_prunes_to_one_bucket(spark, docs_df, scratch_dir):
    c = create_container(spark, os.path.join(scratch_dir, "c"), docs_df.schema, partition_key="name", buckets=16)
    append_documents(spark, c, docs_df)
    c = open_container(spark, c.path)
    part = read_partition(spark, c, "Kalo Mirensa")
    assert part.count() == 21
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_pk_bucket" in plan
    assert read_partition(spark, c, None).count() == 0


def test_append_keeps_copies_and_widens_schema(spark, docs_df, scratch_dir):
    c = create_container(spark, os.path.join(scratch_dir, "c"), docs_df.schema)
    c = append_documents(spark, c, docs_df)
    c = append_documents(spark, c, docs_df.withColumn("extra", docs_df.id))
    again = open_container(spark, c.path)
    assert "extra" in again.schema.fieldNames()
    assert read_documents(spark, again).count() == 2 * docs_df.count()


def test_snapshot_needs_a_new_path(spark, docs_df, scratch_dir):
    c = create_container(spark, os.path.join(scratch_dir, "c"), docs_df.schema, partition_key="name")
    c = write_snapshot(spark, c, c.path, docs_df)
    with pytest.raises(FileExistsError):
        write_snapshot(spark, c, c.path + "/../c", docs_df)
    with pytest.raises(FileExistsError):
        create_container(spark, c.path, docs_df.schema)
