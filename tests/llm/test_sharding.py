import zlib

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, when

from tests.comparison import rows
from tests.llm.corpora import corpus, sort_rows, make_edge_case_documents, prose
from tillhouse.llm import sharding
from tillhouse.llm.queries import shard_manifest
from tillhouse.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(manifest: pd.DataFrame, num_shards: int) -> None:
    shard_sizes = manifest.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(num_shards))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= max(
        manifest["size"].max(), sharding.MAX_GROUP_FRACTION * shard_sizes.mean()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in manifest.groupby("shard").slot
    )


def test_sample_is_balanced_across_forty_shards(spark, sample_dir, sample_documents):
    manifest_df = shard_manifest(spark, sample_dir)
    assert manifest_df.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int>"
    )
    actual = manifest_df.toArrow().to_pandas()
    expected = [
        [doc_id, len(text.encode()) + 16, zlib.crc32(text.encode())]
        for doc_id, text in sample_documents
    ]
    assert sorted(actual[["doc_id", "size", "text_crc32"]].values.tolist()) == sorted(
        expected
    )
    assert_balanced_and_contiguous(actual, 40)
    groups = actual.groupby("text_crc32").agg({"size": "sum", "shard": "nunique"})
    assert groups.shard[groups["size"] <= actual["size"].max()].max() == 1


def test_skewed_text_and_source_are_split_independently_of_partitioning(
    spark, no_broadcast
):
    docs_df = corpus(spark, [(n, prose(n if n % 3 else 0, 20)) for n in range(1_500)])
    docs_df = docs_df.withColumn(
        "source", when(col("doc_id") % 2 == 0, col("doc_id").cast("string"))
    )
    total_bytes = docs_df.agg(F.sum(octet_length("text") + 16)).first()[0]
    manifest_df = assign_shards(docs_df, ["source"], target_bytes=total_bytes // 3 + 1)
    assert_balanced_and_contiguous(manifest_df.toArrow().to_pandas(), 3)
    assert rows(assign_shards(docs_df.repartition(5), ["source"], shards=3)) == rows(
        manifest_df
    )


def test_duplicate_rows_are_balanced_across_shards_with_or_without_id(spark):
    documents = [
        *((n, prose(n, 20)) for n in range(300)),
        *[(7, prose(7, 20)), (None, prose(-1, 20))] * 300,
    ]
    manifest = assign_shards(corpus(spark, documents), shards=8).toArrow().to_pandas()
    assert len(manifest) == len(documents)
    assert_balanced_and_contiguous(manifest, 8)


def test_splits_each_node_along_widest_dimension(spark):
    grid_df = spark.range(256).selectExpr(
        "id AS doc_id", "lpad(id, 3, '0') AS text", "id % 16 AS x", "id div 16 AS y"
    )
    assigned_df = assign_shards(grid_df, ["x", "y"], shards=4).join(grid_df, "doc_id")
    quadrants_df = assigned_df.selectExpr("shard", "x div 8", "y div 8").distinct()
    assert len(rows(quadrants_df)) == 4


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    docs_df = corpus(spark, make_edge_case_documents()).withColumn(
        "size", lit(float("nan"))
    )
    write_shards(
        docs_df, assign_shards(docs_df, ["size"], shards=4), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text") == sort_rows(make_edge_case_documents())
    assert rows(written_df.where("slot = 0"), "shard") == [(0,), (1,), (2,), (3,)]


def test_fewer_rows_than_shards_leaves_trailing_shards_empty(spark):
    assert rows(assign_shards(corpus(spark, [(1, None)]), shards=3)) == [
        (1, 16, 0, 0, 0)
    ]
    assert rows(assign_shards(corpus(spark, []), shards=3)) == []
