"""Entry points that run each corpus operator with production settings, given a SparkSession and a table directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from tillhouse.llm import bpe, compression, corpus, toxicity
from tillhouse.llm.jaccard import find_duplicate_clusters
from tillhouse.llm.labelers import PII_TYPES
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.personal_data import find_personal_data, fit_span_model
from tillhouse.llm.quality_rules import fit_quality_rules, apply_quality_rules
from tillhouse.llm.secret_scan import SECRET_PATTERNS, find_secrets
from tillhouse.llm.sharding import assign_shards


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets, with counts and a digest of those that match a known pattern."""
    return _build_span_report(
        find_secrets(corpus.table(spark, sf_dir, "documents")),
        [rule.kind for rule in SECRET_PATTERNS],
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity >= 0.8 on 5-word shingles."""
    return find_duplicate_clusters(corpus.table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic rules and the boosted-tree classifier."""
    docs = corpus.table(spark, sf_dir, "documents")
    return apply_quality_rules(
        docs,
        fit_quality_rules(docs, corpus.read_training_labels(spark, sf_dir, "quality")),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with the compression-based model."""
    docs = corpus.table(spark, sf_dir, "documents")
    return _build_score_report(
        docs, corpus.train_quality_model(docs, sf_dir).score(), compression.THRESHOLD
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the types marked `certain`."""
    docs = corpus.table(spark, sf_dir, "documents")
    return _build_span_report(
        find_personal_data(docs, fit_span_model(docs)),
        [t.name for t in PII_TYPES if t.certain],
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose `vec_id` is divisible by 50."""
    embeddings = corpus.table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(col("vec_id") % 50 == 0), embeddings, 5
    )


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 byte-balanced shards. `grown_shard` is null because adding shards requires a new tree."""
    manifest = assign_shards(
        corpus.table(spark, sf_dir, "documents"), ["lang", "source"], shards=40
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def token_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.read(
        corpus.resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return bpe.encode(
        corpus.table(spark, sf_dir, "documents"), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk within the packed 1,024-token sequences."""
    return corpus.build_packing_plan(
        corpus.table(spark, sf_dir, "documents"), tokenizer_dir
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the probability that each document is toxic."""
    docs = corpus.table(spark, sf_dir, "documents")
    return _build_score_report(
        docs, corpus.train_toxicity_model(docs, sf_dir).score(), toxicity.THRESHOLD
    )


def _build_score_report(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select(
        "doc_id", corpus.held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (scored_df.score >= threshold).cast("int"))


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
