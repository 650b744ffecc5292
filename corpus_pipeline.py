"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory of the corpus tables, whose labels
are used to train its model. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm import corpus
from tillhouse.llm.compression import drop_low_quality
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.personal_data import fit_span_model, redact_personal_data
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.sources.scratch import ScratchSpace, checkpoint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression model classifies as low quality, and those with null or empty text."""
    return drop_low_quality(docs, corpus.train_quality_model(docs, sf_dir))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null and empty texts are treated as non-toxic."""
    return drop_toxic(docs, corpus.train_toxicity_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no words or a null ID are never treated as duplicates."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` if present. All rows are kept, and null text stays null."""
    redacted_df = redact_personal_data(docs, fit_span_model(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into 1,024-token sequences. Null or empty text yields only the end-of-text token."""
    return corpus.build_packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet for the next stage."""
    docs = corpus.table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchSpace(spark) as scratch:
        for stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return checkpoint(final_stage(spark, docs, sf_dir))
