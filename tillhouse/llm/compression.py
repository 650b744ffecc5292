"""Compression-based quality scoring: good text compresses better with a dictionary trained on good text than on bad.

The labelled sample is split into two folds, each of which trains a pair of Zstandard dictionaries. Logistic regression
maps the normalised difference in compressed size to a probability. To avoid leakage, it is fitted on each fold
compressed with the other fold's dictionaries, because a dictionary's own training texts compress misleadingly well.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tillhouse.llm.batches import to_list_array, apply_text_udf
from tillhouse.llm.learning import fit_logistic, sample_labelled_docs, sigmoid
from tillhouse.sources.scratch import ScratchSpace

THRESHOLD = 0.3

# Compress in short blocks. In a long block, matches against its own earlier content would outweigh any dictionary.
BLOCK_BYTES = 512
LEVEL = 3

_FRAME_HEADER_BYTES = 9
_DAMPING_BYTES = 64
_L2_PENALTY = 1e-4

DictionaryPair = tuple[bytes, bytes]


@dataclass(frozen=True)
class CompressionModel:
    """A quality model with one (good, bad) dictionary pair per fold and the calibration coefficients."""

    dictionaries: Sequence[DictionaryPair]
    calibration: np.ndarray

    def score(self) -> Column:
        """Return the probability that each `text` is high quality. Empty text scores 0."""

        def score_batch(texts: pa.StringArray) -> pa.Array:
            sizes = np.mean(
                [compressed_sizes(texts, pair) for pair in self.dictionaries], axis=0
            )
            return pa.array(
                np.where(
                    sizes[:, 0] > 0,
                    sigmoid(_calibration_features(sizes) @ self.calibration),
                    0.0,
                )
            )

        return apply_text_udf(score_batch, "double")


def fit_compression_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 4_000,
    dictionary_bytes: int = 256 << 10,
    training_bytes: int = 3 << 20,
) -> CompressionModel:
    """Fit a quality model on `labels`, which has columns `doc_id` and `label` (1 for good, 0 for bad).

    Training uses at most `max_rows` documents and at most `training_bytes` of text per dictionary. Duplicate ids count
    once and null ids are ignored. If either class is missing, the model predicts the smoothed share of good examples.
    """
    spark = docs.sparkSession
    with ScratchSpace(spark) as scratch:
        sample = scratch.store(
            sample_labelled_docs(docs, labels, max_rows).where(col("text") != "")
        )
        metadata_cols = [
            octet_length("text").alias("size"),
            xxhash64("text").alias("digest"),
        ]
        metadata = (
            sample.select("doc_id", "label", *metadata_cols).toArrow().to_pandas()
        )
        if metadata.label.nunique() < 2:
            log_odds = np.log(
                (metadata.label.eq(1).sum() + 1) / (metadata.label.eq(0).sum() + 1)
            )
            return CompressionModel([(b"", b"")], np.array([0, 0, 0, log_odds]))

        folds = pa.Table.from_pandas(
            _assign_folds(metadata, training_bytes), preserve_index=False
        )
        sample = sample.join(broadcast(spark.createDataFrame(folds)), "doc_id")
        examples = sorted(sample.where("in_dictionary").collect())
        dictionaries = [
            tuple(
                _train_dictionary(
                    [
                        row.text
                        for row in examples
                        if (row.fold, row.label) == (fold, label)
                    ],
                    dictionary_bytes,
                )
                for label in (1, 0)
            )
            for fold in (0, 1)
        ]
        return CompressionModel(dictionaries, _calibrate(sample, dictionaries))


def drop_low_quality(
    docs: DataFrame, model: CompressionModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least `threshold`. The score depends only on a row's text, not its id."""
    return docs.where(model.score() >= threshold)


def compressed_sizes(
    texts: pa.StringArray, dictionary_pair: DictionaryPair
) -> np.ndarray:
    """Return three byte sizes per text: raw, compressed with the good dictionary, and compressed with the bad one."""
    compressors = [
        zstandard.ZstdCompressor(
            LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        for dictionary in dictionary_pair
    ]
    sizes = np.zeros((len(texts), 3))
    for row, text in zip(sizes, texts.cast(pa.binary()).to_pylist()):
        blocks = _blocks(text)
        payload_sizes = [
            sum(
                len(compressor.compress(block)) - _FRAME_HEADER_BYTES
                for block in blocks
            )
            for compressor in compressors
        ]
        row[:] = len(text), *payload_sizes
    return sizes


def _blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    ]


def _calibration_features(sizes: np.ndarray) -> np.ndarray:
    """Build the calibration features: size difference per byte, inverse length, space savings and an intercept.

    Length and savings give the difference context. A near-zero difference is normal for a very short text, but is a
    strong sign of low quality in a text that compresses well with both dictionaries.
    """
    raw_size, good_size, bad_size = sizes.T
    smoothed_size = raw_size + _DAMPING_BYTES
    savings = raw_size - np.minimum(good_size, bad_size)
    features = [
        (bad_size - good_size) / smoothed_size,
        _DAMPING_BYTES / smoothed_size,
        savings / smoothed_size,
        np.ones(len(sizes)),
    ]
    return np.column_stack(features)


def _assign_folds(metadata: pd.DataFrame, training_bytes: int) -> pd.DataFrame:
    """Deduplicate texts, assign folds round-robin within each label, and flag texts that fit in `training_bytes`."""
    deduped = metadata.sort_values(["digest", "doc_id"]).drop_duplicates("digest")
    deduped = deduped.assign(fold=deduped.groupby("label").cumcount() % 2)
    fits_budget = deduped["size"] <= training_bytes
    used_bytes = (
        deduped["size"]
        .where(fits_budget, 0)
        .astype("int64")
        .groupby([deduped.fold, deduped.label])
        .cumsum()
    )
    return deduped.assign(in_dictionary=fits_budget & (used_bytes <= training_bytes))[
        ["doc_id", "fold", "in_dictionary"]
    ]


def _train_dictionary(texts: Sequence[str], max_bytes: int) -> bytes:
    blocks = [block for text in texts for block in _blocks(text.encode())]
    try:
        return zstandard.train_dictionary(
            max_bytes, blocks, k=200, d=8, split_point=1.0, level=LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few blocks. That little text can be used directly as a raw-content dictionary.
        return b"".join(blocks)[:max_bytes]


def _calibrate(sample: DataFrame, dictionaries: Sequence[DictionaryPair]) -> np.ndarray:
    def measure_fold(fold: int) -> DataFrame:
        def compute_sizes(texts: pa.StringArray) -> pa.Array:
            return to_list_array(
                compressed_sizes(texts, dictionaries[1 - fold]).ravel(),
                3 * np.arange(len(texts) + 1),
            )

        sizes = apply_text_udf(compute_sizes, "array<double>").alias("sizes")
        return sample.where(sample.fold == fold).select("doc_id", "label", sizes)

    _, labels, sizes = zip(*sorted(measure_fold(0).union(measure_fold(1)).collect()))
    return fit_logistic(
        _calibration_features(np.array(sizes)),
        np.array(labels),
        np.ones(len(labels)),
        _L2_PENALTY,
    )
