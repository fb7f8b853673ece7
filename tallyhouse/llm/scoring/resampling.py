"""Select text that resembles a target corpus using importance resampling (Xie et al., 2023).

Two generative models are fitted on hashed unigram and bigram counts, one on the target and one on all raw text.
A document's importance weight is its likelihood ratio under the two. Taking the top k log weights after adding Gumbel
noise samples without replacement in proportion to those weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import (
    ROLLING_BASE,
    Words,
    segment_sums,
    mix64,
    make_struct_array,
)
from tallyhouse.llm.common.columns import quoted_col, uniform
from tallyhouse.llm.common.tasks import (
    iter_chunks,
    apply_text_udf,
    repartition_if_small,
    sum_partition_vectors,
)
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.runtime.scratch import materialize


def fit_log_ratios(
    target: DataFrame,
    raw: DataFrame,
    *,
    bucket_bits: int = 13,
    text_column: str = "text",
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each of ``2**bucket_bits`` hash buckets.

    All rows of both tables are counted. The target model is smoothed towards the raw model with as many pseudocounts
    as there are buckets, so a small target gives moderate ratios and an empty one gives all zeros.
    With far more buckets than the target can fill, the ratios overfit to its texts instead of favouring similar ones.
    """
    n_buckets = 1 << bucket_bits

    def count_ngrams(batches: Iterator[pa.Array]) -> np.ndarray:
        buckets = (
            _hash_ngrams(texts, bucket_bits)[0].ravel()
            for batch in batches
            for texts in iter_chunks(batch)
        )
        return sum(
            (np.bincount(bucket_ids, minlength=n_buckets) for bucket_ids in buckets),
            np.zeros(n_buckets),
        )

    target_counts, raw_counts = (
        sum_partition_vectors(
            repartition_if_small(docs), quoted_col(text_column), count_ngrams, n_buckets
        )
        for docs in (target, raw)
    )
    raw_model = (raw_counts + 1) / (raw_counts.sum() + n_buckets)
    target_model = (target_counts + n_buckets * raw_model) / (
        target_counts.sum() + n_buckets
    )
    return np.log(target_model / raw_model)


def score_importance(text: Column, log_ratios: np.ndarray) -> Column:
    """Return a struct of ``n_words`` and ``log_weight`` for the full text. Both are 0 for null or empty text."""

    def score_batch(texts: pa.Array) -> pa.StructArray:
        buckets, offsets = _hash_ngrams(texts, len(log_ratios).bit_length() - 1)
        return make_struct_array(
            n_words=np.diff(offsets),
            log_weight=segment_sums(log_ratios[buckets].sum(axis=0), offsets),
        )

    return apply_text_udf(
        text, score_batch, "struct<n_words: long, log_weight: double>"
    )


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_weight``, ``gumbel_key``, ``rank`` and ``kept`` for every row.

    Exactly ``k`` rows are marked ``kept``, or all if there are fewer. The noise is derived from the seed, id and text,
    so it is deterministic and allows null ids. Ties go to the smaller id; duplicate rows get consecutive ranks.
    Other columns are ignored, and an empty table gives an empty result.
    """
    doc_id = quoted_col(id_column)
    text = quoted_col(text_column)
    noise = -F.log(-F.log(uniform(F.lit(seed), doc_id, text)))
    scored = repartition_if_small(docs).select(
        doc_id.alias("doc_id"),
        score_importance(text, log_ratios).alias("found"),
        noise.alias("g"),
    )
    keyed = scored.selectExpr("doc_id", "found.*", "found.log_weight + g as gumbel_key")
    # Duplicate rows share a key and id. A unique row id lets range partitioning split them.
    with_row_id = materialize(keyed.withColumn("row", F.monotonically_increasing_id()))
    ranked = OrderedGroups.in_ranges(
        with_row_id, [], [F.desc("gumbel_key"), "doc_id", "row"]
    ).numbered("rank")
    return ranked.drop("row").withColumn("kept", F.col("rank") <= k)


def _hash_ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return unigram and bigram hash buckets and per-text word offsets. Each text's first bigram is zero-padded."""
    words = Words.lowered(texts)
    hashes = words.hashes()
    prev_hashes = np.concatenate((np.zeros(1, np.uint64), hashes))
    prev_hashes[words.bounds] = 0
    ngram_hashes = np.stack((hashes, mix64(prev_hashes[:-1] * ROLLING_BASE + hashes)))
    return (ngram_hashes >> 64 - bits).astype(np.int64), words.bounds
