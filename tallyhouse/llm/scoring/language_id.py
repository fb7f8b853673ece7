"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-versus-one linear SVMs over hashed byte n-grams of the full text. Each second-stage SVM is
trained on only two related languages, so its weights focus on the features that distinguish them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import flatten_text_bytes, make_struct_array
from tallyhouse.llm.common.columns import quoted_col
from tallyhouse.llm.common.selection import bounded_sample
from tallyhouse.llm.common.tasks import apply_text_udf
from tallyhouse.llm.scoring.svm import OneVsOneSVM

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# ISO 639-1 codes of closely related languages. Any unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}

_MAX_NGRAM_LENGTH = 4
_CHUNK_FEATURES = 1 << 21
_LETTER = r"\p{L}"
_NON_LETTER_TO_SPACE = np.array(
    [byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier (``between``) and one language classifier per family (``within``)."""

    feature_bits: int
    between: OneVsOneSVM | None
    within: Mapping[str, OneVsOneSVM]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text in a batch."""
        languages, families = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
        )
        if self.between and len(valid_rows):
            features = ngram_features(texts.take(valid_rows), self.feature_bits)
            families[valid_rows], scores[valid_rows] = self.between.predict(features)
            for family, classifier in self.within.items():
                in_family = families[valid_rows] == family
                languages[valid_rows[in_family]], confidence = classifier.predict(
                    features[in_family]
                )
                scores[valid_rows[in_family]] *= confidence
        return make_struct_array(lang_pred=languages, score=scores, family=families)


def fit_language_identifier(
    docs: DataFrame,
    *,
    sample_rows: int = 4_000,
    feature_bits: int = 12,
    families: Mapping[str, str] = FAMILIES,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageIdentifier:
    """Train on at most ``sample_rows`` distinct labelled texts, roughly balanced across languages.

    Rows with a null language or no letters are skipped. The sample is held in memory as
    ``sample_rows * 2**feature_bits`` values. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct
    labels, since such a column is unlikely to contain languages.
    """
    labelled = docs.select(
        quoted_col(language_column).cast("string").alias("lang"),
        quoted_col(text_column).alias("text"),
    )
    labelled = labelled.where(F.isnotnull("lang") & F.col("text").rlike(_LETTER))
    counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language_column!r} has more than {MAX_LANGUAGES} languages"
        )
    if not counts:
        return LanguageIdentifier(feature_bits, None, {})

    def encode_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in ngram_features(texts, feature_bits).astype(np.float16)
            ]
        )

    languages, sizes = zip(*counts)
    fractions = F.map_from_arrays(
        F.lit(list(languages)),
        F.lit([sample_rows / len(counts) / size for size in sizes]),
    )
    sampled_docs = bounded_sample(labelled, fractions[F.col("lang")], sample_rows)
    sample = sampled_docs.select(
        "lang", apply_text_udf(F.col("text"), encode_features, "binary")
    ).toArrow()
    labels = np.array(sample.column(0).to_pylist())
    features = (
        flatten_text_bytes(sample.column(1).combine_chunks())[0]
        .view(np.float16)
        .astype(np.float32)
    )
    features = features.reshape(-1, 1 << feature_bits)

    family_by_language = {
        language: family
        for family, members in families.items()
        for language in members.split()
    }
    family_labels = np.array(
        [
            family_by_language.get(label.lower().replace("_", "-").split("-")[0], label)
            for label in labels
        ]
    )
    family_classifier = OneVsOneSVM.fit(
        features, family_labels, np.arange(len(family_labels))
    )
    language_classifiers = {
        family: OneVsOneSVM.fit(
            features, labels, np.flatnonzero(family_labels == family)
        )
        for family in family_classifier.classes
    }
    return LanguageIdentifier(
        feature_bits,
        family_classifier if language_classifiers else None,
        language_classifiers,
    )


def predict_language(text: Column, identifier: LanguageIdentifier) -> Column:
    """Return a struct of ``lang_pred``, ``score`` (0 to 1) and ``family``, predicted from the full text alone.

    The result is ``und`` with score 0 if the text is null or has no letters, or if there was no training data.
    """
    schema = "struct<lang_pred: string, score: double, family: string>"
    return apply_text_udf(
        text,
        identifier.predict,
        schema,
        chunk_rows=max(_CHUNK_FEATURES >> identifier.feature_bits, 1),
    )


def ngram_features(texts: pa.Array, feature_bits: int) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed 2- to 4-byte n-grams, giving unit L2 norm rows.

    Text is lowercased, and non-letter ASCII characters are replaced with spaces.
    """
    space = pa.scalar(" ", texts.type)
    padding = pa.scalar(" " * _MAX_NGRAM_LENGTH, texts.type)
    data, offsets = flatten_text_bytes(
        pc.binary_join_element_wise(padding, pc.utf8_lower(texts), padding, space)
    )
    letters = _NON_LETTER_TO_SPACE.take(data)
    row_offsets = np.repeat(np.arange(len(texts)) << feature_bits, np.diff(offsets))
    counts = np.zeros((len(texts), 1 << feature_bits), np.float32)
    ngrams = letters
    for length in range(2, _MAX_NGRAM_LENGTH + 1):
        ngrams = ngrams[:-1] << 8 | letters[length - 1 :]
        buckets = ngrams * np.uint32(0x9E3779B1) >> 32 - feature_bits
        bucket_counts = np.bincount(
            row_offsets[: len(buckets)] + buckets, minlength=counts.size
        ).reshape(counts.shape)
        # The first n-gram is all padding, like those between texts, so it carries no signal.
        bucket_counts[:, buckets[0]] = 0
        counts += bucket_counts
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
