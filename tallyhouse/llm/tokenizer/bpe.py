"""Encode text to token ids and decode it back, using a rank file in the ``.tiktoken`` format."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tallyhouse.llm.common.arrays import (
    lengths_to_offsets,
    flatten_text_bytes,
    iter_segment_slices,
    make_struct_array,
)
from tallyhouse.llm.common.tasks import apply_text_udf
from tallyhouse.llm.tokenizer.merging import NO_TOKEN, merge_many, merge_one, tree_width

# The GPT-2 split pattern: contractions, then runs of letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNASSIGNED_CODE_POINT = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"
_CHUNK_BYTES = 2 << 20
_CHUNK_LEAVES = 1 << 16
_MIN_MERGE_BATCH_SIZE = 32
_CHUNK_IDS = 1 << 20


class Tokenizer:
    """A byte-level BPE tokenizer whose ranks are both token ids and merge priorities. It has no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs every single byte; {len(missing)} are missing"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        pairs = {
            _pair_key(ranks[token[:split_pos]], ranks[token[split_pos:]]): rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._pattern = pattern
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pair_keys = np.array(list(pairs), np.int64)
        self._pair_ranks = np.array([*pairs.values(), NO_TOKEN])

    @classmethod
    def from_file(
        cls, path: str | os.PathLike, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a file with one base64 token and rank per line. The vocabulary is shipped to executors with tasks."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts. Each distinct match of the pattern is merged once."""
        pieces = pa.array(
            self._split(texts), pa.list_(pa.large_string()), size=len(texts)
        )
        dict_encoded = pieces.values.dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary.cast(pa.large_binary())).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        values = ids.flatten()
        is_in_range = pc.and_(
            pc.greater_equal(values, 0), pc.less(values, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(is_in_range, values, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens, mask=ids.is_null())
        return pc.binary_join(token_lists, pa.scalar(b"", tokens.type)).cast(
            pa.binary()
        )

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Pre-tokenize texts with the split pattern.

        Regex engines disagree on letters added in recent Unicode versions. The few texts with such code points
        fall back to a slower engine, which classifies them as tiktoken does.
        """
        fast_regex = regex.compile(self._pattern)
        fallback_splitter = Split(Regex(self._pattern), "removed", invert=True)
        for text, needs_fallback in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, _UNASSIGNED_CODE_POINT).to_pylist(),
        ):
            yield (
                [piece for piece, _ in fallback_splitter.pre_tokenize_str(text)]
                if needs_fallback
                else fast_regex.findall(text)
            )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode in-vocabulary pieces by direct lookup, and merge the rest in batches of equal tree width."""
        data, offsets = flatten_text_bytes(pieces)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        ids_by_position = np.full(len(data), NO_TOKEN, np.int32)
        ids_by_position[offsets[:-1]] = vocab_ids

        widths = np.where(vocab_ids == NO_TOKEN, tree_width(np.diff(offsets)), 0)
        for width in np.unique(widths[widths > 0]).tolist():
            piece_indices = np.flatnonzero(widths == width)
            for batch_indices in np.array_split(
                piece_indices,
                min(
                    len(piece_indices) * width // _CHUNK_LEAVES + 1, len(piece_indices)
                ),
            ):
                positions = offsets[batch_indices, None] + np.arange(width)
                is_in_piece = positions < offsets[batch_indices + 1, None]
                tokens = np.where(
                    is_in_piece,
                    self._byte_tokens[data.take(positions, mode="clip")],
                    NO_TOKEN,
                )
                ids_by_position[positions[is_in_piece]] = self._merged(tokens)[
                    is_in_piece
                ]
        has_token = ids_by_position != NO_TOKEN
        return pa.ListArray.from_arrays(
            lengths_to_offsets(has_token)[offsets], ids_by_position[has_token]
        )

    def _merged(self, tokens: np.ndarray) -> np.ndarray:
        if len(tokens) >= _MIN_MERGE_BATCH_SIZE:
            return merge_many(
                tokens,
                lambda a, b: self._pair_ranks[
                    self._pair_index.get_indexer(_pair_key(a, b))
                ],
            )
        pairs = self._pair_dict
        return np.array(
            [
                merge_one(row, lambda a, b: pairs.get(_pair_key(a, b), NO_TOKEN))
                for row in tokens
            ]
        )

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self._pair_keys)

    @cached_property
    def _pair_dict(self) -> dict[int, int]:
        return dict(zip(self._pair_keys.tolist(), self._pair_ranks.tolist()))


def encode_text(text: Column, tokenizer: Tokenizer) -> Column:
    """Return the token ids of the full text as ``array<int>``. Null text gives an empty array.

    When ranks tie, the leftmost pair merges first. Special token strings are treated as ordinary text.
    """
    return apply_text_udf(
        text, tokenizer.encode, "array<int>", chunk_bytes=_CHUNK_BYTES
    )


def decoded(ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""

    def decode(batch: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
        chunks = [
            tokenizer.decode(batch[chunk_slice])
            for chunk_slice in iter_segment_slices(offsets, _CHUNK_IDS, len(batch))
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    return F.arrow_udf(decode, "binary")(ids)


def encode_and_decode(text: Column, tokenizer: Tokenizer) -> Column:
    """Return a struct of a text's token ``ids`` and their ``decoded`` bytes, computed in one Python worker."""

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return make_struct_array(ids=ids, decoded=tokenizer.decode(ids))

    return apply_text_udf(
        text,
        round_trip,
        "struct<ids: array<int>, decoded: binary>",
        chunk_bytes=_CHUNK_BYTES,
    )


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left * (NO_TOKEN + 2) + right
