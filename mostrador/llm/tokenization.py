"""Encode and decode text with a SentencePiece BPE model, matching the library's output.

The library is only used to load the model file. Texts are split at character boundaries that no piece can span, each
distinct segment is tokenized with the :mod:`~mostrador.llm.prefix_table`, and the token ids are assembled with
vectorized operations. No shuffle is required.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mostrador.llm.batches import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    apply_text_udf,
)
from mostrador.llm.columns import expand_struct
from mostrador.llm.prefix_table import PrefixTable

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_SEGMENT_CACHE_SIZE = 1 << 18
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Detects unsupported models: one that normalises text, trims spaces or is not BPE encodes this text differently.
_PROBE_TEXT = "  Unbelievably  ﬁne naïve tokenizations,\t１２ 3456 \U00010000\n "
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, with space markers replaced by plain spaces, and the bytes each token id decodes to."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    end_id: int


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load the vocabulary from a model file, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``.

    Raises ``ValueError`` unless the model uses BPE with byte fallback and applies no normalisation other than adding a
    leading space. Only the driver needs access to the file.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=model_path)
    ids, byte_ids, surfaces = {}, {}, []
    for token_id in range(model.vocab_size()):
        piece = model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
        if model.is_byte(token_id):
            surfaces.append(bytes.fromhex(piece[3:-1]))
            byte_ids[surfaces[-1]] = token_id
        elif model.is_control(token_id) or model.is_unknown(token_id):
            surfaces.append(model.decode([token_id]).encode())
        else:
            surfaces.append(piece.encode())
            ids[piece] = token_id
    scores = {piece: model.get_score(token_id) for piece, token_id in ids.items()}
    vocabulary = Vocabulary(
        ids,
        scores,
        [byte_ids[byte] for byte in sorted(byte_ids)],
        surfaces,
        model.eos_id(),
    )
    expected = [model.encode(_PROBE_TEXT, add_eos=True)]
    if (
        len(byte_ids) != 256
        or Tokenizer(vocabulary).encode(pa.array([_PROBE_TEXT])).to_pylist() != expected
    ):
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback and without normalisation"
        )
    return vocabulary


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``: the text's token ids followed by the EOS id. A null or empty text gets only the EOS id."""
    return docs.withColumn(
        "ids", apply_text_udf(Tokenizer(vocabulary).encode, _TOKEN_IDS_TYPE)
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded_text`` by decoding ``ids``. Nulls produce no text; an out-of-range id raises an error."""
    tokenizer = Tokenizer(vocabulary)
    return df.withColumn(
        "decoded_text", F.arrow_udf(tokenizer.decode, "string")(F.array_compact("ids"))
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply the equivalent of :func:`encode` followed by :func:`decode` in a single Python UDF."""
    tokenizer = Tokenizer(vocabulary)
    result_type = pa.struct({"ids": _TOKEN_IDS_TYPE, "decoded_text": pa.string()})

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], type=result_type
        )

    return expand_struct(docs, apply_text_udf(encode_and_decode, result_type))


class Tokenizer:
    """Encodes and decodes Arrow arrays. Lookup tables are built lazily inside the task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        prefixed_texts = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        text_offsets, data = from_binary_array(
            pc.if_else(pc.equal(texts, ""), texts, prefixed_texts)
        )
        byte_values = np.frombuffer(data, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(boundaries, data).dictionary_encode()
        encoded = pa.array(
            map(self._segment_ids, segments.dictionary.to_numpy(False)), pa.binary()
        )
        segment_offsets, packed_ids = from_binary_array(encoded.take(segments.indices))
        ids = np.frombuffer(packed_ids, np.int32)
        offsets = (
            segment_offsets[np.searchsorted(boundaries, text_offsets)] // ids.itemsize
        )
        return to_list_array(
            offsets + np.arange(len(offsets)),
            np.insert(ids, offsets[1:], self._vocabulary.end_id),
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Each invalid UTF-8 byte becomes U+FFFD."""
        offsets, ids = from_list_array(sequences)
        surfaces = self._surfaces.take(ids)
        byte_offsets, data = from_binary_array(surfaces)
        control_indices = np.flatnonzero(byte_offsets[1:] == byte_offsets[:-1])
        texts = []
        for (seq_start, seq_end), (low, high) in zip(
            pairwise(offsets), pairwise(np.searchsorted(control_indices, offsets))
        ):
            # Control tokens produce no output, but a multi-byte character must not be decoded across one.
            boundaries = byte_offsets[[seq_start, *control_indices[low:high], seq_end]]
            text = "".join(
                _decode_utf8(data[start:stop]) for start, stop in pairwise(boundaries)
            )
            has_space_prefix = (
                text
                and ids[np.searchsorted(byte_offsets, boundaries[0], "right") - 1]
                in self._word_starts
            )
            texts.append(text[1:] if has_space_prefix else text)
        return pa.array(texts, pa.string())

    @cached_property
    def _word_starts(self) -> set[int]:
        return {
            token_id
            for piece, token_id in self._vocabulary.ids.items()
            if piece.startswith(" ")
        }

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self._vocabulary.surfaces, pa.binary())

    @cached_property
    def _separable(self) -> np.ndarray:
        """Mask of byte pairs that are safe to split: the second starts a character and no piece contains the pair."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        separable[
            tuple(
                zip(
                    *{
                        pair
                        for piece in self._vocabulary.ids
                        for pair in pairwise(piece.encode())
                    }
                )
            )
        ] = False
        return separable.ravel()

    @cached_property
    def _segment_ids(self) -> Callable[[bytes], bytes]:
        table = PrefixTable(self._vocabulary.scores)
        ids = self._vocabulary.ids
        byte_ids = self._vocabulary.byte_ids

        @lru_cache(_SEGMENT_CACHE_SIZE)
        def encode_segment(segment: bytes) -> bytes:
            token_ids = array("i")
            for piece in table.split(segment.decode()):
                if piece in ids:
                    token_ids.append(ids[piece])
                else:
                    token_ids.extend(byte_ids[byte] for byte in piece.encode())
            return token_ids.tobytes()

        return encode_segment


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
