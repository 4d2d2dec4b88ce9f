"""Byte-pair encoding (BPE) of documents to token ids, and decoding back to text."""

import json
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ordertrail.llm.batches import map_column, to_python_strings
from ordertrail.llm.merging import WordCache, merge_symbols
from ordertrail.llm.pre_tokens import PreTokenizer

# Byte-level vocabularies map these bytes to the same code points, and the rest to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted({*range(256)} - {*_VISIBLE_BYTES}))
}
_BYTE_TO_CHAR = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)

_UNSUPPORTED_MODEL_OPTIONS = ["dropout", "continuing_subword_prefix", "ignore_merges"]
_UNSUPPORTED_TOKEN_OPTIONS = ["single_word", "lstrip", "rstrip"]


class BytePairCodec:
    """A byte-level BPE codec using the vocabulary and merge ranks from a ``tokenizer.json``.

    Special tokens in the input are mapped to their ids. No tokens are added or truncated.
    """

    def __init__(self, path: str | Path):
        tokenizer = Tokenizer.from_file(str(path))
        spec = json.loads(tokenizer.to_str())
        _validate_tokenizer_spec(spec)
        self._pre_tokenizer = PreTokenizer(tokenizer, spec)
        self._ranks = {
            tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])
        }
        self._word_end = spec["model"]["end_of_word_suffix"] or ""
        self._ids = tokenizer.get_vocab()
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, reversed(special_tokens))) or '(?!)'})"
        )

        # If the tokenizer has no decoder, decoding joins the raw token strings with spaces.
        has_decoder = spec["decoder"] is not None
        self._separator = b"" if has_decoder else b" "
        id_to_bytes = [b""] * (max(self._ids.values()) + 1)
        for token, token_id in self._ids.items():
            as_bytes = has_decoder and token not in special_tokens
            id_to_bytes[token_id] = (
                bytes(map(_CHAR_TO_BYTE.get, token)) if as_bytes else token.encode()
            )
        self._spellings = pa.array(id_to_bytes, pa.binary())

    def new_memo(self) -> WordCache:
        """Create a per-task cache that maps words to packed token ids."""
        return WordCache(self._encode_word)

    def encode(self, texts: pa.Array, cache: WordCache) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        packed = [
            b"".join(self._encode_text(text, cache))
            for text in to_python_strings(texts)
        ]
        ids = np.frombuffer(b"".join(packed), np.intc)
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, packed)]) // ids.itemsize, ids
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids by joining their vocabulary strings."""
        offsets = pc.subtract(token_ids.offsets, token_ids.offsets[0])
        tokens = self._spellings.take(token_ids.flatten()).fill_null(b"")
        return to_python_strings(
            pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), self._separator)
        )

    def _encode_text(self, text: str, cache: WordCache) -> Iterator[bytes]:
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                yield array("i", [self._ids[segment]]).tobytes()
            else:
                yield b"".join(
                    map(cache.__getitem__, self._pre_tokenizer.split(segment))
                )

    def _encode_word(self, word: str) -> bytes:
        symbols = [_BYTE_TO_CHAR[byte] for byte in word.encode()]
        symbols[-1] += self._word_end
        tokens = merge_symbols(symbols, self._ranks.get)
        return array("i", [self._ids[token] for token in tokens]).tobytes()


def _validate_tokenizer_spec(spec: dict) -> None:
    if (
        spec["model"]["type"] != "BPE"
        or spec["decoder"]
        and spec["decoder"]["type"] != "ByteLevel"
    ):
        raise ValueError("only byte-level BPE is supported")
    unsupported_options = [
        name for name in _UNSUPPORTED_MODEL_OPTIONS if spec["model"][name]
    ] + [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[name] for t in spec["added_tokens"])
    ]
    if unsupported_options:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(unsupported_options)}"
        )


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, decoded: bool = False
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``token_ids`` and optionally the ``decoded`` text.

    Text is never truncated, and null or empty text produces no tokens. Rows are encoded
    independently, so null and duplicate document ids are preserved. Other columns are dropped.
    """
    cache = codec.new_memo()

    def encode_batch(texts: pa.Array) -> list:
        token_ids = codec.encode(texts, cache)
        return [token_ids, codec.decode(token_ids)] if decoded else [token_ids]

    output_ddl = (
        "token_ids array<int>, decoded string" if decoded else "token_ids array<int>"
    )
    return map_column(docs.select("doc_id", "text"), "text", encode_batch, output_ddl)


def decode_documents(encoded_docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and the ``decoded`` text.

    A null list or token id decodes to an empty string. An out-of-vocabulary id fails the job.
    """
    df = encoded_docs.select("doc_id", "token_ids")
    return map_column(
        df, "token_ids", lambda ids: [codec.decode(ids)], "decoded string"
    )
