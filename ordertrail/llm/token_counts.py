"""Exact token counts for a SentencePiece BPE model, without materializing the tokens."""

import re
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from sentencepiece import SentencePieceProcessor

from ordertrail.llm.batches import map_column, to_python_strings
from ordertrail.llm.merging import WordCache, merge_symbols

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"

# Probe string for detecting Unicode normalization, case folding or whitespace removal.
_NORMALIZATION_PROBE = " A  ﬁ\té "


class TokenCounter:
    """Counts tokens using a model's pieces, with a fast path for those that encode as one token.

    Vocabulary membership does not guarantee this: higher-scoring merges can split a piece's own
    text so that the piece is never formed. Each piece is therefore checked once at construction,
    before any job runs.
    """

    def __init__(self, scores: dict[str, float]):
        if any(" " in piece.lstrip(" ") for piece in scores):
            raise ValueError(
                "a piece spans two words, so words cannot be counted one by one"
            )
        self._ranks = {piece: -score for piece, score in scores.items()}
        word_chars = re.escape("".join(sorted(_word_characters(scores))))
        self._pre_token = re.compile(
            f" *+[^ {word_chars}]*+[{word_chars}]+| *+[^ ]+| +"
        )
        self.whole_tokens = frozenset(
            piece for piece in scores if self._merge(piece) == [piece]
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "TokenCounter":
        """Load a BPE model. Requires byte fallback and no normalization beyond a leading space."""
        model = SentencePieceProcessor(model_file=str(path))
        if model.normalize(_NORMALIZATION_PROBE) != f" {_NORMALIZATION_PROBE}".replace(
            " ", _SPACE_MARK
        ):
            raise ValueError("models that normalize their input are not supported")
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError("models without byte fallback are not supported")
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        return cls(
            {
                model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(
                    piece_id
                )
                for piece_id in range(model.vocab_size())
                if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
            }
        )

    def pre_tokens(self, text: str) -> list[str]:
        """Prepend the model's leading space and split at boundaries that no piece can span."""
        return (
            self._pre_token.findall(" " + text.replace(_SPACE_MARK, " "))
            if text
            else []
        )

    def count_word(self, word: str) -> int:
        """Count the tokens in a pre-token. Out-of-vocabulary characters use one token per byte."""
        if word in self.whole_tokens:
            return 1
        return sum(
            1 if part in self._ranks else len(part.encode())
            for part in self._merge(word)
        )

    def _merge(self, word: str) -> list[str]:
        get_rank = self._ranks.get
        return merge_symbols(word, lambda pair: get_rank(pair[0] + pair[1]))


def _word_characters(pieces: Iterable[str]) -> set[str]:
    """Return letters plus all characters that can transitively follow one within a piece.

    No piece extends past the end of a run of these characters.
    """
    bigrams = {pair for piece in pieces for pair in pairwise(piece)}
    word_chars = {"a"} | {first for first, _ in bigrams if first.isalpha()}
    while (
        new_chars := {second for first, second in bigrams if first in word_chars}
        - word_chars
    ):
        word_chars |= new_chars
    return word_chars


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, excluding BOS and EOS tokens.

    Texts are never truncated, null or empty texts count as 0, and special tokens are treated as
    plain text. Null and duplicate ids pass through. Other columns are ignored.
    """
    cache = WordCache(counter.count_word)

    def count_batch(texts: pa.Array) -> list:
        pre_tokenized = map(counter.pre_tokens, to_python_strings(texts))
        return [[sum(map(cache.__getitem__, words)) for words in pre_tokenized]]

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return map_column(
        docs.select("doc_id", n_bytes, "text"), "text", count_batch, "n_tokens long"
    )
