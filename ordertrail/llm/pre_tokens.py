"""Normalize and pre-tokenize text as configured in a ``tokenizer.json``."""

import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

# Default split pattern of the byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class PreTokenizer:
    """Splits text with Python string functions, which are several times faster than ``tokenizers``.

    The two use different Unicode versions, so text containing characters unassigned in Unicode 3.2
    falls back to the tokenizer's own normalizer and pre-tokenizer to keep results identical.
    """

    def __init__(self, tokenizer: Tokenizer, spec: dict):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._steps = list(
            map(_normalizing_step, _steps(spec["normalizer"], "normalizers"))
        )
        self._pattern = regex.compile(
            _word_pattern(_steps(spec["pre_tokenizer"], "pretokenizers"))
        )

    def split(self, text: str) -> list[str]:
        if text.isascii() or "Cn" not in map(unicodedata.ucd_3_2_0.category, set(text)):
            for step in self._steps:
                text = step(text)
            return self._pattern.findall(text, concurrent=False)
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]


def _steps(component: dict | None, field: str) -> list[dict]:
    return component.get(field, [component]) if component else []


def _normalizing_step(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The library lowercases per character, so bypass Python's final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Equivalent pattern that skips no-op replacements of single spaces.
            return partial(regex.sub, r"\s{2,}|[^\S ]", " ", concurrent=False)
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", "\\\\"))
    raise ValueError(f"unsupported normalizer: {step}")


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
