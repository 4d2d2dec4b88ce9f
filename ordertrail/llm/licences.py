"""Detect licence texts and names in documents, even when they are rewrapped or edited.

Documents are streamed through a single suffix automaton built from all templates. Long matches are
then chained, in template order, into spans that cover most of a template.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_union,
    coalesce,
    size,
    sort_array,
    when,
)

from ordertrail.llm.batches import map_column
from ordertrail.llm.suffix_automaton import SuffixAutomaton
from ordertrail.llm.words import PLAIN_WORD_PATTERN, split_words

# Maps each licence name to its label.
LICENCE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Score for a document that mentions a licence by name but matches no template.
MENTION_SCORE = 0.5

_FINDINGS = """n_words long,
    mentions array<struct<label: string, start: long>>,
    spans array<struct<label: string, start: long, end: long, coverage: double>>"""
_UNKNOWN = -1


class Template(NamedTuple):
    """One variant of a licence text or notice."""

    label: str
    text: str


class _MatchChain(NamedTuple):
    """A chain of matches covering ``covered`` template words and ending at ``template_end``."""

    start: int
    end: int
    template_end: int
    covered: int


def standard_templates() -> list[Template]:
    """Load the bundled templates: one file per label, with variants separated by blank lines."""
    return [
        Template(path.name.removesuffix(".txt"), variant)
        for path in sorted((files(__package__) / "licence_texts").iterdir(), key=str)
        for variant in path.read_text(encoding="utf-8").split("\n\n")
    ]


class LicenceScanner:
    """Matches licence templates and names using a suffix automaton.

    A span consists of matches of ``min_match`` words or more, at most ``max_gap`` words apart in
    the document, that cover at least ``min_coverage`` of their template.
    """

    def __init__(
        self,
        templates: Sequence[Template],
        names: Mapping[str, str] = LICENCE_NAMES,
        min_match: int = 3,
        max_gap: int = 20,
        min_coverage: float = 0.8,
    ):
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._labels = [*(template.label for template in templates), *names.values()]
        texts = [*(template.text for template in templates), *names]
        words = split_words(pa.array(texts, pa.string()), PLAIN_WORD_PATTERN)
        self._vocabulary = words.vocabulary
        self._lengths = words.counts.tolist()
        if 0 in self._lengths:
            raise ValueError("every template and name needs a word")
        self._shortest = min([min_match, *self._lengths[len(templates) :]])

        sequences = [
            ids.tolist() for ids in words.by_text(np.arange(len(words.vocabulary)))
        ]
        automaton = self._automaton = SuffixAutomaton(sequences)
        self._template_ends = [[] for _ in range(len(automaton))]
        names_by_state = defaultdict(list)
        for index, sequence in enumerate(sequences):
            prefixes = automaton.matching_statistics(sequence)
            if index >= len(templates):
                names_by_state[prefixes[-1][2]].append(index)
                continue
            for _, end, state in prefixes:
                for suffix in automaton.suffix_states(state, min_match):
                    self._template_ends[suffix].append((index, end))
        self._names_ending = [
            [
                name
                for suffix in automaton.suffix_states(state)
                for name in names_by_state[suffix]
            ]
            for state in range(len(automaton))
        ]

    def scan(self, texts: pa.Array) -> list:
        """Return the word count, licence mentions and matched spans for each text."""
        words = split_words(texts, PLAIN_WORD_PATTERN)
        token_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        mentions, spans = [], []
        for tokens in words.by_text(token_ids):
            matches = self._matches(tokens)
            mentions.append(self._mentions(matches))
            spans.append(self._spans(matches, len(tokens)))
        return [words.counts, mentions, spans]

    def _matches(self, tokens: np.ndarray) -> list[tuple[int, int, int]]:
        """Return matching statistics as (end, length, state), collapsing runs of unknown tokens."""
        keep_mask = tokens != _UNKNOWN
        keep_mask[1:] |= tokens[:-1] != _UNKNOWN
        positions = np.flatnonzero(keep_mask)
        matches = self._automaton.matching_statistics(
            tokens[positions].tolist(), self._shortest
        )
        return [
            (positions.item(index) + 1, length, state)
            for index, length, state in matches
        ]

    def _mentions(self, matches: list) -> list[tuple[str, int]]:
        return [
            (self._labels[name], end - self._lengths[name])
            for end, length, state in matches
            for name in self._names_ending[state]
            if self._lengths[name] <= length
        ]

    def _spans(self, matches: list, n_words: int) -> list[tuple[str, int, int, float]]:
        """Return non-overlapping spans for the chains that reach ``min_coverage``.

        Overlaps are resolved in favour of the highest product of covered words and coverage.
        """
        by_template = defaultdict(list)
        # An extended match has the same start, so keying by start keeps only maximal matches.
        maximal = {
            end - n: (end, state) for end, n, state in matches if n >= self._min_match
        }
        n_matched = sum(end - start for start, (end, _) in maximal.items())
        for start, (end, state) in maximal.items():
            for template, template_end in self._template_ends[state]:
                # The total match length is an upper bound on the words any chain can cover.
                if n_matched / self._lengths[template] >= self._min_coverage:
                    by_template[template].append(
                        _MatchChain(start, end, template_end, end - start)
                    )
        candidates = [
            (
                -chain.covered * coverage,
                chain.start,
                chain.end,
                self._labels[template],
                coverage,
            )
            for template, anchors in by_template.items()
            for chain in self._best_chains(anchors)
            if (coverage := chain.covered / self._lengths[template])
            >= self._min_coverage
        ]
        occupied, spans = bytearray(n_words), []
        for _, start, end, label, coverage in sorted(candidates):
            if not any(occupied[start:end]):
                occupied[start:end] = b"\1" * (end - start)
                spans.append((label, start, end, coverage))
        return sorted(spans, key=lambda span: span[1])

    def _best_chains(self, anchors: list[_MatchChain]) -> Iterator[_MatchChain]:
        """Yield the highest-coverage chain ending at each match of a single template."""
        chains: list[_MatchChain] = []
        for anchor in anchors:
            best = anchor
            for prev in reversed(chains):
                if anchor.start - prev.end > self._max_gap:
                    break
                advance = min(
                    anchor.end - prev.end, anchor.template_end - prev.template_end
                )
                covered = prev.covered + min(anchor.covered, advance)
                if advance > 0 and covered > best.covered:
                    best = anchor._replace(start=prev.start, covered=covered)
            chains.append(best)
            yield best


def scan_licences(docs: DataFrame, scanner: LicenceScanner) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions``, ``spans``, ``labels`` and ``score`` per row.

    ``mentions`` lists every occurrence of a licence name and ``spans`` lists the template matches,
    both with zero-based word positions. ``labels`` holds the sorted labels from both. ``score`` is
    the highest span coverage, ``MENTION_SCORE`` if there are only mentions, and 0 otherwise.

    Texts are never truncated, and a null or empty text has no findings. Null and duplicate ids
    pass through, and other columns are ignored.
    """
    findings = map_column(
        docs.select("doc_id", "text"), "text", scanner.scan, _FINDINGS
    )
    mention_score = when(size("mentions") > 0, MENTION_SCORE).otherwise(0.0)
    return findings.withColumns(
        {
            "labels": sort_array(array_union("mentions.label", "spans.label")),
            "score": coalesce(array_max("spans.coverage"), mention_score),
        }
    )
