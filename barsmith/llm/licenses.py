"""Licence detection using prioritized signature rules.

Text is normalized to a sequence of words, so line wrapping, comment markers and punctuation do not affect matching.
A single Aho-Corasick pass finds the rules' keywords, and only rules with a keyword hit are evaluated. Overlapping
matches are resolved by containment first, then by priority.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from importlib import resources
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.llm.batches import map_each_text

# Confidence in each evidence type. Used as the rule priority and, divided by 100, as the match score.
PRIORITIES = {
    "tag": 100,
    "text": 95,
    "link": 90,
    "version": 85,
    "name": 70,
    "phrase": 50,
}

DETECTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "rule": pa.string(),
            "label": pa.string(),
            "start_word": pa.int64(),
            "end_word": pa.int64(),
            "score": pa.float64(),
            "suppressed": pa.bool_(),
        }
    )
)

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


class Rule(NamedTuple):
    """`pattern` matches whole lowercase words joined by single spaces. Every match must contain one of `keywords`."""

    name: str
    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str


class _Match(NamedTuple):
    rank: int
    start: int
    end: int


def load_default_rules() -> list[Rule]:
    """Load the rules from `license_rules.txt`. See that file's header for the format."""
    rules, macros = [], {}
    for line in (
        resources.files(__package__)
        .joinpath("license_rules.txt")
        .read_text("utf-8")
        .splitlines()
    ):
        if definition := re.fullmatch(r"(<\w+>) = (.+)", line):
            macros[definition[1]] = definition[2]
        elif line and not line.startswith("#"):
            name, keywords, pattern = re.split(r" {2,}", line)
            label, evidence_type = name.split("/")[:2]
            pattern = re.sub(r"<\w+>", lambda match: macros[match[0]], pattern)
            rules.append(
                Rule(
                    name,
                    label,
                    PRIORITIES[evidence_type],
                    tuple(keywords.split(",")),
                    pattern,
                )
            )
    return rules


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add `n_words` and `detections`: every rule match in `text`, ordered by position, with zero-based word offsets.

    A match is marked `suppressed` if it is contained in a longer match or overlaps an unsuppressed match of higher
    priority; ties go to the earlier rule. Every row is kept and scanned independently, regardless of length. Null or
    empty text has no words and no detections. Existing `n_words` and `detections` columns are overwritten.
    """
    scanner = LicenseScanner(load_default_rules() if rules is None else rules)
    result = map_each_text(
        "text",
        scanner.scan,
        pa.struct({"n_words": pa.int64(), "detections": DETECTIONS_TYPE}),
    )
    return docs.withColumns(
        {"n_words": result["n_words"], "detections": result["detections"]}
    )


class LicenseScanner:
    def __init__(self, rules: Sequence[Rule]):
        if not rules:
            raise ValueError("A licence scan needs at least one rule.")
        self.rules = sorted(rules, key=lambda rule: -rule.priority)
        self.patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in self.rules]
        ranks_by_keyword = defaultdict(list)
        for rank, rule in enumerate(self.rules):
            for keyword in rule.keywords:
                ranks_by_keyword[f" {keyword}"].append(rank)
        self.prefilter = ahocorasick.Automaton()
        for keyword, ranks in ranks_by_keyword.items():
            self.prefilter.add_word(keyword, tuple(ranks))
        self.prefilter.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and the licence detections for `text`."""
        words = text.encode().translate(_NORMALIZATION_TABLE).split()
        matches = self._matches(f" {b' '.join(words).decode()} ")
        unsuppressed = _select_unsuppressed_matches(matches)
        detections = []
        for match in sorted(matches, key=lambda match: (match.start, match.rank)):
            name, label, priority, _, _ = self.rules[match.rank]
            detections.append(
                (
                    name,
                    label,
                    match.start,
                    match.end,
                    priority / 100,
                    match not in unsuppressed,
                )
            )
        return len(words), detections

    def _matches(self, normalized_text: str) -> list[_Match]:
        ranks = set().union(
            *{ranks for _, ranks in self.prefilter.iter(normalized_text)}
        )
        hits = [
            (rank, match.span())
            for rank in ranks
            for match in self.patterns[rank].finditer(normalized_text)
        ]
        if not hits:
            return []
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized_text.encode("utf-32-le"), np.uint32) == ord(" ")
        )
        return [
            _Match(rank, *space_offsets.searchsorted(span).tolist())
            for rank, span in hits
        ]


def _select_unsuppressed_matches(matches: list[_Match]) -> set[_Match]:
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.rank)
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    unsuppressed = []
    for match in sorted(outermost):
        index = bisect_left(unsuppressed, match.end, key=lambda other: other.start)
        if index == 0 or unsuppressed[index - 1].end <= match.start:
            unsuppressed.insert(index, match)
    return set(unsuppressed)
