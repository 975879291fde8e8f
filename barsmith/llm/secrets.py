"""Credential detection and redaction.

The lexer resolves which literals are assigned to which names. Each literal is scored by the sensitivity of its name
and by how closely its value resembles a credential. Matches of three fixed regex patterns are also reported,
regardless of context.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.assignments import Value, parse_assignments
from barsmith.llm.batches import map_each_text

MIN_SCORE = 0.5
MASK = "[REDACTED]"

# Maps each kind to (pattern, minimum secret length). The pattern's last group captures the secret.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f][0-9a-f]{31,})"), 32),
}
KINDS = (*SECRET_PATTERNS, "literal")

SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "name": pa.string(),
            "score": pa.float64(),
            "match_start": pa.int64(),
        }
    )
)

# Confidence that a name refers to a credential, based on its lowercased words. The first matching rule applies.
_SENSITIVITY_RULES = (
    (re.compile(r"\b(?:public|example|dummy)\b"), 0.0),
    (
        re.compile(
            r" (?:id|name|file|path|dir|url|uri|type|field|label|hint|length|size|count|ttl|expiry|env)$"
        ),
        0.0,
    ),
    (re.compile(r"(?:pass ?(?:word|wd|phrase)|secret)s?\b"), 1.0),
    (
        re.compile(
            r"\b(?:api|access|account|app|auth|client|encryption|license|master|private|signing) ?key\b"
        ),
        1.0,
    ),
    (
        re.compile(
            r"(?:token|credentials?|\bpwd|\bpw|\bpass|\bbearer|\bauthorization)\b"
        ),
        0.85,
    ),
    (re.compile(r"\b(?:auth|key|salt|session|cookie|signature|dsn)$"), 0.6),
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER = re.compile(
    r"(?i)[<\[].*[>\]]|.*\{[\w .]*\}.*|\$[a-z_]+|%.*[%s]|(.)\1*|your[-_ ].*|.*[-_ ]here"
    r"|change[-_ ]?me|example|placeholder|password|redacted|required|optional|secret|string|undefined"
)
_CODE_OR_WORD = re.compile(r"(?:[^\W\d]|[.-])+[!?:]?")
_CHARACTER_CLASSES = tuple(map(re.compile, ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]")))
_MIN_LITERAL_CHARS = 6
_STRONG_ENTROPY_BITS = 80


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None
    score: float
    match_start: int


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a `secrets` column listing the credential spans in `text`, sorted by start and then in `KINDS` order.

    Offsets are in code points. `name` is the most sensitive name that the span's literal is assigned to.
    `match_start` is the start of the full match: the keyword for `assign`, and `start` for the other kinds.
    Spans of different kinds may overlap. Every row is kept and scanned independently, regardless of length.
    Null or empty text has no secrets. An existing `secrets` column is replaced.
    """
    return docs.withColumn(
        "secrets",
        map_each_text("text", lambda text: find_secrets(text, min_score), SECRETS_TYPE),
    )


def redact_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, length_column: str | None = None
) -> DataFrame:
    """Replace each contiguous range of `text` reported by `scan_secrets` with `MASK`.

    For redacted rows, `length_column` is set to the new character count. Everything else, including nulls, is unchanged.
    """

    def redact_text(text: str) -> str | None:
        parts, cursor = [], 0
        for secret in find_secrets(text, min_score):
            if secret.start > cursor or not parts:
                parts += [text[cursor : secret.start], MASK]
            cursor = max(cursor, secret.end)
        return "".join(parts) + text[cursor:] if parts else None

    redacted_text = map_each_text("text", redact_text, pa.string())
    length_update = (
        {length_column: F.coalesce(F.length(redacted_text), length_column)}
        if length_column
        else {}
    )
    return docs.withColumns(
        {"text": F.coalesce(redacted_text, "text"), **length_update}
    )


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Secret]:
    candidates: dict[Value, tuple[float, str]] = {}
    for name, value in parse_assignments(text):
        if sensitivity := score_name_sensitivity(name):
            candidates[value] = max(candidates.get(value, ()), (sensitivity, name))
    literals: dict[tuple[int, int], Secret] = {}
    for value, (sensitivity, name) in candidates.items():
        value_text = "".join(text[start:end] for start, end, _ in value)
        score = sensitivity * score_value_plausibility(
            value_text, any(literal.quoted for literal in value)
        )
        for start, end, _ in value:
            if score >= min_score and (
                (start, end) not in literals or score > literals[start, end].score
            ):
                literals[start, end] = Secret("literal", start, end, name, score, start)
    pattern_matches = list(_match_secret_patterns(text))
    findings = [
        Secret(
            kind,
            *span,
            literals[span].name if span in literals else None,
            1.0,
            match_start,
        )
        for kind, span, match_start in pattern_matches
    ]
    findings += [
        literals[span]
        for span in literals.keys() - {span for _, span, _ in pattern_matches}
    ]
    return sorted(
        findings,
        key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end),
    )


def score_name_sensitivity(name: str) -> float:
    words = " ".join(_NAME_WORD.findall(name)).lower()
    return next(
        (
            sensitivity
            for pattern, sensitivity in _SENSITIVITY_RULES
            if pattern.search(words)
        ),
        0.0,
    )


def score_value_plausibility(text: str, quoted: bool) -> float:
    """Score a value from 0.5 to 1 by entropy and character variety.

    Short values, placeholders, sentences and unquoted words score 0.
    """
    if len(text) < _MIN_LITERAL_CHARS or _PLACEHOLDER.fullmatch(text):
        return 0.0
    if (not quoted or " " in text) and all(map(_CODE_OR_WORD.fullmatch, text.split())):
        return 0.0
    entropy_bits = -sum(
        count * math.log2(count / len(text)) for count in Counter(text).values()
    )
    char_variety = sum(
        bool(pattern.search(text)) for pattern in _CHARACTER_CLASSES
    ) / len(_CHARACTER_CLASSES)
    return 0.5 + 0.5 * char_variety * min(entropy_bits / _STRONG_ENTROPY_BITS, 1.0)


def _match_secret_patterns(text: str) -> Iterator[tuple[str, tuple[int, int], int]]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        if kind != "assign" or "=" in text or ":" in text:
            matches = (
                match
                for match in pattern.finditer(text)
                if len(match[pattern.groups]) >= min_length
            )
            yield from (
                (kind, match.span(pattern.groups), match.start()) for match in matches
            )
