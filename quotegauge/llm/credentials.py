"""Detect credentials in text, including those identifiable only from nearby related matches.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
specific enough to report on their own. Weak patterns, such as a username, a host or forty random
characters, are reported only when a complementary part occurs nearby in the same scope. All parts
of a credential are in one document, so the interval join that links them needs no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotegauge.llm.tasks import with_python_columns

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """Detects one kind of credential part as the leftmost, non-overlapping matches of ``pattern``.

    A match is dropped if its last group (or the whole match, if there are no groups) is shorter
    than ``min_length``. The span is the group named ``part`` if present, otherwise the whole match.
    Texts are prefiltered with RE2, so the pattern must match under RE2 wherever it does under
    Python. Note that only Python treats a vertical tab as whitespace.
    """

    kind: str
    pattern: str
    is_secret: bool
    is_strong: bool = False
    min_length: int = 0


# The separator between a config key and its value, with optional quotes.
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Patterns that are reported regardless of context.
STRONG_RULES = (
    Rule(
        "assign",
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        is_secret=True,
        is_strong=True,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", is_secret=False, is_strong=True),
    Rule("hex", r"[0-9a-f]{24,}", is_secret=True, is_strong=True),
)

# Patterns that are reported only near a complementary credential part.
WEAK_RULES = (
    Rule(
        "identifier",
        r"(?i)(?:\b|_)(?:user(?:_?name|_?id)?|uid|login|account|client_?id|key_?id)"
        rf"{_ASSIGNMENT_PATTERN}[\w.@-]{{2,}}",
        is_secret=False,
    ),
    Rule("identifier", r"://(?P<part>[^\s:/@]+):[^\s/@]+@", is_secret=False),
    Rule(
        "endpoint",
        r"://(?:[^\s/@]*@)?(?P<part>[\w.-]+(?::\d{2,5}\b)?)",
        is_secret=False,
    ),
    Rule(
        "endpoint",
        rf"(?i)(?:\b|_)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.:/-]{{3,}}"
        r"|\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b",
        is_secret=False,
    ),
    Rule(
        "passphrase",
        r"(?i)(?:\b|_)(?:pass(?:word|wd|phrase)?|pwd|pin|secret|(?:secret|access|private)_?key)"
        rf"""{_ASSIGNMENT_PATTERN}[^\s"',;\[]{{3,}}""",
        is_secret=True,
    ),
    Rule("passphrase", r"://[^\s:/@]*:(?P<part>[^\s/@\[]{3,})@", is_secret=True),
    Rule(
        "opaque",
        r"""(?:^|[\s\v"'=,])(?P<part>[A-Za-z0-9+/]{40,}={0,2})""",
        is_secret=True,
    ),
)

RULES = STRONG_RULES + WEAK_RULES

# A blank line, a section header such as [production], or a YAML document separator.
_SCOPE_BREAK = re.compile(r"\n[ \t]*(?:\[[\w .-]+\]|---)?\r?(?=\n)")

Span = tuple[str, int, int]


def _find_matches(text: str, rules: Sequence[Rule]) -> list[tuple[int, int, int]]:
    """Return all matches as sorted (start, rule index, end) tuples."""
    return sorted(
        (start, rule_idx, end)
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[match.re.groups]) >= rule.min_length
        for start, end in [match.span(match.re.groupindex.get("part", 0))]
    )


def _any_between(
    points: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return whether each closed interval contains any of the points (an interval semi-join)."""
    points = np.sort(points)
    return np.searchsorted(points, upper, side="right") > np.searchsorted(points, lower)


def _find_secret_spans(text: str, rules: Sequence[Rule], max_gap: int) -> list[Span]:
    matches = _find_matches(text, rules)
    if not matches:
        return []
    starts, rule_indices, ends = np.array(matches).T
    is_secret = np.array([rule.is_secret for rule in rules])[rule_indices]
    is_strong = np.array([rule.is_strong for rule in rules])[rule_indices]

    scope_bounds = np.array(
        [0, *(match.end() for match in _SCOPE_BREAK.finditer(text)), len(text)]
    )
    scope_idx = np.searchsorted(scope_bounds, starts, side="right")
    lower = np.maximum(starts - max_gap, scope_bounds[scope_idx - 1])
    upper = np.minimum(ends + max_gap, scope_bounds[scope_idx])

    def has_nearby_match(mask: np.ndarray) -> np.ndarray:
        return _any_between(ends[mask], lower, starts) | _any_between(
            starts[mask], ends, upper
        )

    is_linked = np.where(
        is_secret, has_nearby_match(~is_secret), has_nearby_match(is_secret)
    )
    extends_past_strong = ends > np.maximum.accumulate(np.where(is_strong, ends, 0))
    keep_mask = is_strong | (is_linked & extends_past_strong)
    return [
        (rules[i].kind, start, end)
        for (start, i, end), keep in zip(matches, keep_mask)
        if keep
    ]


def _scan(texts: pa.Array, rules: Sequence[Rule], max_gap: int) -> list[list[Span]]:
    prefilter_masks = [pc.match_substring_regex(texts, rule.pattern) for rule in rules]
    may_match = np.stack(
        [mask.to_numpy(zero_copy_only=False) for mask in prefilter_masks], axis=1
    )
    spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(may_match.any(axis=1)):
        candidate_rules = [
            rule for rule, matched in zip(rules, may_match[row]) if matched
        ]
        spans[row] = _find_secret_spans(texts[row].as_py(), candidate_rules, max_gap)
    return spans


def _redact_spans(text: str, spans: Sequence[Span], placeholder: str) -> str:
    pieces, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            pieces += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*pieces, text[cursor:]])


def find_secrets(
    df: DataFrame, rules: Sequence[Rule] = RULES, max_gap: int = 200
) -> DataFrame:
    """Add a ``secrets`` column of (kind, start, end) spans, sorted by start, then by rule order.

    Offsets are in code points, and the end is exclusive. Strong matches are always reported. A weak
    secret is reported if a non-overlapping identifier or endpoint occurs within ``max_gap``
    characters in the same paragraph or section. A weak identifier or endpoint likewise requires a
    nearby secret. Weak matches contained in a strong match are omitted.

    Null or empty text has no spans. Only ``text`` is read, so duplicate rows get identical results.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_python_columns(df, schema, lambda texts: [_scan(texts, rules, max_gap)])


def redact_secrets(
    df: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_gap: int = 200,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Redact the spans :func:`find_secrets` detects in ``text`` and count them in ``n_secrets``.

    Overlapping spans share one placeholder. Null text becomes an empty string.
    """

    def redact_batch(texts: pa.Array) -> list:
        row_spans = _scan(texts, rules, max_gap)
        redacted = [
            _redact_spans(*pair, placeholder)
            for pair in zip(texts.to_pylist(), row_spans)
        ]
        return [redacted, [len(spans) for spans in row_spans]]

    return with_python_columns(df, "text string, n_secrets long", redact_batch)
