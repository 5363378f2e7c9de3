"""Detect secrets in text using known regex patterns and sliding-window entropy.

Implemented entirely as row-level Spark SQL expressions, with no Python UDFs or shuffles.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    get,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from usagelake.llm.rows import temp_column_name, sanitize_text

# Known patterns: a value assigned to a credential keyword, a cloud access key id, and a long hexadecimal string.
BASE_KINDS = ("assign", "access", "hex")
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_MIN_MATCH_LENGTH = 20

# Sums of c * log2(c) use fixed-point units of 2 ** -32, so rounding errors do not accumulate as the window slides.
_FIXED_POINT_SCALE = 1 << 32


@dataclass(frozen=True)
class CharacterClass:
    """Rule that flags a run of ``alphabet`` if any substring of length ``window`` has entropy >= ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.45),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 20, 3.45),
)

# Known high-entropy false positives. A pattern may match anywhere in the candidate.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^[A-Z+/_-]+$",  # constants and all-caps text
    r"^(?:(?:(?:[A-Z]{0,4}+[a-z]{2,}+)++|[A-Za-z]?)[0-9]*+(?:[+/_-]|$))++$",  # identifiers, slugs and paths
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # published checksums
    r"(?i)example|sample|placeholder|changeme|dummy|redacted|xxxxxx",
    r"(?i)abcdefgh|01234567|12345678|qwertyui",
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    text_col: str = "text",
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) with zero-based, end-exclusive code point offsets.

    Matches of the ``BASE_KINDS`` patterns are always reported, leftmost first and non-overlapping within a kind. In
    addition, every contiguous run of the classes' characters is a candidate. Unless it matches the allow list, each
    single-class run inside it is checked for high entropy, using the narrowest class that matches the entire run.

    Spans are sorted by start, then by kind (base kinds before classes, in listed order). Null or empty text has no
    spans, and long texts are not truncated. Duplicate rows get identical spans, empty input gives empty output, and an
    existing ``secrets`` column is overwritten.
    """
    sanitized_col = temp_column_name()
    alphabet = (
        string.ascii_letters + string.digits + "".join(c.alphabet for c in classes)
    )
    min_length = min([_MIN_MATCH_LENGTH, *(c.window for c in classes)])
    classes_by_size = sorted(classes, key=lambda c: len(c.alphabet))

    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["text"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_VALUE_LENGTH
        )

    def scan_candidate(candidate: Column) -> Column:
        pattern_matches = [
            _matches(candidate["text"], pattern, candidate["start"])
            for pattern in (_ACCESS_KEY_PATTERN, _HEX_PATTERN)
        ]
        is_allowed = candidate["text"].rlike(
            "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        )
        entropy_matches = [
            _find_high_entropy_matches(
                candidate, c, classes_by_size[: classes_by_size.index(c)]
            )
            for c in classes
        ]
        matches_by_kind = [
            *pattern_matches,
            *(
                when(is_allowed, array()).otherwise(matches)
                for matches in entropy_matches
            ),
        ]
        return concat(
            *(
                _to_spans(matches, rank)
                for rank, matches in enumerate(matches_by_kind, start=1)
            )
        )

    # The other patterns can only match inside candidates, so two passes over the full text are enough.
    assignment_spans = _to_spans(
        F.filter(
            _matches(col(sanitized_col), _ASSIGNMENT_PATTERN), has_min_value_length
        ),
        0,
    )
    other_spans = flatten(
        transform(
            _matches(col(sanitized_col), _build_run_pattern(alphabet, min_length)),
            scan_candidate,
        )
    )
    kinds = lit([*BASE_KINDS, *(c.kind for c in classes)])
    sorted_spans = sort_array(concat(assignment_spans, other_spans))
    secrets = transform(
        sorted_spans,
        lambda span: _struct(
            kind=kinds[span["rank"]], start=span["start"], end=span["end"]
        ),
    )
    return (
        docs.withColumn(sanitized_col, sanitize_text(text_col))
        .withColumn("secrets", secrets)
        .drop(sanitized_col)
    )


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits, over all windows of ``run``, or null if it is too short.

    ``run`` must use only the class's alphabet. Entropy is ``log2(window) - sum(c * log2(c)) / window`` for character
    counts c. Sliding the window changes two counts, so the sum is updated incrementally with two table lookups.
    """
    terms = [
        round(count * math.log2(count or 1) * _FIXED_POINT_SCALE)
        for count in range(char_class.window + 2)
    ]
    term_deltas = array(
        *(lit(after - before).cast("long") for before, after in pairwise(terms))
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return _struct(
            counts=counts, total=total.cast("long"), least=min_total.cast("long")
        )

    def find_min_window_sum(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            entering = symbols[i]
            leaving = get(symbols, i - char_class.window)
            counts = acc["counts"]
            delta = term_deltas[counts[entering]] - coalesce(
                term_deltas[counts[leaving] - 1], lit(0)
            )
            total = acc["total"] + when(entering == leaving, 0).otherwise(delta)
            counts = transform(
                counts,
                lambda n, symbol: n
                + _equals_as_int(symbol, entering)
                - _equals_as_int(symbol, leaving),
            )
            return make_state(
                counts,
                total,
                when(i + 1 >= char_class.window, least(acc["least"], total)),
            )

        initial_state = make_state(
            array_repeat(lit(0), len(char_class.alphabet)), lit(0), lit(None)
        )
        return aggregate(
            transform(symbols, lambda _, i: i), initial_state, slide_window
        )["least"]

    symbols = transform(
        split(run, ""), lambda char: instr(lit(char_class.alphabet), char) - 1
    )
    return math.log2(char_class.window) - _let(symbols, find_min_window_sum) / float(
        _FIXED_POINT_SCALE * char_class.window
    )


def _find_high_entropy_matches(
    candidate: Column,
    char_class: CharacterClass,
    narrower_classes: Sequence[CharacterClass],
) -> Column:
    def should_flag(run: Column) -> Column:
        in_narrower_class = run["text"].rlike(
            "|".join(
                f"^{_build_run_pattern(c.alphabet, c.window)}$"
                for c in narrower_classes
            )
            or "(?!)"
        )
        return ~in_narrower_class & (
            max_window_entropy(run["text"], char_class) >= char_class.min_bits
        )

    pattern = _build_run_pattern(char_class.alphabet, char_class.window)
    return F.filter(
        _matches(candidate["text"], pattern, candidate["start"]), should_flag
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    escaped = "".join(
        f"\\x{{{ord(char):x}}}" if not char.isalnum() else char
        for char in sorted(set(alphabet))
    )
    return f"[{escaped}]{{{min_length},}}"


def _to_spans(matches: Column, rank: int) -> Column:
    return transform(
        matches,
        lambda match: _struct(start=match["start"], rank=lit(rank), end=match["end"]),
    )


def _matches(text: Column, pattern: str, offset: Column | int = 0) -> Column:
    """Return each match's ``text``, ``start`` and ``end``. Spark omits offsets, so gap and match lengths are summed."""

    def to_match_struct(match: Column, end: Column) -> Column:
        return _struct(text=match, start=offset + end - length(match), end=offset + end)

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _let(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            _prefix_sums,
        )
        return when(
            size(matches) > 0, zip_with(matches, ends, to_match_struct)
        ).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending to an array instead would take quadratic time."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    exponents = sequence(lit(0), floor(log2(size(values))))
    return aggregate(
        transform(exponents, lambda n: F.pow(lit(2), n).cast("int")),
        values,
        add_shifted,
    )


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _equals_as_int(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right).cast("int")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, no matter how often ``body`` or its nested lambdas reference it."""
    return transform(array(value), body)[0]
