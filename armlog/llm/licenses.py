"""Licence detection using prioritised signature rules and only built-in Spark functions.

Text is tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. A signature is evaluated only if one of its keywords is present, and returns all of its
matches. A match contained in a longer one is suppressed, so the Lesser General Public License is
not also reported as the General Public License. Among the remaining matches, any that overlaps a
match from an earlier signature is also suppressed. All processing is per row, with no shuffle.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from importlib.resources import files

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_sort,
    coalesce,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from armlog.llm.corpus import ascii_lower, sanitise_text

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


@dataclass(frozen=True)
class Signature:
    """A regex ``pattern`` over space-joined words. Every match must contain one of ``keywords``."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


def load_standard_signatures() -> list[Signature]:
    """Load the signatures from ``license_signatures.txt``. See that file for the format."""
    signatures = []
    for line in (
        (files(__package__) / "license_signatures.txt").read_text("utf-8").splitlines()
    ):
        if line.startswith("["):
            confidence = float(line[1 : line.index("]")])
        elif line and not line.startswith("#"):
            label_spec, keywords, pattern = line.split(maxsplit=2)
            signatures += [
                Signature(
                    label, tuple(keywords.split(",")), versioned_pattern, confidence
                )
                for label, versioned_pattern in _expand_versions(label_spec, pattern)
            ]
    return signatures


def scan_licenses(
    text: Column | str = "text", signatures: Sequence[Signature] | None = None
) -> Column:
    """Return a struct of licence matches in the full ``text``. Earlier ``signatures`` take priority.

    ``matches`` lists all matches in order, each with its zero-based ``first_word`` and
    ``last_word``, ``phrase``, ``label``, ``confidence`` and ``suppressed`` flag. ``labels`` holds
    the sorted distinct labels of the unsuppressed matches, and ``score`` their highest confidence,
    or 0 if there are none. ``n_words`` is the word count, which is 0 for null text.
    """
    signatures = load_standard_signatures() if signatures is None else signatures
    words = array_remove(split(ascii_lower(sanitise_text(text), _SEPARATORS), " "), "")

    def summarise(words: Column, matches: Column) -> Column:
        unsuppressed = F.filter(matches, lambda match: ~match["suppressed"])
        return struct(
            size(words).cast("long").alias("n_words"),
            matches.alias("matches"),
            array_sort(array_distinct(unsuppressed["label"])).alias("labels"),
            coalesce(array_max(unsuppressed["confidence"]), lit(0.0)).alias("score"),
        )

    def scan(words: Column) -> Column:
        matches = _let(
            _find_matches(words, signatures),
            lambda raw_matches: _resolve_matches(raw_matches, words),
        )
        return _let(matches, lambda resolved: summarise(words, resolved))

    return _let(words, scan)


def _expand_versions(label_spec: str, pattern: str) -> list[tuple[str, str]]:
    family, _, versions = label_spec.partition(":")
    expanded = []
    for version in filter(None, versions.split(",")):
        major, minor = version.split(".")
        version_regex = f"{major}( 0)?" if minor == "0" else f"{major} {minor}"
        versioned_pattern = pattern.replace("{v}", "(version |ver |v ?)?{vn}").replace(
            "{vn}", version_regex
        )
        expanded.append((f"{family}-{version}", versioned_pattern))
    return expanded or [(family, pattern)]


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda bound: func(bound))[0]


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal by passing it to Spark as a single JSON string."""
    return from_json(lit(json.dumps(value)), schema)


def _find_matches(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return all matches as (``first_word``, ``last_word``, ``rule``), sorted by those fields."""
    rules_by_keyword = defaultdict(list)
    for priority, signature in enumerate(signatures):
        rule = asdict(signature) | {"priority": priority}
        rule["pattern"] = f"(?<![^ ])(?:{signature.pattern})(?![^ ])"
        for keyword in signature.keywords:
            rules_by_keyword[keyword].append(rule)
    fields = "priority: int, label: string, confidence: double, pattern: string"
    rule_lookup = _nested_literal(
        rules_by_keyword, f"map<string, array<struct<{fields}>>>"
    )
    keywords = array_intersect(
        words, _nested_literal(list(rules_by_keyword), "array<string>")
    )
    candidate_rules = array_distinct(
        flatten(transform(keywords, lambda keyword: rule_lookup[keyword]))
    )

    def apply_rules(normalised_text: Column) -> Column:
        matching_rules = F.filter(
            candidate_rules, lambda rule: rlike(normalised_text, rule["pattern"])
        )
        return flatten(
            transform(
                matching_rules, lambda rule: _find_rule_matches(rule, normalised_text)
            )
        )

    return sort_array(_let(array_join(words, " "), apply_rules))


def _find_rule_matches(rule: Column, normalised_text: Column) -> Column:
    """Find each match's word span by wrapping it in angle brackets, which no word can contain."""
    marked_words = split(
        regexp_replace(normalised_text, rule["pattern"], lit("<$0>")), " "
    )

    def find_positions(words: Column, marker: str) -> Column:
        return array_compact(
            transform(words, lambda word, i: when(word.contains(marker), i))
        )

    def build_match(first: Column, last: Column) -> Column:
        return struct(
            first.alias("first_word"), last.alias("last_word"), rule.alias("rule")
        )

    return _let(
        marked_words,
        lambda words: zip_with(
            find_positions(words, "<"), find_positions(words, ">"), build_match
        ),
    )


def _resolve_matches(raw_matches: Column, words: Column) -> Column:
    """Convert ``raw_matches`` to output structs, flagging those suppressed by another match."""

    def length(match: Column) -> Column:
        return match["last_word"] - match["first_word"] + 1

    def contains(other: Column, match: Column) -> Column:
        covers_start = other["first_word"] <= match["first_word"]
        covers_end = other["last_word"] >= match["last_word"]
        return covers_start & covers_end & (length(other) > length(match))

    def takes_priority(other: Column, match: Column) -> Column:
        is_disjoint = other["last_word"] < match["first_word"]
        is_disjoint |= other["first_word"] > match["last_word"]
        return ~is_disjoint & (other["rule"]["priority"] < match["rule"]["priority"])

    def suppress_overlaps(radius: Column) -> Column:
        def mask_suppressed(
            matches: Column, suppresses: Callable[[Column, Column], Column]
        ) -> Column:
            def null_if_suppressed(match: Column, index: Column) -> Column:
                neighbours = F.slice(
                    matches, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
                )
                is_suppressed = exists(
                    neighbours, lambda other: suppresses(other, match)
                )
                return when(is_suppressed, None).otherwise(match)

            return transform(matches, null_if_suppressed)

        return _let(
            mask_suppressed(raw_matches, contains),
            lambda outermost: mask_suppressed(outermost, takes_priority),
        )

    def build_result(match: Column, masked_match: Column) -> Column:
        phrase = array_join(F.slice(words, match["first_word"] + 1, length(match)), " ")
        return struct(
            match["first_word"].cast("long").alias("first_word"),
            match["last_word"].cast("long").alias("last_word"),
            phrase.alias("phrase"),
            match["rule"]["label"].alias("label"),
            match["rule"]["confidence"].alias("confidence"),
            masked_match.isNull().alias("suppressed"),
        )

    # Each word starts at most one match per rule, so overlapping matches are at most `radius` apart.
    n_rules = size(array_distinct(raw_matches["rule"]["priority"]))
    radius = n_rules * array_max(transform(raw_matches, length))
    return zip_with(raw_matches, _let(radius, suppress_overlaps), build_result)
