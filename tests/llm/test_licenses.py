"""Tests for the licence scan against hand-labelled notices and a brute-force Python reference."""

import random
import re

from pyspark.sql.functions import size

from armlog.llm.licenses import Signature, scan_licenses, load_standard_signatures
from armlog.llm.queries import license_mentions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_corpus_df,
    reference_tokenize,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Test data only: none of these notices applies to this code.
LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU Lesser General Public\nLicense v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": [
        "bsd-3-clause",
        "gpl-2.0",
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-nc-sa/2.5/": ["cc-by-nc-sa-2.5"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "Mozilla Public License, v. 2.0. Tous droits réservés.": [
        "all-rights-reserved",
        "mpl-2.0",
    ],
    "Submit licenses to the general public; the Apache was built mit Lizenz.": [],
}


def collect_scan_results(spark, texts, signatures=None):
    scanned_df = create_corpus_df(spark, texts).select(
        "doc_id", scan_licenses("text", signatures)
    )
    return [row[1] for row in sorted(scanned_df.collect())]


def reference_matches(text, signatures):
    normalized = " ".join(reference_tokenize(text, WORD_PATTERN))
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            priority,
        )
        for priority, signature in enumerate(signatures)
        for match in re.finditer(
            f"(?<![^ ])(?:{signature.pattern})(?![^ ])", normalized
        )
    )
    outermost = [
        (start, end, rank)
        for start, end, rank in matches
        if not any(
            lo <= start and end <= hi and (start, end) != (lo, hi)
            for lo, hi, _ in matches
        )
    ]
    unsuppressed = [
        m
        for m in outermost
        if not any(lo <= m[1] and m[0] <= hi and r < m[2] for lo, hi, r in outermost)
    ]
    return [
        (start, end, signatures[rank].label, (start, end, rank) not in unsuppressed)
        for start, end, rank in matches
    ]


def generate_matching_text(pattern, rng):
    """Generate text that matches ``pattern`` by randomly expanding its groups, innermost first."""

    def choose_alternative(match):
        alternatives = match[1].split("|") + [""] * bool(match[2])
        return rng.choice(alternatives)

    text = re.sub(r"\[([a-z])-?([a-z])\]\+?", r"(\1|\2)", f"({pattern})")
    text = re.sub(r"([^)])\?", r"(\1)?", text)
    while "(" in text:
        text = re.sub(r"\(([^()]*)\)(\?|\{0,\d\})?", choose_alternative, text)
    return text


def test_notices_get_expected_labels(spark):
    scans = collect_scan_results(spark, LICENSE_NOTICES)
    assert (
        dict(zip(LICENSE_NOTICES, (scan.labels for scan in scans))) == LICENSE_NOTICES
    )
    assert [scan.score for scan in (scans[0], scans[1], scans[-1])] == [0.9, 0.95, 0]


def test_every_match_contains_a_signature_keyword():
    rng = random.Random(5)
    for signature in load_standard_signatures():
        for example in {
            generate_matching_text(signature.pattern, rng) for _ in range(60)
        }:
            assert re.fullmatch(signature.pattern, example)
            assert set(example.split()) & set(signature.keywords), (
                signature.label,
                example,
            )


def test_scan_matches_brute_force_for_every_signature(spark):
    rng = random.Random(6)
    signatures = load_standard_signatures()
    examples = [
        generate_matching_text(signature.pattern, rng) for signature in signatures
    ]
    texts = [
        f"{rng.choice(examples)}; {example}, x" for example in examples
    ] + EDGE_CASE_TEXTS
    for text, scan in zip(texts, collect_scan_results(spark, texts), strict=True):
        actual = [
            (m.first_word, m.last_word, m.label, m.suppressed) for m in scan.matches
        ]
        assert actual == reference_matches(text, signatures)
        assert scan.n_words == len(reference_tokenize(text, WORD_PATTERN))


def test_containment_takes_precedence_over_priority(spark):
    patterns = {"inner": "b", "right": "c d", "outer": "a b c", "same": "a b c"}
    signatures = [Signature(label, (p[0],), p, 1.0) for label, p in patterns.items()]
    scans = collect_scan_results(
        spark, ["b", "a b c", "a b c d", "a b c b"], signatures
    )
    assert [scan.labels for scan in scans] == [
        ["inner"],
        ["outer"],
        ["right"],
        ["inner", "outer"],
    ]


def test_handles_many_matches_and_empty_input(spark):
    docs = create_corpus_df(spark, ["GNU General Public License, version 2. " * 20_000])
    assert docs.select(size(scan_licenses()["matches"])).first()[0] == 60_000
    assert collect_scan_results(spark, []) == []


def test_query_reports_base_phrases_without_python_udfs_or_shuffles(spark, data_dir):
    labels = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    texts = read_column_by_id(f"{data_dir}/sf0.01", "documents", "text")
    mentions_df = license_mentions(spark, f"{data_dir}/sf0.01")
    rows = mentions_df.collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        words = reference_tokenize(texts[row.doc_id], WORD_PATTERN)
        phrases = (
            (i, " ".join(words[i : i + k])) for i in range(len(words)) for k in (2, 3)
        )
        base_matches = {i: labels[phrase] for i, phrase in phrases if phrase in labels}
        assert row[1:5] == (
            len(words),
            len(base_matches),
            min(base_matches, default=None),
            max(base_matches, default=None),
        )
        assert row.base_labels == ",".join(sorted(set(base_matches.values())))
        assert set(base_matches.values()) <= set(row.labels.split(","))
    plan = mentions_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
