"""Tests that subtracting and decoding fingerprints recovers exactly the paragraphs that differ."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from armlog.llm.fingerprints import (
    FINGERPRINT_CELLS,
    difference,
    fingerprint,
    paragraph_digests,
    diff_fingerprints,
)
from tests.llm.support import EDGE_CASE_TEXTS


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def count_paragraphs(text):
    return Counter(filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))))


def compare(spark, pairs):
    return (
        spark.createDataFrame(pairs, "old string, new string")
        .select(
            "*",
            difference("old", "new").alias("change"),
            diff_fingerprints(fingerprint("old"), fingerprint("new")).alias("stored"),
            paragraph_digests("old").alias("old_digests"),
            paragraph_digests("new").alias("new_digests"),
            (fingerprint("old") == fingerprint("new")).alias("same"),
        )
        .collect()
    )


def test_fingerprint_diff_matches_paragraph_diff(spark):
    rng = random.Random(1)
    texts = [lines(rng.choices(range(40), k=rng.randrange(60))) for _ in range(600)]
    pairs = [
        *zip(texts, texts[1:]),
        *((old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS),
    ]
    for row in compare(spark, pairs):
        old, new = count_paragraphs(row.old), count_paragraphs(row.new)
        assert row.change.removed == sorted(set(row.old_digests) - set(row.new_digests))
        assert row.change.added == sorted(set(row.new_digests) - set(row.old_digests))
        assert len(row.change.removed) == (old - new).total()
        dice_similarity = (
            2 * (old & new).total() / (old + new).total() if old + new else 1
        )
        assert row.change.likeness == pytest.approx(dice_similarity)
        assert row.same == (old == new)
        assert row.stored == (
            row.change if row.change.cells == FINGERPRINT_CELLS else None
        )


def test_cell_count_scales_with_diff_size_not_text_length(spark):
    long_text = lines(range(50_000))
    small_diff, large_diff = compare(
        spark, [(long_text, lines(range(1, 50_001))), (long_text, lines(range(30_000)))]
    )
    assert small_diff.stored.removed == small_diff.old_digests[:1]
    assert small_diff.stored.added == small_diff.new_digests[-1:]
    assert large_diff.stored is None
    assert len(large_diff.change.removed) == 20_000 < large_diff.change.cells < 60_000


def test_handles_null_fingerprint_and_empty_input(spark):
    diff = diff_fingerprints(lit(None).cast("string"), fingerprint(lit("one")))
    assert len(spark.range(1).select(diff).first()[0].added) == 1
    assert compare(spark, []) == []
