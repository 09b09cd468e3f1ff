"""Synthetic texts, helpers and reference implementations for the corpus operator tests."""

import base64
import os
import random
import re
from collections.abc import Iterable
from importlib.resources import files
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from armlog.llm.pre_tokens import PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "Üné İ ǅ 😀\u00a0x\u2003y",
    "a\x00b\x1fc",
    "\n\n7",
]


def prose(n_words: int, seed: object) -> list[str]:
    """Generate random words; texts from different seeds have no word sequence in common."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def replace_words(
    words: list[str], positions: Iterable[int], seed: object = 0
) -> list[str]:
    """Return a copy of ``words`` with new words at the given positions."""
    positions = set(positions)
    return [f"x{seed}y{i}" if i in positions else word for i, word in enumerate(words)]


def create_corpus_df(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Create a documents DataFrame from texts or word lists; ids default to 0, 1, 2 and so on."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).repartition(3)


def reference_tokenize(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def read_column_by_id(source: str, table_name: str, column: str) -> dict:
    """Read one column of a generated table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{source}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


def load_reference_sql(name: str) -> str:
    """Load the reference SQL that defines the expected result of a corpus query."""
    return (files("armlog.llm") / "sql" / f"{name}.sql").read_text("utf-8")


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a public vocabulary file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    """Build a tiktoken encoding from a BPE ranks file."""
    lines = map(bytes.split, get_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
