"""Pipeline that filters, deduplicates and packs raw documents into training sequences."""

from pyspark.sql import DataFrame, SparkSession

from armlog.llm import stages
from armlog.llm.corpus import save, working_tables
from armlog.sources.tables import read_table

STAGES = [
    ("quality", stages.keep_good_quality),
    ("language", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_near_duplicates),
    ("repeated_passages", stages.cut_repeated_passages),
    ("packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the cluster's shared directory and read back, so
    losing an executor recomputes at most part of one stage. Only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, pack_stage) = STAGES
    with working_tables(spark) as retain_output:
        for _, stage in filter_stages:
            docs = save(stage(spark, docs, sf_dir))
        return retain_output(pack_stage(spark, docs, sf_dir))
