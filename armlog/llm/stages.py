"""Pipeline stages that turn raw documents into packed training data.

Each stage takes the session, the previous stage's output, and the source directory whose
``documents`` and ``labels`` tables train the models. All but packing preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when, xxhash64

from armlog.llm.corpus import sanitise_text
from armlog.llm.language import fit_language_model
from armlog.llm.near_duplicates import drop_near_duplicates
from armlog.llm.packing import pack_texts
from armlog.llm.passages import remove_repeated_passages
from armlog.llm.quality import MIN_QUALITY, fit_quality_model
from armlog.llm.vocabulary import load_named_vocabulary
from armlog.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5
MIN_FAMILIARITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that score below ``MIN_QUALITY``, including those with null or empty text."""
    model = fit_quality_model(
        *(read_table(spark, source, t) for t in ("documents", "labels"))
    )
    return docs.where(model.score() >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop documents with no letters, an unknown language, or a low-confidence prediction.

    Texts are split into two folds by hash. Each fold is scored by a model trained on the other, so
    neither a text nor its exact duplicates can leak into its own prediction.
    """
    training_docs = read_table(spark, source, "documents")
    text = sanitise_text()
    in_first_fold = xxhash64(text) < 0
    first_prediction, second_prediction = (
        fit_language_model(training_docs.where(~in_fold)).predict(when(in_fold, text))
        for in_fold in (in_first_fold, ~in_first_fold)
    )
    prediction = when(in_first_fold, first_prediction).otherwise(second_prediction)
    is_confident = prediction["score"] >= MIN_LANGUAGE_SCORE
    return docs.where(is_confident & (prediction["familiarity"] >= MIN_FAMILIARITY))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents this leaves empty.

    If there is an ``n_chars`` column, it is recomputed for the modified documents.
    """
    nested_docs = docs.select("doc_id", "text", struct("*").alias("doc"))
    is_modified = col("n_removed_words") > 0
    updated_doc = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    deduplicated = remove_repeated_passages(nested_docs).where(
        ~is_modified | (col("text") != "")
    )
    output_doc = when(is_modified, updated_doc).otherwise(col("doc"))
    return deduplicated.select(output_doc.alias("doc")).select("doc.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Tokenise the documents and return their pieces, packed into 1,024-token sequences."""
    return pack_texts(docs, load_named_vocabulary("byte_bpe_50k.json"))
