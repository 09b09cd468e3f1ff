"""Queries that apply the corpus operators to the tables in a source directory.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``),
``embeddings`` (``vec_id``, ``embedding``) and ``pages`` (``page_id``, ``url``).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    regexp_extract,
    sha2,
    size,
)

from armlog.llm.bpe import decode, encode_documents, token_count
from armlog.llm.language import fit_language_model
from armlog.llm.licenses import scan_licenses
from armlog.llm.near_duplicates import group_near_duplicates
from armlog.llm.packing import pack_texts
from armlog.llm.quality import MIN_QUALITY, fit_quality_model
from armlog.llm.search import quantise, top_k
from armlog.llm.url_filter import (
    ALLOW,
    BLOCK,
    fit_reputation,
    classify_urls,
    extract_path,
)
from armlog.llm.vocabulary import load_named_vocabulary
from armlog.sources.tables import create_string_dataframe, read_table

# Each rule is (host, path prefix, verdict for matching pages).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Base names of the most common licences, which are reported wherever they occur.
BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality, holding out 20% from training for evaluation."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    held_out = _fold(5) == 0
    model = fit_quality_model(docs, labels.where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the 10 nearest neighbours by inner product of every 100th embedding, excluding self."""
    embeddings = read_table(spark, source, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    return top_k(
        vectors.where(col("vec_id") % 100 == 0), vectors, 10, skip_same_id=True
    )


def token_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    vocabulary = load_named_vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return encode_documents(read_table(spark, source, "documents"), vocabulary).select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2(decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read_table(spark, source, "documents"), shingle_words=4
    )


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, holding out 25% from training for evaluation."""
    docs = read_table(spark, source, "documents")
    held_out = _fold(4) == 2
    prediction = fit_language_model(docs.where(~held_out)).predict().alias("prediction")
    return docs.select("doc_id", held_out.alias("held_out"), prediction).select(
        "doc_id",
        "held_out",
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the pieces with checksums."""
    vocabulary = load_named_vocabulary("byte_bpe_50k.json", tokenizer_dir)
    return pack_texts(read_table(spark, source, "documents"), vocabulary).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block every page using ``URL_RULES``, falling back to host reputation.

    A page's outcome is the quality label of the document whose id ends the URL path.
    """
    pages = read_table(spark, source, "pages").select("page_id", "url")
    doc_id = regexp_extract(extract_path(), r"/(\d+)(/|\.\w+)?\z", 1).try_cast("long")
    labels = read_table(spark, source, "labels")
    labels = labels.select("doc_id", (col("quality") == 1).alias("good"))
    outcomes = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    rules = create_string_dataframe(
        spark, **dict(zip(("host", "path", "verdict"), zip(*URL_RULES)))
    )
    return classify_urls(pages, rules, fit_reputation(outcomes)).drop("url")


def license_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Label every document with its licences and report where ``BASE_LICENSE_PHRASES`` occur."""
    scans = read_table(spark, source, "documents").select(
        "doc_id", scan_licenses().alias("scan")
    )
    base_matches = F.filter(
        "scan.matches", lambda match: match["phrase"].isin(*BASE_LICENSE_PHRASES)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scans.select(
        "doc_id",
        "scan.n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], "scan.labels")).alias("labels"),
        "scan.score",
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
