"""Corpus operators configured with production settings. Each query takes a Spark session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from threadmill.llm.exact_dedup import find_duplicate_groups
from threadmill.llm.line_dedup import remove_repeated_blocks
from threadmill.llm.main_text import extract_main_text
from threadmill.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from threadmill.llm.quality import assess_quality
from threadmill.llm.sentence_pieces import encode_texts
from threadmill.llm.simhash import find_near_duplicate_groups
from threadmill.llm.token_counts import count_tokens
from threadmill.llm.toxicity import score_toxicity
from threadmill.llm.url_filter import Rule, classify_urls, build_weak_labels
from threadmill.operators.tasks import repartition_small_scan
from threadmill.sources.filesystem import escape_glob
from threadmill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
MIX = MixConfig(total_share=1.5, max_epochs=2)
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# Hostname terms that indicate gambling, adult, pharmacy or advertising spam.
UNWANTED_HOST_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pharmacy",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return os.path.join(tokenizer_dir, file_name)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))
    return find_near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        repartition_small_scan(read_corpus_table(spark, data_dir, "documents")),
        tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the thresholds for its language and source."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return find_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to boosted trees on lexical features."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, build_weak_labels(pages, URL_RULES, UNWANTED_HOST_TERMS)
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix, and its assigned shards."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS), MIX)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages"))
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and the text decoded from them."""
    documents = repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))
    return encode_texts(
        documents, tokenizer_path(SENTENCEPIECE_MODEL), with_decoded=True
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. A quarter of the ids are held out of training for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    scores = score_toxicity(
        repartition_small_scan(read_corpus_table(spark, data_dir, "documents")), labels
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that also appear in earlier documents."""
    return remove_repeated_blocks(read_corpus_table(spark, data_dir, "documents"))
