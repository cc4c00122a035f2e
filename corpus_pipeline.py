"""Turn raw documents into the token ids of a training mix: filter, deduplicate (exact and near), mix and encode.

Every stage takes the session, the previous stage's output and the data directory. All but the last return the
``documents`` schema. Each stage's output is materialized, so losing an executor never recomputes a whole stage.

Each stage can also run standalone on any such table. Null text is treated as empty, texts are never truncated, null is
a valid id, language or source, and empty input produces empty output. All but the last stage pass extra columns through
regardless of their names. Duplicate rows are collapsed by the two deduplication stages and treated identically by the
others. See each operator's docstring for its tie-breaking rules.
"""

from pyspark.sql import DataFrame, SparkSession

from threadmill.llm import queries as production
from threadmill.llm.exact_dedup import drop_duplicates
from threadmill.llm.mixing import assign_cyclic_weights, mix_documents
from threadmill.llm.quality import drop_low_quality
from threadmill.llm.sentence_pieces import encode_texts
from threadmill.llm.simhash import drop_near_duplicates
from threadmill.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality thresholds for their language and source."""
    return drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the document with the largest id in each group."""
    return drop_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(
        docs, production.SHINGLE_WORDS, production.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the weighted source mix in shuffled order. A document sampled twice appears in two rows."""
    return mix_documents(
        docs, assign_cyclic_weights(docs, production.SOURCE_WEIGHTS), production.MIX
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row of the mix, returning ``doc_id``, ``ids`` and ``n_tokens``."""
    return encode_texts(docs, production.tokenizer_path(production.SENTENCEPIECE_MODEL))


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", keep_one_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = production.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
