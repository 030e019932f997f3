"""Jobs that run each corpus operator on a full table with production parameters. Long outputs are hashed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexastat.llm.frames import hint_shuffle_hash, materialize_step, word_count
from hexastat.llm.language_id import fit_language_model, with_language
from hexastat.llm.line_dedup import drop_repeated_lines
from hexastat.llm.mixing import build_cyclic_weights, with_repetitions
from hexastat.llm.near_dedup import with_duplicate_class
from hexastat.llm.neighbours import HammingIndex
from hexastat.llm.packing import pack
from hexastat.llm.quality_classifier import fit_quality_model, with_quality_score
from hexastat.llm.quality_rules import with_quality_checks
from hexastat.llm.substring_dedup import remove_duplicate_spans
from hexastat.llm.token_counts import with_token_count
from hexastat.llm.tokenizing import tokenize_and_chunk, get_vocabulary_path
from hexastat.llm.training import is_held_out
from hexastat.sources.raw import open_raw_tables

COUNTING_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_raw_tables(spark, data_dir)["documents"].select("doc_id", "text")


def _kept_text_digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256).alias("kept_sha256")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, excluding self-matches."""
    embeddings = open_raw_tables(spark, data_dir)["embeddings"]
    return HammingIndex.of(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    documents = open_raw_tables(spark, data_dir)["documents"]
    doc_sizes = materialize_step(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    mixed = with_repetitions(doc_sizes, F.col("size"), build_cyclic_weights(doc_sizes))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report per-document counts."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduped_df = remove_duplicate_spans(_load_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _kept_text_digest(normalized_text)
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return with_duplicate_class(_load_texts(spark, data_dir)).drop("text")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document using a 32,000-piece vocabulary."""
    return with_token_count(
        _load_texts(spark, data_dir),
        get_vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir),
    ).drop("text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in an earlier document, and report per-document counts."""
    deduped_df = drop_repeated_lines(_load_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _kept_text_digest(F.col("text"))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    documents = open_raw_tables(spark, data_dir)["documents"]
    model = fit_language_model(documents.filter(~is_held_out()))
    return with_language(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    texts = _load_texts(spark, data_dir)
    labels = open_raw_tables(spark, data_dir)["labels"].select("doc_id", "quality")
    model = fit_quality_model(
        texts.join(hint_shuffle_hash(labels), "doc_id").filter(~is_held_out())
    )
    return with_quality_score(texts, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's length and repetition metrics and evaluate the quality rules."""
    return with_quality_checks(_load_texts(spark, data_dir)).drop("text")


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute the placement of each document chunk in packed sequences of 2,048 tokens."""
    return packing_plan(_load_texts(spark, data_dir), tokenizer_dir)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token IDs with a checksum."""
    chunks = tokenize_and_chunk(
        docs, get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir), by_word=True
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
