"""Training-data jobs: each takes (spark, folder holding the <table>.parquet inputs) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancebook.llm import (
    bpe_tree,
    encoding,
    language_id,
    lexical,
    mixing,
    packing,
    phrases,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    token_store,
    topk,
    warc,
)
from balancebook.llm.storage import new_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table. Its text column is read piece by piece: reading several ranges at
    once keeps a buffer as large as the column's part of a row group in each reading thread."""
    return spark.read.option("parquet.hadoop.vectored.io.enabled", "false").parquet(f"{tables}/documents.parquet")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 vectors nearest to every hundredth vector, by exact integer inner product."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return topk.top_k(vectors, "vec_id", "embedding", F.col("vec_id") % 100 == 0, k=10, scale=1024)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mixture of 150% of all words takes of each document."""
    return mixing.mixed_words(documents(spark, tables))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document piece in sequences of 2048 tokens."""
    return packing.packed_documents(documents(spark, tables), encoding.tokenizer_text(BYTE_TOKENIZER), 2048, end_id=0)


def corpus_shards(spark: SparkSession, tables: str) -> DataFrame:
    """24 shards with equal row counts and the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, tables).select(
        "doc_id", "source",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.stratified_shards(rows, "source", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the group of near-copies that it belongs to."""
    return simhash.near_copies(documents(spark, tables), shingle_words=4, radius=4)


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Length, position and checksum of every document's token ids, from the files they are stored in."""
    path = new_folder(spark, "tokens")
    token_store.write_tokens(documents(spark, tables), encoding.tokenizer_text(WORD_TOKENIZER), 1, path)
    return token_store.token_digests(token_store.read_tokens(spark, path))


def encoded_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Length and checksum of every document's token ids, and checksum of the text decoded from them."""
    tokenizer = encoding.tokenizer_text(WORD_TOKENIZER)
    found = bpe_tree.decoded(bpe_tree.encoded(documents(spark, tables), tokenizer), tokenizer)
    return found.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def matching_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 documents that best match the words of each benchmark item."""
    return lexical.ranked(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"), k=10)


def common_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language's documents."""
    return phrases.collocations(documents(spark, tables), min_count=10, longer_share=50, best=2000)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as its web archive record gives it back: payload size and digest, and what it revisits."""
    archives = warc.write_archives(spark.read.parquet(f"{tables}/pages.parquet"))
    records = warc.read_archives(archives).drop("payload").where("record_type is not null")
    return records.select(
        F.expr("try_cast(substring(record_id, 10) as long)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(substring(refers_to, 10) as long)").alias("refers_to"),
    )


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.judged(documents(spark, tables)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def _remainder(column: str, n: int) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


def quality_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """A learned quality score of every document; a fifth of the labels is held out."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    scores = quality_model.quality_scores(documents(spark, tables), labels, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document by character models; a quarter of the documents is held out."""
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    found = language_id.languages(documents(spark, tables), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
