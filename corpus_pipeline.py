"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder) and returns a DataFrame. The filters
return their documents with all columns, whatever their names; the mixture
returns doc_id, text, lang, source and n_chars, as parts of documents are new
texts. An empty table gives no rows. Between stages the documents are written to
the shared folder, so a later stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancebook.llm import encoding, jobs, language_id, mixing, packing, quality_rules, simhash
from balancebook.llm.storage import saved


def identify_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a known language, with ``lang`` set to it.

    Null and empty texts and texts without a letter have no language and go; repeated rows stay or go together.
    """
    return language_id.in_known_languages(docs, learn=F.lit(True))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules keep. Null, empty and very short texts go; repeated rows stay or go together."""
    return quality_rules.passing(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-copies, that with the smallest doc_id; texts without words are one group."""
    return simhash.one_of_each(docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents and parts of documents that the mixture of sources takes. A null source is a source of its own."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every document piece in sequences of 2048 tokens. A null or empty text is a piece of one token."""
    return packing.packed_documents(docs, encoding.tokenizer_text(jobs.BYTE_TOKENIZER), 2048, end_id=0)


STAGES = [
    ("language identification", identify_languages),
    ("quality rules", apply_quality_rules),
    ("near-copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents of the tables folder."""
    docs = jobs.documents(spark, tables)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
