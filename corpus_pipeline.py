"""From raw documents to packed training sequences, stage by stage.

Every stage takes the session, the documents its predecessor kept and the folder of the tables. Its
result is written as Parquet and read again as the next stage's documents, so a lost executor costs at most
the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from phenoforge.llm.jobs import tokenizer_file
from phenoforge.llm.language_id import fit_languages, keep_known_languages
from phenoforge.llm.line_dedup import remove_repeated_lines
from phenoforge.llm.packing import join_sequences, pack_documents
from phenoforge.llm.secret_scan import mask_secrets
from phenoforge.llm.simhash import one_of_each_group
from phenoforge.llm.tables import read_table, staged


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language the corpus states, or mostly in none of them."""
    return keep_known_languages(docs, fit_languages(docs))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus."""
    return remove_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens."""
    return mask_secrets(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences of at most 2048."""
    return join_sequences(pack_documents(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("known languages", known_languages),
    ("unrepeated lines", unrepeated_lines),
    ("distinct documents", distinct_documents),
    ("masked secrets", masked_secrets),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
