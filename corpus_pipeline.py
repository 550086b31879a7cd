"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept and the folder of
tables, and returns a DataFrame. ``run`` writes every stage's result to the shared work
folder and hands the files to the next one, so a lost executor or a restart costs at most
one stage.

A null text fails the quality rules, like any text of under 50 words. Rows that are equal in
all columns are near duplicates of each other, so one of them stays. Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import mixing, near_duplicates, outliers, packing, secret_scan
from tripscope.llm.common import read_documents, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and are no outliers in their source."""
    return outliers.kept_documents(docs.select(*COLUMNS))


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link."""
    return near_duplicates.one_of_each_component(docs, shingle_words=3, max_bits=2)


def secrets_redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a placeholder; no document goes."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def sources_mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until the sources have their target weights."""
    return mixing.mix_sources(docs)


def sequences_packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences; the last stage's rows are pieces."""
    pieces = packing.tokenized_pieces(docs, "$TOKENIZER_DIR/word_bpe_49k.json", end_id=2)
    return packing.packed_tokens(pieces, packing.group_count(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates_removed),
    ("secrets", secrets_redacted),
    ("source mix", sources_mixed),
    ("packing", sequences_packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
