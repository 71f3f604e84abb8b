"""From raw documents to an encoded training corpus, in five stages.

Each stage is a function of (spark, docs, data folder).  ``run`` writes what a
stage returns as Parquet and gives it to the next, so a stop costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.bpe import encode_documents
from tidecast.llm.line_dedup import drop_repeated_lines
from tidecast.llm.mixing import mix_documents
from tidecast.llm.near_dedup import near_duplicate_groups
from tidecast.llm.quality_model import quality_scores
from tidecast.llm.scratch import Scratch, read

LEAST_QUALITY = 0.5


def _only(docs: DataFrame, verdicts: DataFrame, condition) -> DataFrame:
    """The documents whose verdict meets the condition, with their own columns."""
    keep = verdicts.filter(condition).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(keep.hint("shuffle_hash"), docs["doc_id"].eqNullSafe(keep["_id"]), "left_semi")


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns that an operator uses, and the rest in one struct that it can't mistake for its own."""
    used = [c for c in used if c in docs.columns]
    return docs.select(*used, F.struct(*[c for c in docs.columns if c not in used]).alias("others"))


def _together(out: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return out.select([F.col(c) if c in used else F.col("others")[c].alias(c) for c in docs.columns])


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    return _only(docs, quality_scores(docs, read(spark, root, "labels")), F.col("score") >= LEAST_QUALITY)


def without_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the lines that ten of them share; n_chars follows.

    The first document with such a line keeps it, so that a text with many
    copies stays in the corpus once."""
    used = "doc_id", "text"
    deduped = _together(drop_repeated_lines(_apart(docs, *used), keep_first=True), docs, *used)
    return deduped.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else deduped


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _only(docs, near_duplicate_groups(docs), F.col("kept"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """As many tokens, spread over sources, languages and topics as wanted: rare documents repeat."""
    used = "doc_id", "text", "source", "lang", "topic"
    repeated = mix_documents(_apart(docs, *used)).filter("kept").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return _together(repeated, docs, *used)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their token ids."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_shared_lines),
    ("near-duplicate documents", one_of_each_group),
    ("mixing to target weights", mixed),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = scratch.save(stage(spark, docs, root), f"stage-{number}")
    return docs
