"""From raw documents to packed training sequences, in five stages.

Run it with ``run(spark, folder)``, where ``folder`` holds
``documents.parquet`` and ``benchmark.parquet``. Every stage is written and
read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webloom.llm.language import UNKNOWN, fit_language_model, identify_languages
from webloom.llm.packing import pack_examples
from webloom.llm.repeats import drop_repeats
from webloom.llm.shingle_join import join_similar_texts
from webloom.llm.templates import drop_contaminated
from webloom.session import work_dir


# A text stays if some language is likelier for it than all others together.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter, and mere repetitions or codes, go.

    The model learns from the documents' own labels. Without usable labels no
    language can be told, and every text with a letter stays. Rows without an
    id stay.
    """
    model = fit_language_model(docs)
    if model:
        rejected = identify_languages(docs, model).where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_SCORE))
    else:
        rejected = docs.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows without an id stay, and so do all rows that share the id that stays.
    """
    groups = join_similar_texts(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; those with nothing left go.

    A character of which a byte was cut goes with it, and so do replacement
    characters of a text that was cut. ``n_chars`` follows the text.
    """
    carry = [name for name in docs.columns if name != "text"]
    whole = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") == 0, whole).otherwise(F.replace(F.make_valid_utf8(whole), F.lit("\ufffd"), F.lit("")))
    kept = drop_repeats(docs, carry=carry).where("n_removed = 0 or octet_length(kept) > 0")
    columns = {name: F.col("carried")[name] for name in carry} | {"text": text}
    if "n_chars" in carry:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return kept.select(*(columns[name].alias(name) for name in docs.columns))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, neither as it is nor with other values."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 2048 tokens."""
    return pack_examples(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
