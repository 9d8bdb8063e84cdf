"""From raw documents to packed training sequences, one stage at a time.

Every stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept. Results are written as Parquet in the shared
checkpoint folder and read again, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm import decontamination, jobs, language, lines, packing, simhash
from pelage.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a language; those without letters go."""
    model = language.fit_language_model(docs.where(~jobs.held_out(F.col("doc_id"))))
    found = language.identify_languages(docs, model, lang_out="__lang", score_out="__score")
    return found.where(F.col("__lang") != language.UNKNOWN).select(docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without runs of lines that earlier ones have."""
    return lines.remove_repeated_lines(docs).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that benchmark items do not cover noticeably, without benchmark passages."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.decontaminate(docs, benchmark, max_span=decontamination.WINDOW - 1)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of a document stands in the training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("lines", new_lines),
    ("near_duplicates", one_of_each),
    ("benchmark", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, "corpus", name, fresh=True)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
