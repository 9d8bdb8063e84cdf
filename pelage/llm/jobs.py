"""The corpus operators applied to a folder of tables.

Each job takes ``(spark, data_dir)`` and returns one row per document, page or
piece, with digests of long results so that runs can be compared.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelage.llm import (chat, decontamination, exact, html, language, lines, packing, phrases,
                        secret_scan, simhash, substrings)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"),
                                  tokenizer_path("byte_bpe_50k.tiktoken"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in all documents, with a model fitted on the patterns' findings."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = secret_scan.fit_secret_model(secret_scan.labelled_findings(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("findings", lambda s: s["kind"] != "learned")
    return secret_scan.find_secrets(docs, model).select(
        "doc_id", *map(count, secret_scan.KINDS[:3]), F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("findings")).alias("spans"))


def remove_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete runs of lines that earlier documents already have."""
    return lines.remove_repeated_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "lines_removed", "text")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return html.main_text(_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def remove_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that earlier documents already have."""
    found = substrings.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints link at two or fewer bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting the language model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter is held out from fitting."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return language.identify_languages(docs.drop("lang"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document has."""
    found = decontamination.benchmark_overlap(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with equal texts; the largest id of a group stays."""
    return exact.exact_duplicates(_table(spark, data_dir, "documents"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words most often stand together."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read formatted windows back into one row of digests per conversation.

    ``windows`` comes from ``format_conversations``, whose partitions hold whole
    conversations in order. Turns that a window repeats are skipped.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv, own in groupby(rows(parts), key=lambda r: r["conv_id"]):
            turns, loss, n, lost, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for window in own:
                text = window["text"]
                chars += len(text)
                for turn in chat.read_turns(text)[window["repeated"]:]:
                    n += 1
                    turns.update(f"{turn.role}\n{turn.text}\n".encode())
                for target in window["targets"]:
                    learned = chat.unescape(text[target["start"]:target["stop"]])
                    lost += len(learned)
                    loss.update(learned.encode())
            out.append({"conv_id": conv, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": lost,
                        "loss_sha256": loss.hexdigest(), "formatted_chars": chars})
            if len(out) == 1024:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    return windows.mapInArrow(batches, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                       "loss_sha256 string, formatted_chars long")


def format_chats(turns: DataFrame) -> DataFrame:
    """Format conversations into training windows and digest what they hold."""
    return conversation_digests(chat.format_conversations(turns, tokenizer_path("byte_bpe_50k.json")))
