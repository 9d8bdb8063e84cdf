"""Language identification with string kernels.

Two texts are alike by the share of byte n-grams, one to three long, that both
contain. A bounded sample of labelled texts gives the landmarks of a Nyström
approximation of that kernel and one kernel ridge regression per language.
Texts are scored in segments, so that long ones do not contain every n-gram,
and many segments at once: a matrix of n-gram presence times the landmarks',
times the regressions' weights.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pelage.llm import words
from pelage.session import ship_library

UNKNOWN = "und"
SEGMENT = 2048
BATCH = 64
LANDMARKS = 128

#: Labelled texts of each language that a model is fitted on.
FIT_ROWS = 400

#: Letters lower-cased, other ASCII characters as blanks.
_FOLD = np.where(words.ALPHANUMERIC, words.LOWER, 0x20).astype(np.uint8)
_FOLD[0x30:0x3A] = 0x20

#: Where the presence of 1-, 2- and 3-grams is kept; longer ones are hashed.
_PAIRS, _TRIPLES, _WIDTH = 256, 256 + 4096, 256 + 4096 + 8192
_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")


def _has_letter(text: str) -> bool:
    """Signs such as ½ and ² are numbers, not letters."""
    return any(m[0].isalpha() for m in _LETTER_OR_NUMBER.finditer(text))


def _presence(data: np.ndarray, segment: np.ndarray, n: int) -> np.ndarray:
    """Which n-grams occur in each of n segments; ``segment`` is that of each byte."""
    out = np.zeros((n, _WIDTH), np.float32)
    flat, row = out.ravel(), segment * _WIDTH
    code = data.astype(np.uint32)
    flat[row + code] = 1
    code = code[:-1] << np.uint32(8) | code[1:]
    inside = segment[:-1] == segment[1:]
    flat[(row[:-1] + _PAIRS + (code * np.uint32(2654435761) >> np.uint32(20)))[inside]] = 1
    code = code[:-1] << np.uint32(8) | data[2:]
    inside = segment[:-2] == segment[2:]
    flat[(row[:-2] + _TRIPLES + (code * np.uint32(2246822519) >> np.uint32(19)))[inside]] = 1
    return out


def _segments(texts: pa.Array):
    """The n-gram presence of all segments, in batches, with text and length."""
    for chunk in words.chunks(texts, words.ALPHANUMERIC):
        data = _FOLD[chunk.data]
        begin = [np.arange(a, b, SEGMENT) for a, b in zip(chunk.text_start, chunk.text_start[1:])]
        owner = np.repeat(np.arange(len(chunk)), [len(b) for b in begin]) + chunk.first
        starts = np.concatenate([*begin, chunk.text_start[-1:]])
        for i in range(0, len(owner), BATCH):
            edge = starts[i:i + BATCH + 1]
            size = np.diff(edge)
            part = _presence(data[edge[0]:edge[-1]], np.repeat(np.arange(len(size)), size), len(size))
            yield part, owner[i:i + BATCH], size


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray   # n-gram presence over the root of its sum, a column each
    weights: np.ndarray     # of each language and landmark
    bias: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], landmarks: int = LANDMARKS,
            ridge: float = 0.01) -> LanguageModel:
        """Landmarks are the first texts of each language, in equal numbers."""
        names = sorted(set(languages))
        if not names:
            return cls([], np.zeros((_WIDTH, 0), np.float32), np.zeros((0, 0)), np.zeros(0))
        label = np.array([names.index(x) for x in languages])
        chosen = np.concatenate([np.flatnonzero(label == i)[:max(1, landmarks // len(names))]
                                 for i in range(len(names))])
        basis = np.concatenate([_unit(x) for x, _, _ in _segments(
            pa.array([texts[i][:SEGMENT // 4] for i in chosen], pa.string()))]).T.copy()
        value, vector = np.linalg.eigh(basis.T.astype(float) @ basis)
        usable = value > 1e-6 * value[-1]
        root = vector[:, usable] / np.sqrt(value[usable])
        near, owner = [], []
        for x, rows, _ in _segments(pa.array(texts, pa.string())):
            near.append(_unit(x) @ basis)
            owner.append(rows)
        near = np.concatenate(near) @ root
        near = np.concatenate([near, np.ones((len(near), 1))], axis=1)
        goal = np.where(label[np.concatenate(owner)][:, None] == np.arange(len(names)), 1.0, -1.0)
        penalty = ridge * len(near) * np.eye(near.shape[1]) / near.shape[1]
        penalty[-1, -1] = 0
        solved = np.linalg.solve(near.T @ near + penalty, near.T @ goal)
        return cls(names, basis, (root @ solved[:-1]).astype(np.float32), solved[-1])

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        total = np.zeros((len(texts), max(1, len(self.languages))))
        size = np.zeros(len(texts))
        if self.languages:
            for x, owner, n in _segments(texts):
                scores = (_unit(x) @ self.landmarks) @ self.weights + self.bias
                np.add.at(total, owner, scores * n[:, None])
                np.add.at(size, owner, n)
        best = total.argmax(axis=1)
        score = np.clip((total[np.arange(len(texts)), best] / np.maximum(size, 1) + 1) / 2, 0, 1)
        known = [bool(self.languages and t.is_valid and _has_letter(t.as_py())) for t in texts]
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                [float(s) if k else 0.0 for s, k in zip(score, known)])


def _unit(presence: np.ndarray) -> np.ndarray:
    presence /= np.sqrt(presence.sum(axis=1, keepdims=True))
    return presence


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", rows: int = FIT_ROWS,
                       landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on ``rows`` texts of each language, chosen by a hash of their id.

    Of each text one segment is used, at a place the hash gives. Rows without a
    text or language are left out; without any row, every text is unknown.
    """
    key = F.xxhash64(id_col, text_col)
    place = F.pmod(key, F.greatest(F.length(text_col) - SEGMENT // 2, F.lit(1))).cast("int")
    usable = labelled.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull())
    drawn = usable.select(
        F.col(lang_col).alias("lang"), key.alias("key"),
        F.substring(F.col(text_col), place + 1, F.lit(SEGMENT // 2)).alias("text"))
    order = Window.partitionBy("lang").orderBy("key", "text")
    sample = drawn.withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows)
    found = sorted(sample.select("lang", "key", "text").collect())
    return LanguageModel.fit([r.text for r in found], [r.lang for r in found], landmarks)


def language(text: Column, model: LanguageModel, spark) -> Column:
    """The language of a text column and its score from 0 to 1, as a struct.

    Texts that are null or have no letter are ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    def batch(texts: pa.Array) -> pa.Array:
        lang, score = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                          ["lang", "score"])

    return F.arrow_udf(batch, "struct<lang: string, score: double>")(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       lang_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """``docs``, all columns, with the predicted language and its score.

    Whole texts are scored: a long one by the mean over its segments. Existing
    columns of the output names are replaced.
    """
    ship_library(docs.sparkSession)
    found = docs.withColumn("__language", language(F.col(text_col), model, docs.sparkSession))
    return found.withColumns({lang_out: F.col("__language.lang"),
                              score_out: F.col("__language.score")}).drop("__language")
