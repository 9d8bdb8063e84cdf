"""Removal of runs of lines that an earlier document already contains.

Lines are hashed, and winnowing keeps the smallest hash of every ``run``
consecutive lines as a fingerprint, so any repeated run of that length has a
fingerprint in common with its earlier copy. Fingerprints that occur once are
dropped, which leaves few lines. Around each remaining one the match is
extended both ways, one window of ``run`` lines after the other, as far as an
earlier place holds the same lines, and what is covered is deleted. Fewer lines
than ``run`` count as well if they hold many words: each such window is a
fingerprint of its own, so long paragraphs are found wherever they stand. Blank
lines are no part of a run, and runs of hardly any words, such as closing braces,
are left alone. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelage.session import checkpointed

RUN_LINES = 3

#: Fewer lines are a run too if they have more words than this together.
RUN_WORDS = 50

#: Any run has at least so many words.
LEAST_WORDS = 10


def _fingerprints(hashes: Column, run: int) -> Column:
    """Positions, from 1, of the smallest hash in each window of ``run`` lines."""
    def smallest(i: Column) -> Column:
        window = F.slice(hashes, i, run)
        return i + F.array_position(window, F.array_min(window)).cast("int") - 1

    starts = F.sequence(F.lit(1), F.size(hashes) - run + 1)
    return F.array_distinct(F.transform(starts, smallest))


def _total(words: Column) -> Column:
    return F.aggregate(words, F.lit(0), lambda a, b: a + b)


def _wordy(words: Column, run: int, run_words: int) -> Column:
    """First line and width of all windows under ``run`` lines with enough words."""
    def of_width(width: int) -> Column:
        def enough(i: Column) -> Column:
            return (i + width - 1 <= F.size(words)) & (_total(F.slice(words, i, width)) > run_words)

        return F.transform(F.filter(F.sequence(F.lit(1), F.size(words)), enough),
                           lambda i: F.struct(i.alias("first"), F.lit(width).alias("width")))

    return F.concat(*map(of_width, range(1, max(run, 2))))


def repeated_windows(lines: DataFrame, run: int = RUN_LINES, run_words: int = RUN_WORDS,
                     least_words: int = LEAST_WORDS) -> DataFrame:
    """Windows whose lines also stand at an earlier place.

    A window is ``run`` lines with ``least_words`` words, or fewer lines with more
    than ``run_words`` words.
    ``lines`` has one row per document: ``id``, ``version``, and the arrays
    ``hashes`` and ``words`` with every line's hash and number of words. Places
    are ordered by id and position. Returns ``id``, ``version``, ``start``, the
    window's first line, from 1, and ``width``, its number of lines.
    """
    long_enough = lines.where(F.size("hashes") >= run)
    marks = long_enough.select(
        "id", "version", "hashes", "words", F.explode(_fingerprints(F.col("hashes"), run)).alias("at"))
    first = F.greatest(F.lit(1), F.col("at") - run + 1)
    marks = marks.select("id", "version", F.element_at("hashes", F.col("at")).alias("mark"),
                         first.alias("first"), F.lit(run).alias("width"),
                         F.slice("hashes", first, F.col("at") - first + run).alias("near"),
                         F.slice("words", first, F.col("at") - first + run).alias("words")).where(
        _total(F.col("words")) >= least_words)
    wordy = lines.select("id", "version", "hashes", "words", F.inline(_wordy(F.col("words"), run, run_words)))
    near = F.slice("hashes", F.col("first"), F.col("width"))
    marks = marks.union(wordy.select("id", "version", F.xxhash64(near), "first", "width", near,
                                     F.slice("words", F.col("first"), F.col("width"))))
    again = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark")
    around = marks.join(again, "mark").select("id", "version", "first", "width", "near", "words", F.posexplode(
        F.sequence(F.lit(1), F.size("near") - F.col("width") + 1)).alias("shift", "place")).where(
        _total(F.slice("words", F.col("place"), F.col("width"))) >= least_words)
    windows = around.select("id", "version", (F.col("first") + F.col("shift")).alias("start"), "width",
                            F.slice("near", F.col("place"), F.col("width")).alias("window")).distinct()
    place = F.struct("id", "start")
    earliest = windows.groupBy("window").agg(
        F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    return windows.join(earliest, "window").where(place > F.col("earliest")).select(
        "id", "version", "start", "width")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          run: int = RUN_LINES, run_words: int = RUN_WORDS,
                          least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with every later copy of a run of lines deleted.

    A run is ``run`` or more consecutive lines with ``least_words`` words in any
    ``run`` of them, or fewer that have more than ``run_words`` words together, such
    as one long paragraph. Blank lines do not count; those inside a run go with it.

    All columns are returned, with the shortened text, and ``lines_removed`` is
    added. The copy in the document with the smallest id stays, within one
    document the first. Lines end at line feeds and are compared whole, without
    surrounding blanks. Empty and null texts stay as they are. Rows that share an id
    and text are one document and never shorten each other; a null id is smaller
    than any other.
    """
    text = F.col(text_col)
    version = F.xxhash64(text)
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    hashes = F.transform(filled, lambda line: F.xxhash64(F.trim(line)))
    words = F.transform(filled, lambda line: F.regexp_count(line, F.lit(r"\S+")))
    lines = checkpointed(docs.where(text.rlike(r"\S")).select(
        F.col(id_col).alias("id"), version.alias("version"), hashes.alias("hashes"), words.alias("words")))
    windows = repeated_windows(lines, run, run_words, least_words).groupBy("id", "version").agg(
        F.collect_set(F.struct("start", "width")).alias("windows"))
    gone = windows.select(F.col("id").alias("__id"), F.col("version").alias("__version"),
                          F.col("windows").alias("__windows"))
    joined = docs.join(gone, docs[id_col].eqNullSafe(gone["__id"])
                       & (version == gone["__version"]), "left")
    # Where the filled lines stand in the text, and from there, which lines go.
    joined = joined.withColumn("__own", F.when(F.col("__windows").isNotNull(), F.split(text, "\n")))
    joined = joined.withColumn("__filled", F.filter(
        F.transform("__own", lambda line, i: F.when(line.rlike(r"\S"), i + 1)), lambda i: i.isNotNull()))
    joined = joined.withColumn("__gone", F.array_distinct(F.flatten(F.transform("__windows", lambda w: F.sequence(
        F.element_at("__filled", w["start"]), F.element_at("__filled", w["start"] + w["width"] - 1))))))
    kept = F.array_except(F.sequence(F.lit(1), F.size("__own")), F.col("__gone"))
    shorter = F.array_join(F.transform(kept, lambda i: F.element_at("__own", i)), "\n")
    others = [c for c in docs.columns if c != "lines_removed"]
    return joined.withColumn("__text", F.when(F.col("__gone").isNull(), text).otherwise(shorter)).select(
        *[F.col("__text").alias(c) if c == text_col else F.col(f"`{c}`") for c in others],
        F.coalesce(F.size("__gone"), F.lit(0)).alias("lines_removed"))
