"""Quality rules for documents: fixed limits, and outliers among texts of the same language and source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.robust_outliers import with_distances
from starmart.llm.storage import stored

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
#: Percent of the words that may stand in repeated windows of three.
MAX_REPEATED = 50
#: Largest squared distance from the centre of the language and source.
MAX_DISTANCE = 220.0
#: Least standard deviation of a transformed statistic; many are the same in nearly all clean texts.
FLOOR = 0.1
_WORD = r"[^\x20\x09-\x0D]+"


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``STATISTICS`` of ``text``; columns of these names are replaced.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    lines with a word that equal an earlier one, ``n_repeat_words`` the words
    in windows of three that occur twice or more, the first time included.
    Null is an empty text.
    """
    columns = [c for c in docs.columns if c.lower() not in STATISTICS]
    body = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*columns).alias("row"), body.alias("body"), F.regexp_extract_all(body, F.lit(_WORD), 0).alias("words"))
    hashed = F.transform(
        F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("at")),
    )
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(_WORD))
    rows = rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.regexp_replace("body", "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.sort_array(hashed).alias("windows"),
    )
    repeated = F.filter(
        "windows",
        lambda w, i: F.coalesce(w["h"] == F.get("windows", i - 1)["h"], F.lit(False)) | F.coalesce(w["h"] == F.get("windows", i + 1)["h"], F.lit(False)),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last")),
        lambda acc: acc["n"].cast("long"),
    )
    return rows.select(
        "row.*",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )


def with_verdicts(rows: DataFrame) -> DataFrame:
    """``rows``, a stored table with ``STATISTICS``, ``lang`` and ``source``, with ``base_failed``, ``distance`` and ``kept``.

    Texts that are too short or repeat too much fail outright.  The others are
    compared with those of their language and source: word length, symbols,
    repeated lines and repeated words, on logarithmic scales.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    names = [c for c in rows.columns if c.lower() not in ("base_failed", "distance", "kept")]
    n = F.col("n_words")
    shapes = {
        "length": F.log(n) / 4,
        "word_length": F.log(F.col("word_chars") / n),
        "symbols": F.log1p(20 * F.col("n_symbols") / n),
        "lines": F.log1p(20 * F.col("n_dup_lines") / n),
        "repeats": F.log1p(5 * F.col("n_repeat_words") / n),
    }
    row = rows.select(
        F.struct(*names).alias("row"), "lang", "source", failed.alias("base_failed"), *[F.when(~failed, v).alias(k) for k, v in shapes.items()]
    )
    judged = with_distances(row, list(shapes), ["lang", "source"], "distance", FLOOR)
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    return judged.select("row.*", "base_failed", "distance", kept.alias("kept"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``, without its text: ``doc_id``, ``STATISTICS``, ``base_failed``, ``kept``, ``distance``."""
    rows = stored(with_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text"), "statistics")
    return with_verdicts(rows).select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, columns as they are."""
    columns = docs.columns
    rows = stored(with_statistics(docs.select(F.struct(*columns).alias("document"), "lang", "source", "text")).drop("text"), "documents")
    return with_verdicts(rows).where("kept").select("document.*")
