"""Statistics of whole texts, computed with Spark's own functions.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.tables import packed

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE_COUNTS = ("n_capitals", "n_digits", "n_marks", "n_lines")


def with_words(rows: DataFrame) -> DataFrame:
    """Add ``words``, the words of ``text`` in order (none: an empty array)."""
    trimmed = F.btrim("text", F.lit(SPACES))
    return rows.withColumn("words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN)))


def _repeat_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 3-word windows that occur at least twice in the text.

    The windows' hashes are sorted with their positions, so equal windows are
    neighbours: n log n work for any text, however repetitive.
    """
    words = F.col("words")
    window = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))
    rows = rows.withColumn("windows", F.when(F.size(words) >= 3, window))
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered)).drop("windows")
    twice = F.filter("ordered", lambda x, k: (
        F.coalesce(F.get("ordered", k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("ordered", k + 1)["h"] == x["h"], F.lit(False))
    ))
    rows = rows.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["i"]))).drop("ordered")
    covered = F.aggregate(
        F.transform("starts", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("starts", k + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, n: total + n,
    )
    # The id makes the count non-deterministic to the optimizer, which would
    # otherwise push filters below these steps and repeat them many times over.
    counted = F.when(F.monotonically_increasing_id() >= 0, F.coalesce(covered, F.lit(0)))
    return rows.withColumn("n_repeat_words", counted.cast("long")).drop("starts")


def text_statistics(docs: DataFrame, more: bool = False) -> DataFrame:
    """``row`` (the document as a struct) and the counts of its text, all long.

    n_words; word_chars (characters in words); n_symbols; n_dup_lines (lines
    with a word that equal an earlier line); n_repeat_words.  With ``more``
    also the columns of MORE_COUNTS.  A null or empty text has zeros.
    """
    rows = with_words(packed(docs))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    rows = rows.withColumn("lines", lines)
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    if more:
        counts |= {
            "n_capitals": F.regexp_count("text", F.lit("\\p{Lu}")),
            "n_digits": F.regexp_count("text", F.lit("[0-9]")),
            "n_marks": F.regexp_count("text", F.lit("[!?]")),
            "n_lines": F.size("lines"),
        }
    rows = rows.select("row", "words", *[c.cast("long").alias(k) for k, c in counts.items()])
    return _repeat_words(rows).drop("words").select("row", *COUNTS, *(MORE_COUNTS if more else ()))


def text_rates() -> dict[str, Column]:
    """Rates that hardly depend on a text's length, from the columns of text_statistics(more=True)."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "capital_share": F.col("n_capitals") / chars,
        "digit_share": F.col("n_digits") / chars,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
