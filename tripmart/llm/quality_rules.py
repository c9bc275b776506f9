"""Line-first quality rules.

Each line of a text is judged on its own: navigation bars, shouting, symbol
noise, page furniture and lines without the end of a sentence are removed.  A document is rejected if too little of its text is left, or if the
whole text fails the basic length and repetition rules.  Everything is a
built-in expression over one row, so no rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import documents

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Smallest share of a text's characters that must survive the line rules.
MIN_KEPT_SHARE = 0.5
#: A line may hold at most this many symbols or separators per word.
MAX_SYMBOLS_PER_WORD = 0.3
#: A line with a greater share of its words in capitals is shouting.
MAX_CAPITAL_SHARE = 0.6
#: Running text ends like a sentence or holds the end of one.
SENTENCE_END = r"""[.!?…。！？:;"'”’»)\]]$|[.!?…。！？][\x20\x09-\x0D]"""
#: Phrases of page furniture; a short line with one of them is boilerplate.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "lorem ipsum",
    "enable javascript",
)
BOILERPLATE_MAX_WORDS = 15


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column) -> Column:
    """Words between ASCII white space; NULL gives none."""
    parts = F.split(F.coalesce(text, F.lit("")), WHITE_SPACE)
    return F.filter(parts, lambda w: w != "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside windows of ``window`` words that occur at least twice.

    Windows are compared by a 64-bit hash of their words.  Sorting (hash, place)
    brings equal windows side by side; the places of those are sorted again and
    the words that they cover are counted once.
    """

    def hashes(w: Column) -> Column:
        places = F.when(F.size(w) >= window, F.sequence(F.lit(0), F.size(w) - window)).otherwise(
            F.array().cast("array<int>")
        )
        return F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    def same_as_neighbour(pairs: Column) -> Column:
        def kept(pair: Column, i: Column) -> Column:
            return (F.get(pairs, i - 1)["h"] == pair["h"]) | (F.get(pairs, i + 1)["h"] == pair["h"])

        return F.array_sort(F.transform(F.filter(pairs, lambda p, i: F.coalesce(kept(p, i), F.lit(False))), lambda p: p["i"]))

    def covered(places: Column) -> Column:
        gaps = F.transform(
            places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(window)), F.lit(window))
        )
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def count(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            _let(_let(pairs, same_as_neighbour), covered)
        )

    return _let(_let(words, hashes), count)


def line_passes(line: Column) -> Column:
    """Whether one line reads like running text.

    Lines without a word pass: they carry no text and keep paragraphs apart.
    """
    trimmed = F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")

    def judge(text: Column) -> Column:
        n_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
        symbols = F.regexp_count(text, F.lit(SYMBOLS))
        capitals = F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{Ll}]*\p{Lu}[^\x20\x09-\x0D\p{Ll}]+(?![^\x20\x09-\x0D])"))
        furniture = F.lit(False)
        for phrase in BOILERPLATE:
            furniture = furniture | F.contains(F.lower(text), F.lit(phrase))
        return (text == "") | (
            text.rlike(SENTENCE_END)
            & (symbols <= n_words * MAX_SYMBOLS_PER_WORD)
            & (capitals <= F.greatest(F.lit(2), n_words * MAX_CAPITAL_SHARE))
            & ~(furniture & (n_words <= BOILERPLATE_MAX_WORDS))
        )

    return _let(trimmed, judge)


def clean_lines(docs: DataFrame, text_col: str = "text", min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """Judge every document, first line by line and then as a whole.

    Adds to the columns of ``docs``: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept`` and ``clean_text`` (the lines that pass).  A column of ``docs``
    with one of these names is replaced.  NULL and empty texts have no words,
    fail the basic rules and get an empty ``clean_text``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = docs.withColumns({"_words": split_words(F.col(text_col)), "_lines": F.split(text, "\n")})
    worded = F.filter("_lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = measured.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.concat_ws("", "_words")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": _let(worded, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")),
            "clean_text": F.concat_ws("\n", F.filter("_lines", line_passes)),
        }
    ).drop("_words", "_lines")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    left = F.char_length("clean_text") >= min_kept_share * F.char_length(text)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & left)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the verdict of every document."""
    return clean_lines(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
