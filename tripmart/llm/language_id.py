"""Language identification by known words, backing off to character n-grams.

A word that was seen in training counts by its logarithmic frequency in each
language.  An unseen word is scored by its letters: at each place the longest
known n-gram, falling back to shorter ones.  The sums over a whole text give
the probability of each language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import bound_batches, documents

UNDETERMINED = "und"
#: Texts of each language to learn from.
TRAINING_TEXTS = 2_000
#: Bounds of the model, which every task holds in memory.
MODEL_WORDS = 50_000
MODEL_NGRAMS = 50_000
LONGEST_NGRAM = 4
SMOOTHING = 0.5
#: Known words that every text is credited with, so that short texts are not judged by chance.
FEW_WORDS = 2
#: A task remembers the scores of so many words; then it starts afresh.
REMEMBERED_WORDS = 300_000


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of each language, given one word or one n-gram (``^`` and ``$`` mark word ends).

    ``words`` and ``ngrams`` give row numbers in the table of scores beside them.
    """

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    ngrams: dict[str, int]
    ngram_scores: np.ndarray
    #: By language, the share of a new text's words that ``words`` should hold.
    known_share: np.ndarray


def _scores(counts: DataFrame, unit: str, languages: list[str], most: int) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """The most frequent units of each language, ``most`` in all, by row number, their log-probabilities by language, and the share of each language that they cover.

    Units seen once do not count as covered, since a new text would bring others.
    """
    by_language = [F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"n{i}") for i, x in enumerate(languages)]
    totals = np.array(
        [float(x or 0) for x in counts.agg(*[F.sum(F.when(F.col("lang") == x, F.col("n"))) for x in languages]).first()]
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), unit))
    top = (
        counts.groupBy("lang", unit).agg(F.sum("n").alias("n")).withColumn("place", place)
        .groupBy(unit).agg(*by_language, F.min("place").alias("place"))
        .orderBy("place", unit).limit(most).drop("place").collect()
    )
    table = np.array([row[1:] for row in top], dtype=float).reshape(len(top), len(languages))
    # Unseen units are equally rare in all languages, else one with few texts would attract the words of others.
    frequency = np.log(table / np.maximum(totals, 1) + SMOOTHING / max(1, totals.max()))
    frequency -= np.logaddexp.reduce(frequency, axis=1, keepdims=True)
    return {row[0]: i for i, row in enumerate(top)}, frequency, np.where(table > 1, table, 0).sum(axis=0) / np.maximum(totals, 1)


def _sample_by_language(rows: DataFrame, size: int, lang_col: str, *keys: str) -> DataFrame:
    """About ``size`` rows of each language at most, all of a rare one, chosen by a hash of ``keys``."""
    slots = 2**31
    frequent = [(x, int(slots * size / n)) for x, n in rows.groupBy(lang_col).count().collect() if n > size]
    if not frequent:
        return rows
    limits = F.create_map(*[F.lit(x) for pair in frequent for x in pair])
    draw = F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(slots))
    return rows.filter(draw < F.coalesce(F.try_element_at(limits, F.col(lang_col)), F.lit(slots)))


def fit_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    training_texts: int = TRAINING_TEXTS,
) -> LanguageModel:
    """Learn from the rows with a language; of many, from about ``training_texts`` of each language."""
    rows = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = _sample_by_language(rows, training_texts, lang_col, id_col, text_col).select(
        F.col(lang_col).alias("lang"), F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+")).alias("word")
    )
    words = rows.filter("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n")).persist()
    languages = [row[0] for row in words.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0)), {}, np.zeros((0, 0)), np.zeros(0))
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    ngrams = words.select(
        "lang", "n",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.lit(LONGEST_NGRAM)),
                    lambda size: F.transform(
                        F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(marked) - size + 1)),
                        lambda at: F.substring(marked, at, size),
                    ),
                )
            )
        ).alias("gram"),
    )
    known, word_scores, known_share = _scores(words, "word", languages, MODEL_WORDS)
    grams, ngram_scores, _ = _scores(ngrams, "gram", languages, MODEL_NGRAMS)
    model = LanguageModel(languages, known, word_scores, grams, ngram_scores, known_share)
    words.unpersist()
    return model


class WordScores(dict):
    """Row number of each word in ``table``, whose rows are scores by language; row 0 is for no letters."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((2**16, len(model.languages)))
        self.known = np.zeros(2**16, dtype=bool)
        self.used = 1

    def __missing__(self, word: str) -> int:
        if not word.isalpha():  # numerals and signs that are no letters
            parts = "".join(c if c.isalpha() else " " for c in word).split()
            seen = all(part in self.model.words for part in parts)
            score = sum((self.table[self[part]] for part in parts), np.zeros(len(self.model.languages))) if parts else None
        else:
            row = self.model.words.get(word)
            seen = row is not None
            score = self.model.word_scores[row] if seen else self.by_letters(f"^{word}$")
        if score is None:
            self[word] = 0
            return 0
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.known = np.concatenate([self.known, np.zeros_like(self.known)])
        self.table[self.used], self.known[self.used] = score, seen
        self[word] = self.used
        self.used += 1
        return self.used - 1

    def by_letters(self, word: str) -> np.ndarray:
        """Mean over all places of the score of the longest known n-gram that starts there."""
        ngrams, found = self.model.ngrams, []
        for at in range(len(word)):
            for end in range(min(len(word), at + LONGEST_NGRAM), at, -1):
                row = ngrams.get(word[at:end])
                if row is not None:
                    found.append(row)
                    break
        return self.model.ngram_scores[found].mean(axis=0) if found else np.zeros(len(self.model.languages))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``familiarity``, from the whole text.

    ``score`` is the probability of that language among the learned ones.
    ``familiarity`` compares the number of known words with what is usual in
    the language: about 1 in a learned language and near 0 in a long text of
    another one.  A text of few words stays near 1.
    NULL, empty and other texts without a letter get ``und`` and 0, as do all
    texts if the model knows no language.  Ties go to the first language by
    name.  Columns of ``docs`` with the new names are replaced.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vars(model).values()))  # workers may lack this package

    @F.pandas_udf("lang_pred string, score double, familiarity double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = LanguageModel(*shared.value)
        tokens = re.compile(r"[^\W\d_]+").findall
        scores = WordScores(known)
        for texts in batches:
            found = []
            for text in texts:
                if len(scores) > REMEMBERED_WORDS:
                    scores = WordScores(known)
                rows = np.fromiter(map(scores.__getitem__, tokens((text or "").lower())), dtype=np.int64)
                if not known.languages or not rows.any():
                    found.append((UNDETERMINED, 0.0, 0.0))
                    continue
                total = scores.table[rows].sum(axis=0)
                best = int(total.argmax())
                usual = np.count_nonzero(rows) * known.known_share[best]
                familiarity = (np.count_nonzero(scores.known[rows]) + FEW_WORDS) / (usual + FEW_WORDS)
                found.append((known.languages[best], float(1 / np.exp(total - total[best]).sum()), float(familiarity)))
            yield pd.DataFrame(found, columns=["lang_pred", "score", "familiarity"])

    return docs.withColumn("_language", identify(F.col(text_col))).withColumns(
        {c: F.col(f"_language.{c}") for c in ("lang_pred", "score", "familiarity")}
    ).drop("_language")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them, chosen by id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_languages(docs.filter("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text", "familiarity")
