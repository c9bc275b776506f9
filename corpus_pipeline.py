"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
stored as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import exact_dedup, language_id, packing, similar_texts, source_mixing
from tripmart.llm.tables import discard, documents, numbered, settle, without_rows

#: Texts whose likeliest language is less probable than this are dropped.
MIN_LANGUAGE_SCORE = 0.5
#: Tables between the stages hold whole texts, so that their row groups are kept small.
ROW_GROUP_BYTES = 16 * 2**20
#: Texts with less than this part of the known words that are usual in their language are dropped.
MIN_FAMILIARITY = 0.4


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters, texts that no language fits clearly and texts in a language that was not learned.

    If no document names its language, there is nothing to learn from and all stay.
    """
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs
    aside = {c: f"_{c}" for c in ("lang_pred", "score", "familiarity")}
    found = language_id.identify_languages(docs.withColumnsRenamed(aside), model)
    fits = (F.col("score") >= MIN_LANGUAGE_SCORE) & (F.col("familiarity") >= MIN_FAMILIARITY)
    kept = found.filter((F.col("lang_pred") != language_id.UNDETERMINED) & fits)
    return kept.drop(*aside).withColumnsRenamed({there: c for c, there in aside.items()})


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of those with equal text."""
    return exact_dedup.drop_copies(docs, plain_read=True)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (five-word n-grams, 80 %)."""
    rows = numbered(docs, "doc_id", plain_read=True)
    groups = settle(similar_texts.find_similar(rows, "_row"), "similar")
    return without_rows(rows, groups.filter("_row.number <> component_id.number"))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep clean text and sample noisy and toxic text down to their target shares beside it.

    Without a labelled document nothing tells them apart, and all stay.
    """
    labels = source_mixing.labelled_domains(spark.read.parquet(f"{data_dir}/labels.parquet"))
    rows = numbered(docs, "doc_id", plain_read=True)
    labelled = rows.select("_row", "doc_id").join(labels, "doc_id").select("_row", "domain")
    if labelled.isEmpty():
        return docs
    rates = source_mixing.mix(rows, labelled, source_mixing.TARGET_WEIGHTS, "_row", whole="clean")
    draw = F.pmod(F.xxhash64(F.lit("mixing"), "_row"), F.lit(2**31)) / 2**31
    return without_rows(rows, settle(rates.filter(draw >= F.col("rate")).select("_row"), "not-sampled"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.tokenized_pieces(docs, packing.vocabulary_path())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed_to_targets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        before, docs = docs, settle(stage(spark, docs, data_dir), name.replace(" ", "-"), ROW_GROUP_BYTES)
        discard(before)
    return docs
