"""All stages of the corpus pipeline in a row, also with shared ids and without any labels."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(params=["labelled", "without labels"])
def corpus(request, spark, sf001, fresh_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    shared = docs.limit(5).withColumn("text", F.concat(F.lit("Another opening. "), F.reverse("text")))  # made up, with ids in use
    docs = docs.unionByName(shared)
    if request.param == "without labels":
        docs, labels = docs.withColumn("lang", F.lit(None).cast("string")), labels.limit(0)
    docs.write.parquet(f"{fresh_dir}/documents.parquet")
    labels.write.parquet(f"{fresh_dir}/labels.parquet")
    return fresh_dir, request.param


def test_all_stages(spark, corpus):
    folder, kind = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    kept = {piece.doc_id for piece in pieces}
    assert kept <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(kept) > 0.7 * docs.count()
    if kind == "without labels":
        assert corpus_pipeline.known_language(spark, docs, folder).count() == docs.count()
