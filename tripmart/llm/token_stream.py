"""Packing by concatenation: all documents as one stream of tokens, cut into windows of a fixed length.

The place of a document in the stream is a prefix sum in two passes.  While
texts are tokenised, each task counts the tokens before every document of its
partition.  One total per partition then gives the tokens before each partition.
With both sums every row can cut its own document at the window boundaries: no
sort, no shuffle, and no task that sees more than its partition.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import bound_batches, documents, settle
from tripmart.llm.words import word_slices

CAPACITY = 4096
END_OF_TEXT = 2
VOCABULARY = "word_bpe_49k.json"
#: Words whose token ids a worker keeps for later batches, and how many are encoded at once.
REMEMBERED_WORDS, NEW_WORDS = 300_000, 20_000
#: Up to so many partition totals (16 bytes each) go to every task; more are joined by a shuffle.
BROADCAST_PARTITIONS = 1_000_000
#: Words that the vocabulary splits into letters and marks in a plain way.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*$%&#]*)")


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def word_encoder(vocabulary: str) -> Callable[[list[bytes]], list[bytes]]:
    """A function that gives the token ids of each of many words, from the text of the vocabulary file.

    Most words are letters with marks behind them at most.  To these the merges
    are applied directly and all at once, several times as fast as through the
    whole tokenizer, which handles the others.  A zero byte stands for the end of
    a word in the merge ranks; plain words have none of their own.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}
    special = {token["content"] for token in json.loads(vocabulary)["added_tokens"]}
    ranks = {}
    for token, rank in json.loads(vocabulary)["model"]["vocab"].items():
        if token not in special:
            stem = token.removesuffix("</w>")
            ranks[bytes(byte_of[c] for c in stem) + b"\0" * (stem != token)] = rank
    merges = tiktoken.Encoding("words", pat_str="[^ ]+", mergeable_ranks=ranks, special_tokens={})

    ends_word = np.array([token.endswith(b"\0") for token in sorted(ranks, key=ranks.get)])

    def encode(words: list[bytes]) -> list[bytes]:
        texts = [word.decode() for word in words]
        found = [PLAIN_WORD.fullmatch(text) for text in texts]
        plain = [match.groups() for match in found if match]
        ids = merges.encode_ordinary(" ".join(f"{a.lower()}\0 {b}\0" if b else f"{a.lower()}\0" for a, b in plain))
        ids = np.array(ids, dtype="<u4")
        parts = np.cumsum([2 if marks else 1 for _, marks in plain], dtype=np.int64)
        ends = (4 * (np.flatnonzero(ends_word[ids])[parts - 1] + 1)).tolist()
        data, begin, out = ids.tobytes(), 0, []
        ends.reverse()
        for text, match in zip(texts, found):
            if match:
                end = ends.pop()
                out.append(data[begin:end])
                begin = end
            else:
                out.append(np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes())
        return out

    return encode


def new_words(texts: list[bytes | None], known: dict[bytes, bytes]) -> Iterator[list[bytes]]:
    """Words of the texts that are not among the known ones, in lists that are not much longer than ``NEW_WORDS``."""
    new: set[bytes] = set()
    for text in texts:
        for words in word_slices(text):
            new.update([word for word in words if word not in known])
            if len(new) > NEW_WORDS:
                yield list(new)
                new = set()
    yield list(new)


def tokenize(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, stored with their place in the partition.

    Returns one row per document: the id, ``part`` (partition), ``before``
    (tokens of the partition before it), ``doc_tokens`` and ``token_ids``
    (little-endian unsigned 32-bit), the last of which is ``END_OF_TEXT``.
    NULL counts as an empty text.

    The vocabulary drops white space and never joins what it separates, so the ids
    of a text are those of its words in a row, and each word is tokenised once
    per worker while it stays remembered.
    """
    bound_batches(docs.sparkSession)
    with open(vocabulary, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(shared.value)
        part, before, known = TaskContext.get().partitionId(), 0, {}

        for batch in batches:
            texts = batch.column(1).to_pylist()
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for words in new_words(texts, known):
                known.update(zip(words, encode(words)))
            ids = [b"".join([*(b"".join([known[w] for w in words]) for words in word_slices(text)), end]) for text in texts]
            lengths = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            starts = before + np.cumsum(lengths) - lengths
            before += int(lengths.sum())
            columns = [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(starts), pa.array(lengths)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], names)

    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    names = [id_col, "part", "before", "doc_tokens", "token_ids"]
    schema = f"`{id_col}` {rows.schema[0].dataType.simpleString()}, part int, before long, doc_tokens long, token_ids binary"
    return settle(rows.mapInArrow(encode_partition, schema), "token-stream")


def tail_windows(length: int) -> list[int]:
    """Sizes of the last windows, all powers of two, so that none of them needs padding."""
    return [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]


def cut(tokens: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Cut the stream of :func:`tokenize` into windows; one row per piece of a document.

    Every window but the last few holds ``capacity`` tokens.  What remains at the
    end of the stream is cut into windows whose lengths are powers of two.
    A document on a boundary has one piece on each side.  Columns: those of
    ``tokens`` that name the document, ``start`` (tokens of the document before
    the piece), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` (place in the window).  An empty table gives an empty result.
    """
    spark = tokens.sparkSession
    totals = sorted(tuple(row) for row in tokens.groupBy("part").agg(F.sum("doc_tokens")).collect())
    ends = list(accumulate((n for _, n in totals), initial=0))
    firsts = spark.createDataFrame([(part, first) for (part, _), first in zip(totals, ends)], "part int, first long")
    if len(totals) <= BROADCAST_PARTITIONS:
        firsts = F.broadcast(firsts)
    full, rest = divmod(ends[-1], capacity)
    bounds = F.array(*[F.lit(full * capacity + n).cast("long") for n in accumulate(tail_windows(rest), initial=0)])

    def window_at(place):
        tail = F.size(F.filter(bounds, lambda bound: bound <= place)) - 1
        return F.when(place < full * capacity, (place - place % capacity) / capacity).otherwise(full + tail).cast("long")

    def first_of(window):
        return F.when(window <= full, window * capacity).otherwise(F.get(bounds, (window - full).cast("int")))

    def piece(window):
        begin = F.greatest(first_of(window), F.col("begin"))
        length = F.least(first_of(window + 1), F.col("begin") + F.col("doc_tokens")) - begin
        start = begin - F.col("begin")
        ids = F.substring("token_ids", (start * 4 + 1).cast("int"), (length * 4).cast("int"))
        return F.struct(
            start.alias("start"), length.alias("length"), F.crc32(ids).alias("ids_crc32"), F.col("doc_tokens"),
            window.alias("sequence_id"), (begin - first_of(window)).alias("offset"),
        )

    placed = tokens.join(firsts, "part").withColumn("begin", F.col("first") + F.col("before"))
    windows = F.sequence(window_at(F.col("begin")), window_at(F.col("begin") + F.col("doc_tokens") - 1))
    return placed.select(tokens.columns[0], F.inline(F.transform(windows, piece)))


def windowed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in windows of 4096 tokens, with a checksum of its ids."""
    return cut(tokenize(documents(spark, data_dir), vocabulary_path()))
