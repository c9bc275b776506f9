"""Packing of tokenised documents into training sequences of a fixed length.

All pieces of one length are alike, so the number of sequences depends only on
how many pieces have each length.  That histogram has at most ``capacity``
entries whatever the size of the corpus.  A configuration linear program over
it (which combinations of lengths to use, and how often) is solved by
multiplicative weights: lengths that are still short of room get a higher
price, and a knapsack dynamic program finds the combinations worth most at
these prices.  The solution is rounded down to whole sequences, the pieces left
over are packed best fit, and Spark then gives every piece its place.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import bound_batches, documents, settle

CAPACITY = 2048
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Where a text holds this string, it is one token.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: How byte-level BPE splits a text before it merges.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts without a run of white space.
SPLIT_SINGLE_SPACES = SPLIT_PATTERN.replace(r"|\s+(?!\S)", "")
#: White space beside white space, in the syntax of Arrow.
SPACE_RUN = r"[\t-\r\x{85}\pZ][\t-\r\x{85}\pZ]"

PRICING_ROUNDS = 60
#: Share of the pieces still without room that one round may place.
STEP = 0.5
#: How fast the price of a length falls as its pieces find room.
PRICE_SLOPE = 1.0
#: Combinations worth this share of the best one are used in the same round.
NEAR_BEST = 0.5
#: Pieces of one length are numbered in groups of about this size.
GROUP_ROWS = 50_000


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file of the byte-level vocabulary in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def text_encoder(merge_ranks: bytes) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """A function that gives the token ids of each text of an array, from the rank file of the vocabulary.

    Only where white space follows white space does the split depend on what comes next.
    Other texts are split by a pattern that need not look ahead, which is faster.  NULL counts as an empty text.
    """
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, merge_ranks.splitlines())}

    @cache
    def encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS)

    def encode(texts: pa.Array) -> Iterator[np.ndarray]:
        for text, has_run in zip(texts, pc.match_substring_regex(texts, SPACE_RUN).to_pylist()):
            pattern = SPLIT_PATTERN if has_run else SPLIT_SINGLE_SPACES
            yield encoding(pattern).encode_to_numpy(text.as_py() or "", allowed_special="all")

    return encode


def tokenized_pieces(
    docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every whole text, cut into pieces of at most ``capacity`` tokens.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length`` and ``token_ids`` (little-endian
    unsigned 32-bit).  Each document ends with the token ``END_OF_TEXT``.  Only
    documents over ``capacity`` are cut; their first piece takes the remainder.
    NULL counts as an empty text, whose only token is the end.  The string of a
    special token in a text is that token, as in the tokenizers library.
    """
    bound_batches(docs.sparkSession)
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_ids = text_encoder(ranks.value)

        def pieces(ids: np.ndarray) -> list[bytes]:
            ids = np.append(ids, END_OF_TEXT).astype("<u4")
            first = len(ids) % capacity or capacity
            return [ids[:first].tobytes(), *(ids[at : at + capacity].tobytes() for at in range(first, len(ids), capacity))]

        for texts in batches:
            yield pa.array([pieces(ids) for ids in token_ids(texts)], pa.list_(pa.binary()))

    length = F.expr("octet_length(token_ids) div 4")
    first = F.expr("octet_length(pieces[0]) div 4")
    # Every document has a piece.  The inner form of posexplode would first filter by the array's size, and so encode each text twice.
    return (
        docs.select(F.col(id_col), encode(F.col(text_col)).alias("pieces"))
        .select(id_col, first.alias("first"), F.posexplode_outer("pieces").alias("piece", "token_ids"))
        .select(
            id_col,
            "piece",
            F.when(F.col("piece") == 0, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity).cast("long").alias("start"),
            length.cast("long").alias("length"),
            "token_ids",
        )
    )


def _best_combinations(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack values and first choices for every room from 0 to ``capacity``."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(lengths[0]), capacity + 1):
        fits = np.searchsorted(lengths, room, "right")
        worth = value[room - lengths[:fits]] + prices[:fits]
        best = fits - 1 - int(worth[::-1].argmax())  # of equals the longest piece
        value[room], choice[room] = worth[best], best
    return value, choice


def solve_configurations(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = PRICING_ROUNDS
) -> dict[tuple[int, ...], float]:
    """Fractional number of sequences per combination of lengths, by multiplicative weights.

    In every round the combinations that are worth most at the current prices
    are found, one for each length that starts a sequence, and used in
    proportion to the pieces still without room.
    """
    covered, used = np.zeros(len(lengths)), Counter()
    for _ in range(rounds):
        weights = np.exp(-PRICE_SLOPE * covered)
        prices = weights * lengths / capacity  # a piece is worth its tokens, more if its length lags behind
        value, choice = _best_combinations(lengths, prices, capacity)
        worth = prices + value[capacity - lengths]
        starts = np.flatnonzero(worth >= NEAR_BEST * worth.max())
        need = counts * np.maximum(0, 1 - covered)
        steps, going, room = [(np.arange(len(starts)), starts)], np.arange(len(starts)), capacity - lengths[starts]
        while len(going := going[choice[room[going]] >= 0]):
            items = choice[room[going]]
            steps.append((going, items))
            room[going] -= lengths[items]
        asked = np.zeros(len(lengths))
        for rows, items in steps:
            np.add.at(asked, items, need[starts[rows]])
        # Each combination gives way to the length it asks for that is shortest of pieces.
        crowd, load = np.ones(len(starts)), asked / np.maximum(need, 1e-9)
        for rows, items in steps:
            np.maximum.at(crowd, rows, load[items])
        times, members = STEP * need[starts] / crowd, [[] for _ in starts]
        for rows, items in steps:
            np.add.at(covered, items, times[rows] / counts[items])
            for row, item in zip(rows.tolist(), items.tolist()):
                members[row].append(item)
        for combination, n in zip(members, times.tolist()):
            used[tuple(sorted(combination, reverse=True))] += n
    return used


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths (length -> pieces) and how many sequences use each; they hold every piece."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[x] for x in lengths.tolist()], dtype=np.int64)
    left, plan = counts.copy(), []

    def use(combination: Counter, times: float) -> None:
        times = min(int(times), *(int(left[i]) // n for i, n in combination.items()))
        if times:
            for i, n in combination.items():
                left[i] -= n * times
            plan.append(({int(lengths[i]): n for i, n in combination.items()}, times))

    for combination, times in sorted(solve_configurations(lengths, counts, capacity).items(), key=lambda x: (-x[1], x[0])):
        use(Counter(combination), times)
    while left.any():
        combination, room, rest = Counter(), capacity, left.copy()
        while len(fitting := np.flatnonzero(rest[: np.searchsorted(lengths, room, "right")])):
            best = int(fitting[-1])
            n = min(int(rest[best]), room // int(lengths[best]))
            combination[best] += n
            rest[best] -= n
            room -= n * int(lengths[best])
        use(combination, counts.sum())
    return plan


def _slots(plan: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """For each length, runs of places in the order in which its pieces are numbered."""
    rows, taken, sequence = [], Counter(), 0
    for combination, times in plan:
        offset = 0
        for length, n in combination.items():
            rows.append((length, taken[length], sequence, n, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "per_sequence", "offset"]).sort_values(
        ["length", "first"], ignore_index=True
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    Pieces fill their sequence without gaps from offset 0, and no sequence holds
    more than ``capacity`` tokens.  Longer pieces and lengths below 1 are
    errors.  Columns of ``pieces`` with the new names are replaced.  The plan is made from the histogram of lengths alone; pieces of a
    common length are numbered in groups, so no task gets them all.  An empty
    table gives an empty result.
    """
    stored = settle(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    histogram = {row[0]: row[1] for row in stored.groupBy(length_col).count().collect()}
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    slots = _slots(plan_sequences(histogram, capacity))
    shared = stored.sparkSession.sparkContext.broadcast(slots)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        table = shared.value
        key = np.int64(2**48)
        at = np.searchsorted(table["length"].to_numpy() * key + table["first"].to_numpy(), length * key + number, "right") - 1
        run = table.iloc[at]
        nth = number.to_numpy() - run["first"].to_numpy()
        per = run["per_sequence"].to_numpy()
        return pd.DataFrame(
            {
                "sequence_id": run["sequence"].to_numpy() + nth // per,
                "offset": run["offset"].to_numpy() + nth % per * length.to_numpy(),
            }
        )

    groups = -(-sum(histogram.values()) // GROUP_ROWS) or 1
    group = [length_col, "_group"]
    grouped = stored.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    sizes = grouped.groupBy(*group).count()
    before = Window.partitionBy(length_col).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(*group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    numbered = grouped.withColumn("_nth", F.row_number().over(Window.partitionBy(*group).orderBy("_row")) - 1)
    placed = numbered.join(firsts, group).withColumn("_place", place(F.col(length_col), F.col("_before") + F.col("_nth")))
    others = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*others, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document, with a checksum of its token ids."""
    pieces = tokenized_pieces(documents(spark, data_dir), vocabulary_path())
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))
