"""An n-gram language model in an Elias-Fano trie, and scores of texts under it.

A node of the trie is an n-gram.  The nodes of a level stand in the order of
their contexts, which are the nodes of the level above, and then of their last
words.  Each node keeps only that word and its smoothed probability as a 16-bit
code; rising pointers in Elias-Fano form lead from a context to its range of
nodes.  To find an n-gram, the pointers are read in place and its last word is
searched for within the context's range; nothing is unpacked.  A context also
keeps a code of the weight that it leaves to shorter n-grams.  Words, the first
level, have exact counts instead.  Smoothing is by absolute discounting.

Tasks count the n-grams of many texts at a time and deal them out by ranges of
the trie; one file in the shared folder holds each range.  A range has about as
many training tokens as any other, so a frequent context spans several files.
Tasks map one file at a time into memory.  The driver keeps a few numbers for
each file.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import bound_batches, documents, portions, scratch_path, settle

ORDER = 3
DISCOUNT = 0.75
#: Difference in log10 probability between one 16-bit code and the next.
STEP = 1 / 4096
#: A file holds the n-grams of about so many training tokens.
TOKENS_PER_FILE = 1_000_000
#: Characters of text that a task splits into words at once, and tokens that it looks up at once.
PORTION = 2_000_000
TOKENS = 500_000
#: Word hashes are below this number.
HASHES = 2**63
#: A worker keeps so many files of a folder that is not mounted.
FETCHED_FILES = 64

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
#: Place of the k-th one in each byte.
_ONES = np.argsort(1 - _BITS.astype(np.int8), axis=1, kind="stable")
_EACH_BYTE, _HIGH_BITS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


def pack_rising(values: np.ndarray) -> bytes:
    """Elias-Fano form of rising unsigned numbers: low bytes as they are, high parts as gaps in unary.

    The ones before every eight bytes of the unary part are stored as well, so
    that a number can be read by its place.
    """
    values = values.astype(np.uint64)
    rest = values - values[0]
    width = max(0, int(rest[-1]).bit_length() - len(values).bit_length() + 7) // 8
    high = (rest >> np.uint64(8 * width) if width < 8 else rest * np.uint64(0)).astype(np.int64)
    gaps = np.zeros(-(-(int(high[-1]) + len(values)) // 64) * 64, dtype=np.uint8)
    gaps[high + np.arange(len(values))] = 1
    unary = np.packbits(gaps)
    ones = np.cumsum(gaps.reshape(-1, 64).sum(axis=1)) - gaps.reshape(-1, 64).sum(axis=1)
    low = rest.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    head = np.array([len(values), width, len(ones), values[0]], dtype="<u8")
    return head.tobytes() + ones.astype("<u4").tobytes() + unary.tobytes() + low.tobytes()


class Rising:
    """The numbers behind :func:`pack_rising`; ``size`` is how many bytes they take."""

    def __init__(self, data: np.ndarray):
        self.n, self.width, blocks, self.first = data[:32].view("<u8").tolist()
        at = 32 + 4 * blocks
        self.ones = data[32:at].view("<u4")
        self.unary = data[at : at + 8 * blocks].reshape(blocks, 8)
        self.size = at + 8 * blocks + self.n * self.width
        self.low = data[at + 8 * blocks : self.size].reshape(self.n, self.width)

    def _number(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        number = high.astype(np.uint64) << np.uint64(8 * self.width) if self.width < 8 else np.zeros(len(high), dtype=np.uint64)
        for k in range(self.width):
            number |= low[:, k].astype(np.uint64) << np.uint64(8 * k)
        return number + np.uint64(self.first)

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at these places, read without unpacking the others."""
        block = np.searchsorted(self.ones, places.astype(np.uint32), "right") - 1
        left, own = (places - self.ones[block]).astype(np.uint64), self.unary[block]
        # Byte k of ``until`` counts the ones up to and with byte k; all eight are compared with ``left`` at once.
        until = np.bitwise_count(own).view("<u8")[:, 0] * _EACH_BYTE
        byte = np.bitwise_count((left * _EACH_BYTE + _HIGH_BITS - until) & _HIGH_BITS)
        left -= (until << np.uint64(8)) >> (np.uint64(8) * byte) & np.uint64(255)
        return self._number(64 * block + 8 * byte.astype(np.int64) + _ONES[own[np.arange(len(places)), byte], left] - places, self.low[places])

    def all(self) -> np.ndarray:
        return self._number(np.flatnonzero(np.unpackbits(self.unary)) - np.arange(self.n), self.low)


def successor(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """First place from ``low`` on, and before ``high``, whose value is at least ``wanted``; else ``high``."""
    size = high.astype(np.int64) - low
    order = np.argsort(-size)  # so that the ranges that a step fits into come first
    low, size, wanted = low[order].astype(np.int64), size[order], wanted[order]
    less, by_size = np.zeros(len(order), dtype=np.int64), -size
    for step in (1 << k for k in reversed(range(int(size.max(initial=0)).bit_length()))):
        n = np.searchsorted(by_size, -step, "right")
        then = less[:n] + step
        last = np.minimum(then, size[:n])
        less[:n] += step * ((then == last) & (values[low[:n] + last - 1] < wanted[:n]))
    found = np.empty_like(low)
    found[order] = low + less
    return found


def to_codes(logs: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-logs / STEP), 2**16 - 1).astype("<u2")


def range_of(firsts: tuple[np.ndarray, np.ndarray], context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The last range that begins at or before each n-gram, given the first context and word of every range."""
    low, high = (np.searchsorted(firsts[0], context, side) for side in ("left", "right"))
    return successor(firsts[1], low, high, word + 1) - 1


class Trie:
    """``levels[n - 1]`` names the files of order n; ``total`` and ``distinct`` are training tokens and words."""

    def __init__(self, levels: list[dict[str, np.ndarray]], total: int = 0, distinct: int = 0):
        self.levels, self.total, self.distinct, self.fetched = levels, total, distinct, {}

    def mapped(self, uri: str) -> np.ndarray:
        """The bytes of a file, mapped into memory; one that is not mounted is first copied to an unnamed file."""
        import shutil
        import tempfile

        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(uri)
        if isinstance(system, fs.LocalFileSystem):
            return np.asarray(np.memmap(path, dtype=np.uint8, mode="r"))
        if uri not in self.fetched:
            if len(self.fetched) >= FETCHED_FILES:
                del self.fetched[next(iter(self.fetched))]
            with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:
                shutil.copyfileobj(source, copy)
                copy.flush()
                self.fetched[uri] = np.asarray(np.memmap(copy, dtype=np.uint8, mode="r"))
        return self.fetched[uri]

    def find(self, order: int, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nodes (-1: none), their values (counts of words, else codes) and the codes of their contexts' weights."""
        level = self.levels[order - 1]
        node, value, weight = np.full(len(word), -1), np.zeros(len(word), dtype=np.int64), np.zeros(len(word), dtype=np.int64)
        if not len(level["file"]) or not len(word):
            return node, value, weight
        own = range_of((level["context"], level["word"]), context, word)
        by_file = np.argsort(own, kind="stable")
        for rows in np.split(by_file, np.flatnonzero(np.diff(own[by_file])) + 1):
            i = own[rows[0]]
            data, n, contexts = self.mapped(level["file"][i]), int(level["nodes"][i]), int(level["contexts"][i])
            if order == 1:
                words, values = data[: 8 * n].view("<i8"), data[8 * n :].view("<i8")
                at, end = np.searchsorted(words, word[rows]), np.full(len(rows), n)
            else:
                words, values = data[: 8 * n].view("<i8") if level["wide"][i] else data[: 4 * n].view("<u4"), None
                rest = data[words.nbytes :]
                values, weights = rest[: 2 * n].view("<u2"), rest[2 * n : 2 * (n + contexts)].view("<u2")
                place = context[rows] - level["context"][i]
                weight[rows] = weights[place]
                new = np.diff(place, prepend=-1) != 0  # rows of one context mostly stand together
                own_place, pointers = place[new], Rising(rest[2 * (n + contexts) :])
                start, end = (pointers.at(x).astype(np.int64)[np.cumsum(new) - 1] for x in (own_place, own_place + 1))
                at = successor(words, start, end, word[rows].astype(words.dtype))  # an unknown word (-1) matches none below
            here = np.minimum(at, n - 1)
            hit = (at < end) & (words[here] == word[rows])
            node[rows] = np.where(hit, level["before"][i] + here, -1)
            value[rows] = np.where(hit, values[here], 0)
        return node, value, weight

    def find_repeated(self, order: int, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """:meth:`find`, with each n-gram looked up once and in the order of the trie."""
        span = self.distinct + 1
        if not len(word) or (int(context.max()) + 1) * span >= 2**63:  # the pair does not fit one number
            return self.find(order, context, word)
        wanted, back = np.unique(context * span + word + 1, return_inverse=True)
        return tuple(x[back] for x in self.find(order, wanted // span, wanted % span - 1))

    def walk(self, hashes: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """For each token its word, count and deepest node, whether it begins a text, and its base and smoothed log10 probability.

        The tokens come as from :func:`_tokens`.
        """
        first = np.zeros(len(at), dtype=bool)
        first[np.cumsum(sizes) - sizes] = True
        words, counts, _ = self.find(1, np.zeros(len(hashes), dtype=np.int64), hashes)
        node = word = words[at]
        base = log = np.log10((counts + 0.5) / (self.total + 0.5 * (self.distinct + 1)))[at]
        for order in range(2, len(self.levels) + 1):
            after = np.flatnonzero(~first & (np.roll(node, 1) >= 0))
            found, code, weight = self.find_repeated(order, node[after - 1], word[after])
            log = log.copy()
            log[after] = np.where(found >= 0, -STEP * code, log[after] - STEP * weight)
            node = np.full(len(at), -1)
            node[after] = found
        return {"word": word, "count": counts[at], "node": node, "first": first, "base": base, "log": log}

    def longer(self, hashes: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Context, last word, code of the shorter n-gram and count of the n-grams one order above the trie; some may come twice."""
        if not self.levels:
            return np.zeros(len(hashes), dtype=np.int64), hashes, np.zeros(len(hashes), dtype="<u2"), np.bincount(at, minlength=len(hashes))
        found = self.walk(hashes, at, sizes)
        after = np.flatnonzero(~found["first"] & (np.roll(found["node"], 1) >= 0))
        return found["node"][after - 1], found["word"][after], to_codes(found["log"][after]), np.ones(len(after), dtype=np.int64)


def merged(context: np.ndarray, word: np.ndarray, lower: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """One entry for each n-gram, in the order of the trie, with its summed count."""
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    new = np.flatnonzero((np.diff(context, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0))
    return context[new], word[new], lower[order][new], np.add.reduceat(count[order], new)


def pack_grams(context: np.ndarray, word: np.ndarray, lower: np.ndarray, count: np.ndarray) -> bytes:
    width = "<i8" if int(word.max()) >= 2**32 else "<u4"
    return pack_rising(context) + pack_rising(np.cumsum(count)) + lower.tobytes() + word.astype(width).tobytes()


def unpack_grams(packed: bytes) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(packed, dtype=np.uint8)
    context = Rising(data)
    count = Rising(data[context.size :].copy())
    rest, n = data[context.size + count.size :].copy(), context.n
    word = rest[2 * n :].copy().view("<u4" if len(rest) == 6 * n else "<i8")
    counts = np.diff(count.all().astype(np.int64), prepend=0)
    return context.all().astype(np.int64), word.astype(np.int64), rest[: 2 * n].view("<u2"), counts


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """63-bit hashes of the distinct words of all texts, the place among them of each token, and the length of each text.

    A text's tokens are its words and then its end.
    """
    from xxhash import xxh3_64_intdigest

    # The end is a word of its own, which no text can hold.  Arrow knows ASCII only here: A-Z and the white space 09-0D and 20.
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts.fillna(""), pa.large_string())))
    coded = split.flatten().dictionary_encode()
    words = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    at = np.insert(coded.indices.to_numpy(), split.offsets.to_numpy()[1:], len(words))
    # White space at the start or end of a text leaves an empty word there, which is no token.
    real = np.append(words != b"", True)
    filled = real[at]
    ends = np.cumsum(filled)[at == len(words)]
    hashes = np.fromiter(map(xxh3_64_intdigest, chain(words[real[:-1]], [b"\n"])), dtype=np.uint64, count=real.sum())
    return (hashes >> np.uint64(1)).astype(np.int64), (np.cumsum(real) - 1)[at[filled]], np.diff(ends, prepend=0)


def _gathered(batches: Iterator[pd.Series]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """:func:`_tokens` of the texts of all batches, about ``TOKENS`` tokens at a time; a word may have several places."""

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, at, sizes = zip(*held)
        before = np.cumsum([0, *map(len, hashes[:-1])])
        return np.concatenate(hashes), np.concatenate([x + n for x, n in zip(at, before)]), np.concatenate(sizes)

    held, n = [], 0
    for batch in batches:
        for portion in portions(batch, PORTION):
            held.append(_tokens(portion))
            n += len(held[-1][1])
            if n >= TOKENS:
                yield joined()
                held, n = [], 0
    if held:
        yield joined()


def _count_grams(texts: DataFrame, trie: Trie, firsts: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The n-grams one order above the trie, merged within each of the ranges that begin at ``firsts``.

    One row for each ``part`` with n-grams: packed ``grams``, how many, their
    tokens, and for the first and the last context how many n-grams and tokens
    it has here.
    """
    shared = texts.sparkSession.sparkContext.broadcast((trie.levels, firsts))
    total, distinct = trie.total, trie.distinct

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        levels, begins = shared.value
        model = Trie(levels, total, distinct)
        for tokens in _gathered(batch["text"] for batch in batches):
            found = model.longer(*tokens)
            if len(found[0]):
                grams = merged(*found)
                part = range_of(begins, *grams[:2])
                ends = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
                rows = [(part[a], pack_grams(*(x[a:b] for x in grams))) for a, b in zip(ends, ends[1:])]
                yield pd.DataFrame(rows, columns=["part", "grams"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        context, word, lower, times = merged(*(np.concatenate(x) for x in zip(*map(unpack_grams, rows["grams"]))))
        edges = []
        for edge in (context[0], context[-1]):
            own = slice(*np.searchsorted(context, [edge, edge + 1]))
            edges += [edge, own.stop - own.start, times[own].sum()]
        return pd.DataFrame([(rows["part"].iloc[0], len(word), times.sum(), *edges, pack_grams(context, word, lower, times))])

    numbers = "part long, nodes long, tokens long, first long, first_nodes long, first_tokens long, last long, last_nodes long, last_tokens long"
    packed = texts.mapInPandas(count, "part long, grams binary")
    return settle(packed.groupBy("part").applyInPandas(merge, f"{numbers}, grams binary"), "grams")


def _add_level(texts: DataFrame, trie: Trie, firsts: tuple[np.ndarray, np.ndarray], per_file: int) -> tuple[np.ndarray, np.ndarray]:
    """Add the next level to the trie and return where the ranges of the level after it begin."""
    spark, order = texts.sparkSession, len(trie.levels) + 1
    counted = _count_grams(texts, trie, firsts)
    parts = counted.drop("grams").toPandas().sort_values("part", ignore_index=True)
    parts["before"], parts["tokens_before"] = (parts[c].cumsum() - parts[c] for c in ("nodes", "tokens"))
    if order == 1:
        trie.total, trie.distinct = int(parts["tokens"].sum()), int(parts["nodes"].sum())
    # A context that spans several files needs its n-grams and tokens in all of them.
    names = ["context", "nodes", "tokens"]
    edges = parts[["first", "first_nodes", "first_tokens"]].set_axis(names, axis=1)
    ends = parts.loc[parts["first"] < parts["last"], ["last", "last_nodes", "last_tokens"]].set_axis(names, axis=1)
    edges = pd.concat([edges, ends]).groupby("context")[["nodes", "tokens"]].sum()
    for edge in ("first", "last"):
        parts[[f"{edge}_nodes", f"{edge}_tokens"]] = edges.loc[parts[edge]].to_numpy()
    shared, distinct = spark.sparkContext.broadcast({c: parts[c].to_numpy() for c in parts}), trie.distinct
    folder = scratch_path(spark, f"level-{order}")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import uuid

        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        for part, packed in (row for batch in batches for row in zip(batch["part"], batch["grams"])):
            own = int(np.searchsorted(shared.value["part"], part))
            known = {c: int(values[own]) for c, values in shared.value.items()}
            context, word, lower, count = unpack_grams(packed)
            place = context - context[0]
            contexts, wide = int(place[-1]) + 1, int(word.max()) >= 2**32
            if order == 1:
                pieces = [word, count]
            else:
                nodes = np.bincount(place, minlength=contexts)
                pointers = np.concatenate([[0], np.cumsum(nodes)])
                tokens = np.bincount(place, weights=count, minlength=contexts)
                nodes[0], tokens[0] = known["first_nodes"], known["first_tokens"]
                nodes[-1], tokens[-1] = known["last_nodes"], known["last_tokens"]
                weight = DISCOUNT * nodes / np.maximum(tokens, 1)
                p = np.maximum(count - DISCOUNT, 0) / tokens[place] + weight[place] * 10 ** (-STEP * lower)
                weights = to_codes(np.log10(np.where(nodes > 0, weight, 1)))
                pieces = [word.astype("<i8" if wide else "<u4"), to_codes(np.log10(p)), weights, pack_rising(pointers)]
            file = f"{uuid.uuid4().hex}.level"  # a task that runs again writes another file
            with system.open_output_stream(f"{path}/{file}") as out:
                for piece in pieces:
                    out.write(piece if isinstance(piece, bytes) else piece.tobytes())
            # The next level is cut after every ``per_file`` tokens, within a context by the number of the word.
            until = known["tokens_before"] + np.cumsum(count)
            cuts = np.arange(known["tokens_before"] // per_file + 1, int(until[-1]) // per_file + 1) * per_file
            at = np.searchsorted(until, cuts)
            share = 1 - (until[at] - cuts) / count[at]
            next_words = np.minimum(share * distinct, distinct - 1).astype(np.int64)
            yield pd.DataFrame(
                {
                    "part": [part], "file": f"{folder}/{file}", "contexts": contexts, "wide": wide, "word": int(word[0]),
                    "cut_contexts": [known["before"] + at], "cut_words": [next_words],
                }
            )

    written = counted.select("part", "grams").mapInPandas(
        write, "part long, file string, contexts long, wide boolean, word long, cut_contexts array<long>, cut_words array<long>"
    )
    files = parts.merge(settle(written, f"files-{order}").toPandas(), on="part").sort_values("part", ignore_index=True)
    # A context's first file also answers for words before the first that follows it, and for unknown ones (-1).
    begins = files["first"] > files["last"].shift(fill_value=-1)
    level = files.assign(context=files["first"], word=files["word"].where(~begins, -1))
    trie.levels.append({c: level[c].to_numpy() for c in ("file", "nodes", "contexts", "wide", "context", "word", "before")})
    cuts = [np.concatenate([np.zeros(1, dtype=np.int64), *files[c]]) for c in ("cut_contexts", "cut_words")]
    return cuts[0], cuts[1]


def fit_trie(texts: DataFrame, text_col: str = "text", order: int = ORDER) -> Trie:
    """Count and store all n-grams of the given texts up to ``order`` words.

    Repeated rows count as often as they occur; NULL and empty texts add one
    end of text each.  No rows give a model without words.
    """
    spark = texts.sparkSession
    bound_batches(spark)
    texts = texts.select(F.col(text_col).alias("text"))
    # An estimate; it only decides into how many files the levels are cut.
    size = texts.agg(F.coalesce(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 6), F.lit(0))).first()[0] // 6
    parts = max(spark.sparkContext.defaultParallelism, -(-size // TOKENS_PER_FILE))
    firsts = np.zeros(parts, dtype=np.int64), np.array([HASHES * i // parts for i in range(parts)])
    trie = Trie([])
    for _ in range(order):
        firsts = _add_level(texts, trie, firsts, max(1, -(-size // parts)))
    return trie


def score_texts(docs: DataFrame, trie: Trie, text_col: str = "text") -> DataFrame:
    """Add to each row what the model says of its whole text.

    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``base_score`` (log10 probability by single words with add-half smoothing)
    and ``score`` (log10 probability by the trie, within 1.5 ``STEP`` for each
    token).  NULL and empty texts have one token, the end.  Columns of ``docs``
    with these names are replaced.
    """
    shared, total, distinct = docs.sparkSession.sparkContext.broadcast(trie.levels), trie.total, trie.distinct

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = Trie(shared.value, total, distinct)
        for hashes, at, sizes in _gathered(batches):
            found = model.walk(hashes, at, sizes)
            starts = np.cumsum(sizes) - sizes
            add = lambda values: np.add.reduceat(values, starts)
            yield pd.DataFrame(
                {
                    "n_tokens": sizes,
                    "n_known": add((found["count"] > 0).astype(np.int64)),
                    "base_score": add(found["base"]),
                    "score": add(found["log"]),
                }
            )

    scored = docs.withColumn("_score", score(F.col(text_col)))
    return scored.withColumns({c: F.col(f"_score.{c}") for c in ("n_tokens", "n_known", "base_score", "score")}).drop("_score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document; a fifth of them, chosen by id, is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = documents(spark, data_dir).withColumn("held_out", held_out).select("doc_id", "held_out", "text")
    trie = fit_trie(docs.filter("not held_out"))
    return score_texts(docs, trie).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(trie.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
