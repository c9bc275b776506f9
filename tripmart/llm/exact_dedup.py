"""Exact copies by block naming.

A text without its white space is cut into blocks of a fixed size.  Equal
blocks get one integer name, then each pair of neighbouring names gets a name,
and so on until one name stands for the whole text.  A name is given only to
blocks or pairs that were compared in full, so two texts share their last name
exactly if they are equal; no hash can bring different texts together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import documents, look_up, numbered, settle, without_rows

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BLOCK_BYTES = 4096
#: Stands for the missing right neighbour of a last block.
NO_NAME = -(2**63)


def _blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> DataFrame:
    """One row per block: its text's row number, id, length and digest, its place and its bytes.

    ``uid`` numbers the blocks; it comes from the order of rows in the input
    files and so stays the same when a task runs again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (
        docs.select(
            F.col(id_col).alias("id"),
            F.char_length(text).cast("long").alias("chars"),
            F.regexp_replace(text, WHITE_SPACE, "").cast("binary").alias("packed"),
        )
        .select(
            "id",
            "chars",
            F.monotonically_increasing_id().alias("row"),
            F.sha2("packed", 256).alias("text_sha256"),
            F.greatest(F.lit(1), F.ceil(F.octet_length("packed") / block_bytes)).cast("int").alias("n_blocks"),
            "packed",
        )
        .select(
            "id", "chars", "row", "text_sha256", "n_blocks",
            F.posexplode(
                F.transform(
                    F.sequence(F.lit(0), F.col("n_blocks") - 1),
                    lambda i: F.substring("packed", i * block_bytes + 1, F.lit(block_bytes)),
                )
            ).alias("pos", "block"),
        )
        .withColumn("uid", F.monotonically_increasing_id())
    )


def _named(rows: DataFrame, content: list[str]) -> DataFrame:
    """Add ``name``, one integer for all rows with equal ``content``.

    Repeated contents are named by the smallest ``uid`` of their rows.  Contents
    that occur once need no lookup: their own ``uid``, made negative, is the name.
    """
    names = rows.groupBy(*content).agg(F.min("uid").alias("name"), F.count("*").alias("n"))
    repeated = names.filter("n > 1").drop("n")
    own = -1 - F.col("uid")
    return look_up(rows, repeated, content, "left").withColumn("name", F.coalesce("name", own)).drop(*content)


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group the rows whose texts are equal but for ASCII white space.

    Returns one row per input row: its id, ``keep_id`` (id of the row that
    stays: the longest original text, then the smallest id), ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space.  A NULL text
    counts as empty, and all empty texts are copies of each other.  Rows that
    repeat an id are counted one by one and at most one of them is kept.  An
    empty table gives an empty result.
    """
    blocks = settle(_named(_blocks(docs, id_col, text_col, block_bytes), ["block"]), "block-names")
    level = blocks.filter("n_blocks > 1").select("row", "n_blocks", "pos", "uid", "name")
    done = [blocks.filter("n_blocks = 1").select("row", "name")]
    width = blocks.agg(F.max("n_blocks")).first()[0] or 1
    while width > 1:
        pairs = level.groupBy("row", "n_blocks", F.expr("pos div 2").cast("int").alias("pos")).agg(
            F.min("uid").alias("uid"),
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(NO_NAME)).alias("right"),
        )
        width = (width + 1) // 2
        named = settle(
            _named(pairs, ["left", "right"]).withColumn("n_blocks", F.expr("(n_blocks + 1) div 2").cast("int")),
            "pair-names",
        )
        done.append(named.filter("n_blocks = 1").select("row", "name"))
        level = named.filter("n_blocks > 1")
    # Texts that took a different number of rounds differ in length; the round keeps their names apart.
    roots = done[0].withColumn("rounds", F.lit(0))
    for rounds, part in enumerate(done[1:], 1):
        roots = roots.unionByName(part.withColumn("rounds", F.lit(rounds)))
    texts = blocks.filter("pos = 0").select("row", "id", "chars", "text_sha256").join(roots, "row")
    groups = texts.groupBy("rounds", "name").agg(
        F.min(F.struct(-F.col("chars"), "id", "row")).alias("first"), F.count("*").alias("group_size")
    )
    return look_up(texts, groups, ["rounds", "name"]).select(
        F.col("id").alias(id_col),
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", plain_read: bool = False) -> DataFrame:
    """``docs`` without the rows that :func:`find_copies` drops, also where rows share an id.

    ``plain_read``: see :func:`~tripmart.llm.tables.numbered`.
    """
    rows = numbered(docs, id_col, plain_read)
    return without_rows(rows, settle(find_copies(rows, "_row", text_col), "copies").filter("not kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all documents, by whole text."""
    return find_copies(documents(spark, data_dir))
