"""Derivatives of archived web responses: metadata and plain-text records.

Each response gives two WARC records that refer to it: ``metadata`` with its
title, links and source headers, and ``conversion`` with the text of the page.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose content is no text of the page.
HIDDEN = ("script", "style", "template", "noscript", "svg")
#: Tags that break a line.
BLOCKS = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head|header|hr|html|li|"
    "main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul"
)


def _read_pages(pages: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    import re
    from html import unescape

    hidden = re.compile(rf"<!--.*?(?:-->|\Z)|<({'|'.join(HIDDEN)})\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
    title = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
    link = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
    block, tag = re.compile(rf"</?(?:{BLOCKS})\b[^>]*>", re.I), re.compile(r"</?[A-Za-z!?][^>]*>")

    def content(html: str | None) -> tuple[str | None, list[str], str]:
        shown = hidden.sub(" ", html or "")
        name = title.search(shown)
        links = [unescape(next(filter(None, found), "")) for found in link.findall(shown)]
        body = title.sub(" ", shown)
        # White space in the source is no line break; only block elements are.
        plain = unescape(tag.sub("", block.sub("\0", re.sub(r"\s+", " ", body))))
        lines = (" ".join(line.split()) for line in plain.split("\0"))
        return name and " ".join(unescape(tag.sub("", name[1])).split()), links, "\n".join(filter(None, lines))

    for batch in pages:
        yield pd.DataFrame([content(html) for html in batch], columns=["title", "links", "text"])


def page_content(html: Column) -> Column:
    """Title, link targets and visible text of an HTML page; NULL counts as empty."""
    return F.pandas_udf(_read_pages, "title string, links array<string>, text string")(html)


def record_id(*parts: Column | str) -> Column:
    """A stable ``urn:uuid`` made from the given values."""
    return F.concat(
        F.lit("<urn:uuid:"),
        F.regexp_replace(F.md5(F.concat_ws("\n", *parts)), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
        F.lit(">"),
    )


def digest(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block, 256))


def _fields(pairs: dict[str, Column]) -> Column:
    """``name: value`` lines without those whose value is NULL."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value) for name, value in pairs.items()])


def derive_records(responses: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Two linked records for each response.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``http_headers``,
    ``payload_digest`` and ``payload`` (HTML text).  Returned are the columns
    named in ``carry``, ``warc_type``, ``record_id``, ``refers_to`` (id of the response),
    ``target_uri``, ``source_digest``, ``block_digest``, ``content_length`` and
    ``record``, the complete WARC/1.1 record.  NULL header values are left
    out; a NULL payload gives an empty conversion.  Repeated responses
    give repeated records with the same ids.
    """
    read = responses.withColumn("_page", page_content(F.col("payload")))
    clean = lambda value: F.regexp_replace(value, r"[\r\n]+", " ")
    links = F.array_join(F.transform("_page.links", lambda x: F.concat(F.lit("\r\noutlink: "), clean(x))), "")
    headers = F.regexp_replace(F.regexp_replace(F.trim("http_headers"), r"\r?\n", "\r\n"), r"(?m)^(?=.)", "source-header: ")
    metadata = F.concat(
        F.concat_ws("\r\n", F.concat(F.lit("title: "), F.col("_page.title")), headers), links, F.lit("\r\n")
    )
    kinds = F.array(
        F.struct(F.lit("metadata").alias("warc_type"), F.lit("application/warc-fields").alias("type"), metadata.alias("block")),
        F.struct(F.lit("conversion").alias("warc_type"), F.lit("text/plain; charset=UTF-8").alias("type"), F.col("_page.text").alias("block")),
    )
    carried = [F.col(c) for c in carry or []]
    made = read.select(
        *carried, F.col("record_id").alias("refers_to"), "target_uri", "date", F.col("payload_digest").alias("source_digest"),
        F.inline(kinds),
    ).withColumns(
        {
            "record_id": record_id("warc_type", "refers_to"),
            "block_digest": digest(F.col("block")),
            "content_length": F.octet_length("block"),
        }
    )
    header = _fields(
        {
            "WARC-Type": F.col("warc_type"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Refers-To": F.col("refers_to"),
            "WARC-Target-URI": clean(F.col("target_uri")),
            "WARC-Date": F.col("date"),
            "WARC-Source-Payload-Digest": F.col("source_digest"),
            "WARC-Block-Digest": F.col("block_digest"),
            "Content-Type": F.col("type"),
            "Content-Length": F.col("content_length").cast("string"),
        }
    )
    return made.select(
        *[c for c in carry or []], "warc_type", "record_id", "refers_to", "target_uri", "source_digest", "block_digest", "content_length",
        F.concat(F.lit("WARC/1.1\r\n"), header, F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n\r\n")).alias("record"),
    )
