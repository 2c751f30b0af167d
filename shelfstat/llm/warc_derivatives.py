"""Derive metadata and plain-text records from archived web responses.

Every WARC response record gives two records that refer to it: a ``metadata`` record with
the source's headers, title and links, and a ``conversion`` record with the text of the
page. Both keep the identifier, address, date and payload digest of their source.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VERSION = "WARC/1.1"
END = "\r\n\r\n"

_UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
_BREAKS = re.compile(
    r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|"
    r"pre|section|table|td|th|title|tr|ul)\b[^<>]*>",
    re.I,
)
_TAGS = re.compile(r"<[/!?A-Za-z][^<>]*>")


def page_text(page: str) -> str:
    """The readable text of an HTML page, one block per line."""
    text = _TAGS.sub("", _BREAKS.sub("\n", _UNSEEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


@F.pandas_udf(StringType())
def _page_text(pages: pd.Series) -> pd.Series:
    return pages.map(page_text)


def _digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def _record_id(source: Column, kind: Column) -> Column:
    """An identifier that is the same whenever the record is derived again."""
    digest = F.sha1(F.concat_ws(" ", kind, source))
    parts = [F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(
        F.lit("<urn:uuid:"), parts[0], F.lit("-"), parts[1], F.lit("-5"), parts[2], F.lit("-8"), parts[3],
        F.lit("-"), parts[4], F.lit(">"),
    )


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for every response: one of metadata, one of plain text.

    Responses have ``record_id``, ``target_uri``, ``date``, ``http_headers`` and ``payload``,
    all strings; other columns are ignored. A NULL payload is treated as an empty page and
    its text is empty. Missing identifiers, addresses and dates stay NULL, and their header
    lines are left out. A repeated response gives repeated records with equal identifiers.
    """
    payload = F.coalesce("payload", F.lit(""))
    source = responses.select(
        F.col("record_id").alias("refers_to"),
        "target_uri",
        F.col("date").alias("warc_date"),
        F.coalesce("http_headers", F.lit("")).alias("source_headers"),
        _digest(payload).alias("source_payload_digest"),
        payload.alias("page"),
    )
    title = F.regexp_extract("page", r"(?is)<title[^<>]*>([^<]*)</title", 1)
    links = F.regexp_extract_all("page", F.lit(r"""(?i)<a\s[^<>]*?href\s*=\s*["']([^"'<>\s]+)"""), F.lit(1))
    field = lambda name, value: F.when(value != "", F.concat(F.lit(f"{name}: "), value))
    metadata = F.concat_ws(
        "\r\n",
        field("title", F.trim(F.regexp_replace(title, r"\s+", " "))),
        field("source-payload-digest", F.col("source_payload_digest")),
        F.transform(
            F.filter(F.split("source_headers", r"\r?\n"), lambda line: line != ""),
            lambda line: F.concat(F.lit("source-header: "), line),
        ),
        F.transform(F.array_distinct(links), lambda link: F.concat(F.lit("outlink: "), link)),
    )
    kind = lambda name, content, block: F.struct(
        F.lit(name).alias("type"), F.lit(content).alias("content"), F.coalesce(block, F.lit("")).alias("block")
    )
    kinds = F.array(
        kind("metadata", "application/warc-fields", metadata),
        kind("conversion", "text/plain; charset=utf-8", F.col("text")),
    )
    derived = source.withColumn("text", _page_text("page")).select("*", F.inline(kinds))
    return derived.select(
        _record_id(F.coalesce("refers_to", "target_uri", F.lit("")), F.col("type")).alias("record_id"),
        F.col("type").alias("warc_type"),
        "refers_to",
        "target_uri",
        "warc_date",
        F.col("content").alias("content_type"),
        F.octet_length("block").cast("long").alias("content_length"),
        _digest(F.col("block")).alias("block_digest"),
        "source_payload_digest",
        "source_headers",
        "block",
    )


def _serialised() -> Column:
    """A record of ``derive_records`` as WARC text, without the blank lines that end it."""
    headers = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Refers-To": "refers_to",
        "WARC-Target-URI": "target_uri",
        "WARC-Date": "warc_date",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
        "Content-Length": "content_length",
    }
    lines = [
        F.concat(F.lit(f"{name}: "), F.regexp_replace(F.col(column).cast("string"), r"[\r\n]+", " "))
        for name, column in headers.items()
    ]
    return F.concat(F.concat_ws("\r\n", F.lit(VERSION), *lines), F.lit(END), "block")


def write_warc(records: DataFrame, path: str) -> None:
    """Write derived records as WARC files under the new folder ``path``."""
    records.select(_serialised().alias("value")).write.option("lineSep", END).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 WARC files: a map of ``headers`` (lower-case names), the ``block``, and ``complete``.

    Records are told apart by the blank lines and version that start the next one. A block
    that itself holds this mark is cut there; its length then differs from its header, and
    ``complete`` is false.
    """
    lines = spark.read.option("lineSep", f"{END}{VERSION}\r\n").text(path)
    record = F.regexp_replace("value", rf"\A{VERSION}\r\n|\r\n\r\n\z", "")
    split = lines.select(record.alias("record")).where("record != ''").select(
        F.substring_index("record", END, 1).alias("head"), "record"
    )
    pairs = F.transform(
        F.split("head", "\r\n"),
        lambda line: F.struct(F.lower(F.substring_index(line, ":", 1)), F.trim(F.regexp_replace(line, r"\A[^:]*:", ""))),
    )
    parsed = split.select(
        F.map_from_entries(pairs).alias("headers"),
        F.expr("substring(record, char_length(head) + 5)").alias("block"),
    )
    return parsed.withColumn("complete", F.octet_length("block") == F.col("headers")["content-length"].cast("long"))
