"""Write pages as WARC archives and read them back record by record.

An archive is a sequence of gzip members, one for each record. Equal payloads
are stored once; the other pages with that payload become revisit records. Archives
of other programs can be read as well, whatever kinds of records they hold.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitcount.session import scratch_path

#: Payloads of fewer bytes are always stored whole.
REVISIT_BYTES = 1000
#: Compressed bytes after which a task begins a new archive. A reading task holds one archive in memory.
ARCHIVE_BYTES = 32 << 20
_CHUNK = 1 << 16
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "payload binary, record_id string")
_PAGE = "<urn:page:"


def record_id(page_id: int | None) -> str:
    return f"{_PAGE}{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    """The page of a record that ``write_archives`` named; None for other records."""
    number = record[len(_PAGE):-1] if record and record.startswith(_PAGE) else ""
    return int(number) if number else None


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                 written_at: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record as a gzip member. ``refers_to`` makes it a revisit without payload."""
    is_revisit = refers_to is not None
    block = _HTTP.format(len(payload)).encode() + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": written_at,
        "WARC-Target-URI": None if url is None else url.translate({10: "%0A", 13: "%0D"}),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "WARC-Refers-To": record_id(refers_to) if is_revisit else None,
        "WARC-Profile": _IDENTICAL if is_revisit else None,
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def gzip_members(archive: bytes) -> Iterator[bytes]:
    """The contents of each gzip member, decompressed piece by piece; empty members are passed over."""
    view, at = memoryview(archive), 0
    while at < len(view):
        member, pieces = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if at >= len(view):
                raise ValueError("archive ends within a record")
            piece = view[at:at + _CHUNK]
            pieces.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        if content := b"".join(pieces):
            yield content


def _headers(head: bytes) -> dict[str, str]:
    """Header fields by their lower-case names."""
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _hex_digest(told: str) -> tuple[str, str]:
    """Algorithm and hexadecimal digest of a labelled one, which may be written in base 32."""
    algorithm, _, digest = told.partition(":")
    size = hashlib.new(algorithm).digest_size
    return algorithm, digest.lower() if len(digest) == 2 * size else base64.b32decode(digest.upper()).hex()


def _check(h: dict[str, str], name: str, data: bytes) -> None:
    if name in h:
        algorithm, digest = _hex_digest(h[name])
        if hashlib.new(algorithm, data).hexdigest() != digest:
            raise ValueError(f"{h['warc-record-id']}: wrong {name}")


def read_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive, framed by Content-Length and checked against the digests that they tell."""
    for record in gzip_members(archive):
        head, _, rest = record.partition(b"\r\n\r\n")
        if not head.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {head[:40]!r}")
        h = _headers(head)
        block, end = rest[:int(h["content-length"])], rest[int(h["content-length"]):]
        if end != b"\r\n\r\n":
            raise ValueError(f"{h['warc-record-id']}: wrong Content-Length")
        _check(h, "warc-block-digest", block)
        is_revisit, http, payload = h["warc-type"] == "revisit", {}, block
        if h.get("content-type", "").startswith("application/http"):
            lines, _, payload = block.partition(b"\r\n\r\n")
            http = _headers(lines)
        if is_revisit:  # size and digest are those of the payload it refers to
            size = int(http["content-length"]) if "content-length" in http else None
            digest = _hex_digest(h["warc-payload-digest"])[1] if "warc-payload-digest" in h else None
        else:
            if "transfer-encoding" not in http:
                _check(h, "warc-payload-digest", payload)
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        yield {"page_id": page_of(h["warc-record-id"]), "url": h.get("warc-target-uri"), "record_type": h["warc-type"],
               "refers_to": page_of(h.get("warc-refers-to")), "payload_bytes": size, "payload_digest": digest,
               "payload": None if is_revisit else payload, "record_id": h["warc-record-id"]}


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per row into WARC files in the new folder ``folder``.

    A null html is an empty payload. Of equal payloads of at least
    ``REVISIT_BYTES`` bytes, the row with the largest id is stored (repeated rows
    with that id too) and the others refer to it. Rows without an id are stored
    whole. No rows give a folder without records. All records have the time of this
    call as their date.

    Spark's text writer puts the files into any store that Spark writes to. It ends
    every row with a separator; a gzip member ends with the high byte of its size,
    which is zero below 16 MB, so that byte is left to the separator. A larger
    record is followed by an empty member for the same purpose.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    shared = scratch_path(spark, "payloads")
    (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
     .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", "stored")
     .write.parquet(shared))
    told = rows.join(spark.read.parquet(shared), "digest", "left")
    refers_to = F.when(F.col("page_id") != F.col("stored"), F.col("stored"))

    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    @F.pandas_udf("member binary, archive int")
    def members(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        size = 0
        for batch in batches:
            out = []
            for page_id, url, data, digest, other in zip(*batch):
                member = write_record(int(page_id) if page_id else None, url, data, digest, int(other) if other else None, written_at)
                member = member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)
                out.append((member[:-1], size // archive_bytes))
                size += len(member)
            yield pd.DataFrame(out, columns=["member", "archive"])

    written = members(F.col("page_id").cast("string"), "url", "payload", "digest", refers_to.cast("string"))
    (told.select(written.alias("w")).select(F.col("w.member").cast("string").alias("value"), "w.archive")
     .write.partitionBy("archive").option("lineSep", "\0").text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record of the archives in ``folder``; a damaged one raises an error.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (SHA-1) of the full payload, ``payload`` (null for a revisit) and
    ``record_id``. Records of other programs have neither ``page_id`` nor ``refers_to``.
    An archive may have up to 2 GB; a task holds one of them, compressed.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in RECORD.split(", ")]
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in read_records(archive):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if size > 1 << 24:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names, dtype=object)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("content").mapInPandas(records, RECORD)
