"""Web archives in Zstandard: one frame per record, after a skippable frame that holds the dictionary.

Spark's own text writer puts the files in place, so they land on any file system
that Spark writes to and a lost task leaves nothing behind. It needs a line
separator; an empty skippable frame serves, which every Zstandard reader passes over.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.operators.joins import join_bounded

#: Frame types, as little-endian numbers: a frame of data, the dictionary's frame, and any frame to skip.
FRAME, DICTIONARY_FRAME, SKIPPABLE = 0xFD2FB528, 0x184D2A5D, range(0x184D2A50, 0x184D2A60)
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_URN = "urn:page:"


def train_dictionary(samples: list[bytes], size: int = 32_768) -> bytes:
    """A dictionary of the passages that samples share; empty if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def record_header(page: dict) -> bytes:
    """The head of a record; a revisit has no body and names the record that has it."""
    revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_URN}{page['page_id']}>",
        "WARC-Target-URI": "".join((page["url"] or "").splitlines()) or None,
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Payload-Length": page["payload_bytes"],
        "WARC-Refers-To": f"<{_URN}{page['refers_to']}>" if revisit else None,
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": 0 if revisit else page["payload_bytes"],
    }
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None), "\r\n"]).encode()


def parse_record(record: bytes) -> dict:
    """A record's fields and body; raises ValueError if its header, lengths or digest are wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not found or version != "WARC/1.1":
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['WARC-Record-ID']}: Content-Length is {size}, the record has {len(rest) - 4} bytes")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and (hashlib.sha256(rest[:size]).hexdigest() != digest or size != int(fields["WARC-Payload-Length"])):
        raise ValueError(f"{fields['WARC-Record-ID']}: its payload doesn't match its digest or length")

    def number(field: str) -> int | None:
        return int(fields[field].strip("<>").removeprefix(_URN)) if field in fields else None

    return {
        "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind, "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(fields["WARC-Payload-Length"]), "payload_digest": digest, "payload": rest[:size] if kind == "response" else None,
    }


def _frame_end(data: memoryview, at: int) -> int:
    """Where the data frame that starts at ``at`` ends, from the sizes of its blocks."""
    flags = data[at + 4]
    single = flags >> 5 & 1
    at += 5 + (not single) + (0, 1, 2, 4)[flags & 3] + (single, 2, 4, 8)[flags >> 6]
    last = False
    while not last:
        block = int.from_bytes(data[at : at + 3], "little")
        last = bool(block & 1)
        at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
    return at + 4 * (flags >> 2 & 1)


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one for each data frame, decoded with the dictionary of its first frame."""
    data, at = memoryview(archive), 0
    decoder = zstandard.ZstdDecompressor()
    while at < len(data):
        kind, size = struct.unpack_from("<II", data, at) if len(data) - at >= 8 else (0, 0)
        if kind in SKIPPABLE:
            if kind == DICTIONARY_FRAME and at == 0:
                decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[8 : 8 + size])))
            at += 8 + size
        elif kind == FRAME:
            end = _frame_end(data, at)
            yield decoder.decompressobj().decompress(data[at:end])
            at = end
        else:
            raise ValueError(f"no Zstandard frame at byte {at}")


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest`` and ``refers_to`` to ``[page_id, url, html]``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, all but the one
    with the smallest id refer to it. A null payload is empty.
    """
    payload = F.coalesce("html", F.lit(""))
    described = pages.withColumns({"payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": F.sha2(payload, 256)})
    # Revisits are found from ids and digests alone, so that the payloads are not moved for it.
    ids = described.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest")
    first = ids.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = ids.join(first, "payload_digest").where("refers_to < page_id").distinct()
    return join_bounded(described, revisits, ["page_id", "payload_digest"], "left")


def write_archives(pages: DataFrame, path: str, dictionary: bytes = b"", archive_bytes: int = 64 << 20) -> None:
    """Write one record per row of :func:`mark_revisits` to a new folder, in archives of about ``archive_bytes`` of payload."""
    total = pages.agg(F.sum(F.when(F.col("refers_to").isNull(), F.col("payload_bytes")))).first()[0] or 0

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        if dictionary:
            yield pd.DataFrame({"frame": [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary]})
        encoder = zstandard.ZstdCompressor(level=3, write_checksum=True, **options)
        for batch in batches:
            rows = batch.to_dict("records")
            for row in rows:
                row["refers_to"] = None if pd.isna(row["refers_to"]) else int(row["refers_to"])
            yield pd.DataFrame({"frame": [encoder.compress(record_header(r) + (r["html"] or "").encode() * (r["refers_to"] is None) + b"\r\n\r\n") for r in rows]})

    rows = pages.select("page_id", "url", "html", "payload_bytes", "payload_digest", "refers_to").withColumn("html", F.expr("if(refers_to is null, html, null)"))
    frames = rows.repartition(1 + total // archive_bytes).mapInPandas(compress, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR.decode()).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path`` (:data:`RECORDS`); a damaged one raises an error. Revisits have no payload."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for record in read_frames(archive):
                    rows.append(parse_record(record))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows).astype({"refers_to": "Int64"})
                        rows = []
                if rows:
                    yield pd.DataFrame(rows).astype({"refers_to": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(decode, RECORDS)
