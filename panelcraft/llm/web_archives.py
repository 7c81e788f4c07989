"""Make web archives that were compressed as a whole readable record by record.

A WARC file should hold one gzip member per record, so that a record can be read
by its offset.  Files compressed as one stream can't.  The normaliser inflates
such a file once, writes every record as a member of its own, and beside the
archive an index of the records' offsets.  Files are read and written in pieces,
through any file system that Arrow can open by URI.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.tables import join_small, stored

_PIECE = 1 << 20
_LEVEL = 3
INDEX_COLUMNS = "archive string, offset long, length long, record_id string"


def open_place(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; a plain path is local."""
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as in WARC-Payload-Digest."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def archive_record(headers: dict[str, str], payload: bytes) -> bytes:
    """A WARC record with its closing blank lines."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(payload)}"]
    return "\r\n".join([*lines, "", ""]).encode() + payload + b"\r\n\r\n"


def parse_headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages whose payload an other page with a larger id has too, and that page.

    ``pages``: ``page_id`` and ``payload``.  Returns ``page_id, refers_to`` for
    each page that should be stored as a revisit.  Shorter payloads than
    ``min_bytes`` are never revisits.
    """
    digests = pages.where(F.octet_length("payload") >= min_bytes).select("page_id", F.sha1("payload").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(firsts, "digest").where("page_id != refers_to").select("page_id", "refers_to")


def _inflated(source) -> Iterator[bytes]:
    """Decompressed pieces of a gzip file of one or more members."""
    inflate = zlib.decompressobj(31)
    while piece := source.read(_PIECE):
        while piece:
            yield inflate.decompress(piece, _PIECE)
            while inflate.unconsumed_tail:
                yield inflate.decompress(inflate.unconsumed_tail, _PIECE)
            piece = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)


def normalise_file(uri: str, folder: str) -> list[tuple[str, int, int, str]]:
    """Rewrite one archive; returns archive, offset, length and id of each record.

    A record's payload passes through in pieces, so its size does not matter.
    The archive gets a new name, so a repeated task never meets an earlier try.
    """
    system, path = open_place(uri)
    target, base = open_place(folder)
    name = f"{uuid.uuid4().hex}.warc.gz"
    index, buffer, left, offset, start = [], bytearray(), 0, 0, 0
    member = record_id = None
    with system.open_input_stream(path, compression=None) as source, target.open_output_stream(
        f"{base}/{name}", compression=None
    ) as out:
        for piece in _inflated(source):
            buffer += piece
            while buffer:
                if member is None:
                    end = buffer.find(b"\r\n\r\n")
                    if end < 0:
                        break
                    fields = parse_headers(bytes(buffer[:end]))
                    left = end + 4 + int(fields["content-length"]) + 4
                    record_id, member, start = fields["warc-record-id"], zlib.compressobj(_LEVEL, wbits=31), offset
                part = bytes(buffer[:left])
                del buffer[:left]
                left -= len(part)
                packed = member.compress(part) + (b"" if left else member.flush())
                out.write(packed)
                offset += len(packed)
                if left:
                    break
                index.append((f"{folder}/{name}", start, offset - start, record_id))
                member = None
        if member is not None or buffer.strip():
            raise ValueError(f"{uri} ends within a record")
    with target.open_output_stream(f"{base}/{name}.idx", compression=None) as sidecar:
        for _, at, length, key in index:
            sidecar.write((json.dumps({"offset": at, "length": length, "record_id": key}) + "\n").encode())
    return index


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise every archive named in the column ``archive`` into ``folder``.

    Returns the index of all records (INDEX_COLUMNS).  One stream can only be
    inflated from its start, so each file is one task.
    """
    system, base = open_place(folder)
    system.create_dir(base, recursive=True)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri in batch["archive"]:
                yield pd.DataFrame(normalise_file(uri, folder), columns=["archive", "offset", "length", "record_id"])

    count = max(1, archives.count())
    return stored(archives.select("archive").repartition(count).mapInPandas(rewrite, INDEX_COLUMNS), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the indexed records, each by its offset.

    Returns ``record_id, record_type, refers_to, payload_bytes,
    payload_digest``.  A revisit holds no payload; its digest is the one it names
    and its length NULL.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for uri, records in batch.sort_values(["archive", "offset"]).groupby("archive"):
                system, path = open_place(uri)
                with system.open_input_file(path) as source:
                    for at, length in zip(records["offset"], records["length"]):
                        source.seek(at)
                        head, _, rest = zlib.decompress(source.read(length), 31).partition(b"\r\n\r\n")
                        fields = parse_headers(head)
                        payload = rest[: int(fields["content-length"])]
                        full = fields["warc-type"] != "revisit"
                        digest = payload_digest(payload) if full else fields["warc-payload-digest"].removeprefix("sha1:")
                        rows.append(
                            (fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"),
                             len(payload) if full else None, digest)
                        )
            out = pd.DataFrame(rows, columns=["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"])
            yield out.astype({"payload_bytes": "Int64"})

    return index.mapInPandas(
        read, "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string"
    )


def with_revisited_lengths(records: DataFrame) -> DataFrame:
    """Give revisits the payload length of the record that they refer to."""
    asked = records.where("refers_to is not null").select(F.col("refers_to").alias("record_id")).distinct()
    known = stored(
        records.join(asked, "record_id", "left_semi").select(
            F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("known")
        ),
        "revisited",
    )
    return join_small(records, known, "refers_to", "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "known")
    ).drop("known")
