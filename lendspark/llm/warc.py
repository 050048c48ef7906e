"""Write web pages as Zstandard-compressed WARC archives, and read such archives."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm._support import stage
from lendspark.session import ship_code, work_dir

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
#: An empty skippable frame, which separates the frames of an archive.
SEPARATOR = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"
_FRAME = b"\x28\xb5\x2f\xfd"
_VERSION = "WARC/1.1"


class CorruptArchive(ValueError):
    """An archive breaks the format, or a record does not match its headers."""


def frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that starts at ``at`` ends, from its header and block sizes."""
    if bytes(data[at : at + 4]) != _FRAME:
        raise CorruptArchive(f"no frame at byte {at}")
    flags = data[at + 4]
    single = flags >> 5 & 1
    at += 5 + (1 - single) + (0, 1, 2, 4)[flags & 3] + (single, 2, 4, 8)[flags >> 6]
    last = False
    while not last:
        if at + 3 > len(data):
            raise CorruptArchive("a frame is cut short")
        block = int.from_bytes(data[at : at + 3], "little")
        last = bool(block & 1)
        at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
    at += 4 * (flags >> 2 & 1)
    if at > len(data):
        raise CorruptArchive("a frame is cut short")
    return at


def record_frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive: one frame each, decoded with the dictionary of its first frame."""
    data, at = memoryview(archive), 0
    reader = zstandard.ZstdDecompressor()
    while at < len(data):
        if len(data) - at < 8:
            # Writers of lines end their last one with a separator as well.
            raise CorruptArchive("a frame is cut short")
        magic = bytes(data[at : at + 4])
        if 0x50 <= magic[0] <= 0x5F and magic[1:] == SEPARATOR[1:4]:
            end = at + 8 + int.from_bytes(data[at + 4 : at + 8], "little")
            if end > len(data):
                raise CorruptArchive("a skippable frame is cut short")
            if magic == DICTIONARY_FRAME:
                if at:
                    raise CorruptArchive("the dictionary is not at the start")
                content = bytes(data[at + 8 : end])
                if content[:4] == _FRAME:
                    content = reader.decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at = end
            continue
        end = frame_end(data, at)
        try:
            yield reader.decompressobj().decompress(data[at:end])
        except zstandard.ZstdError as error:
            raise CorruptArchive(f"the frame at byte {at} can't be decoded: {error}") from error
        at = end


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and block of a record, checked for version, length and digest."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not found or not lines[0].startswith("WARC/1."):
        raise CorruptArchive("a record doesn't start with a WARC header")
    headers = {}
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise CorruptArchive(f"not a header line: {line[:80]}")
        headers[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise CorruptArchive(f"a record lacks {sorted(missing)}")
    block = rest[:-4]
    if rest[-4:] != b"\r\n\r\n" or not headers["content-length"].isdigit() or len(block) != int(headers["content-length"]):
        raise CorruptArchive("a record's length isn't the one that it states")
    digest = headers.get("warc-block-digest")
    if digest and digest != "sha1:" + hashlib.sha1(block).hexdigest():
        raise CorruptArchive("a record's digest isn't the one that it states")
    return headers, block


def _record(page: int, url: str, payload: bytes, digest: str, original: int | None) -> bytes:
    block = payload if original is None else b""
    lines = [
        _VERSION,
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
        f"X-Payload-Length: {len(payload)}",
        f"Content-Length: {len(block)}",
    ]
    if original is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{original}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, archive_bytes: int = 32_000_000) -> None:
    """Write ``page_id, url, html`` as ``.warc.zst`` archives under ``path``, a record per row.

    Of rows with equal payloads of at least ``least_bytes`` the one with the
    largest ``page_id`` is a response and the others revisit it; smaller
    payloads are always responses.  A null ``html`` is an empty payload, a null
    ``url`` an empty address.  Each archive takes about ``archive_bytes`` of
    payload and starts with a dictionary trained on its first pages.
    """
    spark = pages.sparkSession
    ship_code(spark)
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    sizes = stage(pages.select("page_id", F.octet_length("payload").alias("n"), F.sha1("payload").alias("digest")), "payloads")
    shared = sizes.where(F.col("n") >= least_bytes).groupBy("digest", "n").agg(F.max("page_id").alias("original"), F.count("*").alias("rows"))
    revisits = sizes.join(shared.where("rows > 1"), ["digest", "n"]).where("page_id <> original").select("page_id", "original")
    total = sizes.agg(F.sum("n").alias("n")).first()["n"] or 0
    archives = max(-(-total // archive_bytes), 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                rows = whole.slice(at, 500).to_pylist()
                frames = []
                if writer is None:
                    content = b"".join(r["payload"][:2000] for r in rows[:50]).ljust(8)
                    writer = zstandard.ZstdCompressor(
                        level=3, dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), write_checksum=True
                    )
                    frames.append(DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content)
                for r in rows:
                    digest = hashlib.sha1(r["payload"]).hexdigest()
                    frames.append(writer.compress(_record(r["page_id"], r["url"], r["payload"], digest, r["original"])))
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    # Dealt to the archives before the join, the payloads are shuffled only once.
    pages, revisits = (rows.repartition(int(archives), "page_id") for rows in (pages, revisits))
    frames = pages.join(revisits, "page_id", "left").mapInArrow(pack, "frame binary")
    # The text writer writes the bytes as they are, each frame followed by a separator that readers skip.
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR.decode("latin-1")).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return a row per record of the archives under ``path``.

    Columns: ``record_id, record_type, refers_to, target_uri, payload_digest,
    payload_bytes, payload``; the payload of a revisit is null.  Raises
    :class:`CorruptArchive` in the job for archives and records that are cut
    short, don't state their true length or fail their digest.
    """
    ship_code(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, pa.string()) for n in ("record_id", "record_type", "refers_to", "target_uri", "payload_digest")]
            + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
        )
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for record in record_frames(archive.as_py()):
                    headers, block = parse_record(record)
                    kind = headers["warc-type"]
                    rows.append(
                        {
                            "record_id": headers["warc-record-id"],
                            "record_type": kind,
                            "refers_to": headers.get("warc-refers-to"),
                            "target_uri": headers.get("warc-target-uri"),
                            "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:"),
                            "payload_bytes": int(headers.get("x-payload-length", len(block))),
                            "payload": None if kind == "revisit" else block,
                        }
                    )
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        read,
        "record_id string, record_type string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary",
    )


def archive_path(spark: SparkSession) -> str:
    """A new folder for archives in the shared work folder."""
    return f"{work_dir(spark)}/corpus/archives-{uuid4().hex}"
