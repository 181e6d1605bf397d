"""WARC archives as a Spark data source, and deduplicated archives of web pages.

``spark.read.format("warc")`` plans one partition for each file and parses
record headers first. Filters on the header columns are checked on the headers,
and payloads of other records are passed over without being read or
decompressed. Payloads are stored as compressed HTTP bodies, so headers stay
plain text.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage

from gaugeflow.llm.common import open_filesystem, shared_folder

SCHEMA = "record_type string, record_id string, target_uri string, payload_digest string, refers_to string, payload_bytes long, payload binary"
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
# The date is fixed so that equal records make equal archives.
DATE = "1970-01-01T00:00:00Z"
_BATCH_BYTES = 8 << 20


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record: dict) -> bytes:
    """One record; a revisit keeps the HTTP headers of its payload and not the payload."""
    payload, revisit = record["payload"] or b"", record["record_type"] == "revisit"
    body = b"" if revisit else zlib.compress(payload, 1)
    http = f"HTTP/1.1 200 OK\r\nContent-Encoding: deflate\r\nX-Uncompressed-Length: {len(payload)}\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": record["target_uri"],
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Refers-To": record["refers_to"] and f"<{record['refers_to']}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(body),
    }
    lines = (f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + "".join(lines).encode("utf-8", "surrogatepass") + b"\r\n" + http + body + b"\r\n\r\n"


def _read_fields(file) -> dict[str, str]:
    fields = {}
    while (line := file.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def parse_records(file, wanted: dict[str, set], with_payload: bool) -> Iterator[dict]:
    """Records whose header columns have one of the wanted values; others' payloads are passed over."""
    while first := file.readline():
        if not first.strip():
            continue
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {first[:40]!r}")
        fields = _read_fields(file)
        record = {column: fields.get(header.lower()) for column, header in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            record[column] = record[column] and record[column].strip("<>")
        record["payload_digest"] = record["payload_digest"] and record["payload_digest"].partition(":")[2]
        end = file.tell() + int(fields["content-length"])
        if all(record[column] in values for column, values in wanted.items()):
            file.readline()  # the HTTP status
            http = _read_fields(file)
            record["payload_bytes"] = int(http["x-uncompressed-length"])
            record["payload"] = None
            if with_payload and record["record_type"] == "response":
                record["payload"] = zlib.decompress(file.read(end - file.tell()))
                if sha1_base32(record["payload"]) != record["payload_digest"]:
                    raise ValueError(f"the payload of {record['record_id']} doesn't match its digest")
            yield record
        file.seek(end)


@dataclass
class WarcFile(InputPartition):
    path: str


@dataclass
class WrittenFile(WriterCommitMessage):
    path: str


class WarcDataSource(DataSource):
    """Options: ``path``, a folder that all executors reach; ``payload``, false to read headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only ever added; write to a new folder")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool) -> None:
        self._path, self._with_payload = path, with_payload
        self._wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        for item in filters:
            column = item.attribute[0] if isinstance(item, (EqualTo, In)) and len(item.attribute) == 1 else None
            if column not in HEADERS:
                yield item
                continue
            values = {item.value} if isinstance(item, EqualTo) else set(item.value)
            self._wanted[column] = self._wanted.get(column, values) & values

    def partitions(self) -> list[WarcFile]:
        """Files that a finished write lists; unfinished writes are left out."""
        files, folder = open_filesystem(self._path)
        with files.open_input_stream(f"{folder}/files") as listing:
            return [WarcFile(name) for name in listing.read().decode().split()]

    def read(self, partition: WarcFile):
        files, folder = open_filesystem(self._path)
        schema = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string()) for c in (*HEADERS, "payload_bytes", "payload")])
        rows, size = [], 0
        with io.BufferedReader(files.open_input_file(f"{folder}/{partition.path}"), 1 << 18) as file:
            for record in parse_records(file, self._wanted, self._with_payload):
                rows.append(record)
                size += 500 + len(record["payload"] or b"")
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    """Writes a file for each task. Only files of tasks that the job took are listed, so retries leave no doubles."""

    def __init__(self, path: str) -> None:
        self._path = path

    def write(self, iterator) -> WrittenFile:
        files, folder = open_filesystem(self._path)
        files.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc"
        with files.open_output_stream(f"{folder}/{name}") as out:
            for batch in iterator:
                for row in range(batch.num_rows):
                    out.write(format_record({c: batch.column(c)[row].as_py() for c in batch.schema.names}))
        return WrittenFile(name)

    def commit(self, messages) -> None:
        files, folder = open_filesystem(self._path)
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/files") as out:
            out.write("\n".join(x.path for x in messages if x).encode())

    def abort(self, messages) -> None:
        """Files of a failed write aren't listed, so readers don't see them."""


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of the archives in a folder. Turns on filter pushdown to Python data sources for the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(with_payload).lower()).load(path)


def archive_pages(pages: DataFrame, path: str, least_revisit_bytes: int = 0) -> None:
    """Write ``page_id, url, html`` to archives in a new folder.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one
    with the largest id is stored and the others refer to it. Null html is an
    empty payload.
    """
    spark = pages.sparkSession
    spark.dataSource.register(WarcDataSource)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("content"))
    repeated = (
        pages.where(F.length("payload") >= least_revisit_bytes)
        .groupBy("content")
        .agg(F.count("*").alias("copies"), F.max("page_id").alias("stored"))
        .where("copies > 1")
        .select("content", "stored")
    )
    revisit = F.coalesce(F.col("stored") != F.col("page_id"), F.lit(False))
    name = F.lit("urn:page:")
    records = pages.join(repeated, "content", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.concat(name, F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit(None).cast("string").alias("payload_digest"),
        F.when(revisit, F.concat(name, F.col("stored").cast("string"))).alias("refers_to"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )
    records.write.format("warc").mode("append").save(path)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and describe the records that the archives hold."""
    path = shared_folder(spark, "archives")
    archive_pages(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"), path)
    stored = read_archives(spark, path).where("record_type = 'response'").withColumn("payload_bytes", F.length("payload").cast("long"))
    revisits = read_archives(spark, path, with_payload=False).where("record_type = 'revisit'")
    number = {c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long") for c in ("record_id", "refers_to")}
    return stored.unionByName(revisits).select(
        number["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", number["refers_to"].alias("refers_to")
    )
