"""Convert legacy ARC web archives to WARC.

An ARC file opens with a version block whose last line names the fields of
every record's header line; version 1 has five, version 2 ten. Each header
line ends with the length of the record that follows. Conversion keeps one
file per file, and stores a payload that occurs repeatedly only once: its
other captures become ``revisit`` records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.tables import shared_uri
from emporia.session import stored

PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
CATALOGUE = ("file string, record int, url string, date string, http map<string,string>, digest string, payload_bytes long")


def _open(uri: str) -> gzip.GzipFile:
    store, path = fs.FileSystem.from_uri(uri)
    return gzip.GzipFile(fileobj=store.open_input_file(path))


def split_http(block: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Header fields (lower case), header bytes and payload of an HTTP response; other content is all payload."""
    if not block.startswith(b"HTTP/"):
        return {}, b"", block
    head, mark, payload = block.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("latin-1").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in lines}, head + mark, payload


def read_arc(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record after the version block, by the field names the block declares."""
    with _open(uri) as source:
        head = source.readline()
        block = source.read(int(head.split()[-1]))
        names = block.decode("latin-1").split("\n")[1].split()
        while line := source.readline():
            if not line.strip():
                continue
            values = line.decode("utf-8", "replace").strip().rsplit(" ", len(names) - 1)
            if len(values) != len(names):
                raise ValueError(f"{uri}: header line with {len(values)} fields, declared are {len(names)}")
            fields = dict(zip(names, values))
            content = source.read(int(fields["Archive-length"]))
            if len(content) != int(fields["Archive-length"]):
                raise ValueError(f"{uri}: the record of {fields['URL']} is cut short")
            yield fields, content


def _one_task_each(files: DataFrame, column: str) -> DataFrame:
    """A fixed number of partitions: file names are few bytes, which Spark would otherwise merge into one task."""
    return files.repartition(max(1, files.count()), column)


def _time(date: str) -> str:
    return datetime.strptime(date.ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")


def _record_id(file: str, record: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{record}')}>"


def _warc(kind: str, record_id: str, fields: dict[str, str], block: bytes) -> bytes:
    fields = {"WARC-Type": kind, "WARC-Record-ID": record_id, **fields, "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def catalogue(files: DataFrame) -> DataFrame:
    """One row per ARC record of ``files`` (file: URI), with SHA-1 digest and length of its payload."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.string(), pa.int32(), pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), pa.string(), pa.int64())
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows = []
                for n, (fields, content) in enumerate(read_arc(file)):
                    http, _, payload = split_http(content)
                    rows.append((file, n, fields["URL"], fields["Archive-date"], list(http.items()), hashlib.sha1(payload).hexdigest(), len(payload)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                     ["file", "record", "url", "date", "http", "digest", "payload_bytes"])

    return stored(_one_task_each(files.select("file"), "file").mapInArrow(run, CATALOGUE), "arc-catalogue")


def convert(files: DataFrame, latest: Column, least_bytes: int = 1000) -> DataFrame:
    """Write a WARC file for each ARC file of ``files`` (file: URI); returns arc, warc and records.

    Among records with equal payloads of at least ``least_bytes``, the one
    with the greatest ``latest`` (over the columns of :func:`catalogue`) keeps
    the payload and the others revisit it; ties go to the last file and
    record. Record ids follow from file and position, so a rerun gives the
    same ones. An ARC file without records gives a WARC file with its
    warcinfo record only.
    """
    folder = shared_uri(files.sparkSession, "warc")
    records = catalogue(files).withColumn("place", F.struct(latest.alias("order"), "file", "record", "url", "date"))
    large = records.filter(F.col("payload_bytes") >= least_bytes).select("digest", "file", "record", "place")
    kept = large.groupBy("digest").agg(F.max("place").alias("kept"))
    again = large.join(kept, "digest").filter("place < kept").select(
        "file", "record", F.col("kept.file").alias("of_file"), F.col("kept.record").alias("of_record"),
        F.col("kept.url").alias("of_url"), F.col("kept.date").alias("of_date"))

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        arc = rows["file"].iloc[0]
        found = {int(r.record): r for r in rows.dropna(subset=["record"]).itertuples()}
        name = f"{folder}/{arc.rpartition('/')[2].removesuffix('.gz').removesuffix('.arc')}-{uuid.uuid4().hex[:8]}.warc.gz"
        store, path = fs.FileSystem.from_uri(name)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        n = 0
        with store.open_output_stream(path, compression=None) as out:
            out.write(_warc("warcinfo", _record_id(arc, -1), {"WARC-Filename": name.rpartition("/")[2], "Content-Type": "application/warc-fields"},
                            f"format: WARC file version 1.0\r\nconverted-from: {arc.rpartition('/')[2]}\r\n".encode()))
            for n, (fields, content) in enumerate(read_arc(arc), 1):
                http, head, payload = split_http(content)
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                warc = {"WARC-Date": _time(fields["Archive-date"]), "WARC-Target-URI": fields["URL"], "WARC-IP-Address": fields["IP-address"],
                        "WARC-Payload-Digest": f"sha1:{digest}",
                        "Content-Type": "application/http; msgtype=response" if http else fields["Content-type"]}
                kind, original = "response" if http else "resource", found.get(n - 1)
                if original is not None:
                    kind, content = "revisit", head
                    warc |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(original.of_file, int(original.of_record)),
                             "WARC-Refers-To-Target-URI": original.of_url, "WARC-Refers-To-Date": _time(original.of_date)}
                out.write(_warc(kind, _record_id(arc, n - 1), warc, content))
        return pd.DataFrame({"arc": [arc], "warc": [name], "records": [n]})

    work = files.select("file").join(again, "file", "left").repartition(max(1, files.count()), "file")
    return stored(work.groupBy("file").applyInPandas(write, "arc string, warc string, records long"), "warc-files")


def read_warc(files: DataFrame) -> DataFrame:
    """The records of ``files`` (warc: URI) but for warcinfo: ids, type, HTTP fields, digest (hex) and payload length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), pa.string(), pa.int64())
        for batch in batches:
            for file in batch.column("warc").to_pylist():
                rows = []
                with _open(file) as source:
                    while source.readline():
                        fields = {}
                        while (line := source.readline().decode().rstrip("\r\n")):
                            key, _, fields_value = line.partition(": ")
                            fields[key] = fields_value
                        content = source.read(int(fields["Content-Length"]))
                        source.read(4)
                        if fields["WARC-Type"] == "warcinfo":
                            continue
                        http, _, payload = split_http(content)
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        if fields["WARC-Type"] != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{file}: the payload of {fields['WARC-Record-ID']} is damaged")
                        rows.append((fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Refers-To"), fields["WARC-Target-URI"],
                                     list(http.items()), digest, len(payload)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                     ["record_id", "record_type", "refers_to", "url", "http", "digest", "payload_bytes"])

    return _one_task_each(files.select("warc"), "warc").mapInArrow(
        run, "record_id string, record_type string, refers_to string, url string, http map<string,string>, digest string, payload_bytes long")
