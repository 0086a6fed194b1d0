"""Token ids as length-delimited binary records with an offset index.

A record file is a sequence of frames. Each frame holds one document:

    length of data      8 bytes, little endian
    checksum of length  4 bytes
    data                the token ids, little endian, 2 or 4 bytes each
    checksum of data    4 bytes

Checksums are CRC-32 values, rotated right by 15 bits and raised by a
constant, so that data which itself contains checksums stays well protected.
The offset index is a separate Parquet table with one row per record, which
lets a training job read the records in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.tables import shared_uri
from emporia.session import stored

MASK = 0xA282EAD8
#: White space characters that take two or three bytes, as the numbers that their UTF-8 bytes form.
WIDE_SPACE = np.array([int.from_bytes(c.encode()) for c in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))])
NARROW_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
# Bytes of text encoded at a time, distinct pieces remembered between them, and new pieces given to the tokenizer in one text.
CHUNK_BYTES, MEMORY_PIECES, JOINED_PIECES = 8 << 20, 500_000, 500
INDEX = "doc_id long, file string, part int, offset long, bytes long, first long, n_tokens long"


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def cut_pieces(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts in ``data`` (UTF-8) start: at ``starts`` of texts and at white space after a word."""
    space = NARROW_SPACE[data]
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    # A word may end in a letter of several bytes, but such a character may also be white space.
    wide = at[data[at - 1] >= 0x80]
    last = data[wide - 1] | data[wide - 2].astype(np.int64) << 8
    spaces = wide[np.isin(last, WIDE_SPACE) | np.isin(last | data[wide - 3].astype(np.int64) << 16, WIDE_SPACE)]
    first = np.zeros(len(data), bool)
    first[at] = True
    first[spaces] = False
    first[starts[starts < len(data)]] = True
    return np.flatnonzero(first)


class PieceEncoder:
    """Encodes whole texts and remembers the ids of pieces already seen.

    Byte-level tokenizers never join a word to the white space after it, so a
    text's ids are those of its pieces (white space with the word after it)
    in a row. Each distinct piece goes through the tokenizer once, many of them
    in one text: the bytes that each id stands for tell where a piece ends.
    """

    def __init__(self, path: str, width: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.width, self.known = Tokenizer.from_file(path), width, {}
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab().items()}
        sizes |= {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.sizes = np.zeros(max(sizes) + 1, np.int64)
        self.sizes[list(sizes)] = list(sizes.values())

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def learn(self, pieces: list[bytes]) -> None:
        """Remember the ids of new ``pieces``."""
        words, others = [], []
        for piece in pieces:
            (words if NARROW_SPACE[piece[0]] and not piece.decode()[-1].isspace() else others).append(piece)
        groups = [words[i:i + JOINED_PIECES] for i in range(0, len(words), JOINED_PIECES)] + [[piece] for piece in others]
        encoded = self.tokenizer.encode_batch_fast([b"".join(group).decode() for group in groups], add_special_tokens=False)
        for group, found in zip(groups, encoded):
            ids = np.array(found.ids, np.int64)
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(piece) for piece in group]), "right") * self.width
            packed = self.pack(ids)
            self.known.update(zip(group, (packed[start:end] for start, end in pairwise([0, *ends.tolist()]))))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The packed ids of each text; null counts as empty."""
        texts = texts.fill_null("").cast(pa.large_binary())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
            yield from self.encode_chunk(texts[start:stop].to_pylist(), np.append(0, ends[start:stop] - before))
            start = stop

    def encode_chunk(self, texts: list[bytes], bounds: np.ndarray) -> Iterator[bytes]:
        data = b"".join(texts)
        if not data:
            yield from texts
            return
        at = np.append(cut_pieces(np.frombuffer(data, np.uint8), bounds[:-1]), len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)]).dictionary_encode()
        distinct, codes = pieces.dictionary.to_pylist(), pieces.indices.to_numpy()
        self.learn([piece for piece in distinct if piece not in self.known])
        found = [self.known[piece] for piece in distinct]
        if len(self.known) > MEMORY_PIECES:
            self.known = dict(zip(distinct, found))
        ids = np.frombuffer(b"".join(found), f"<u{self.width}")
        sizes = np.array([len(packed) // self.width for packed in found])
        offsets, counts = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        ends = np.append(0, np.cumsum(counts))
        packed = ids[np.arange(ends[-1]) + np.repeat(offsets - ends[:-1], counts)].tobytes()
        for start, end in pairwise((ends[np.searchsorted(at, bounds)] * self.width).tolist()):
            yield packed[start:end]


@cache
def shared_encoder(path: str, width: int) -> PieceEncoder:
    """One encoder per Python worker, so that later tasks find the pieces of earlier ones.

    Spark runs a task per core already, so the tokenizer gets no threads of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path, width)


def write_records(docs: DataFrame, tokenizer: str, end_id: int = 0, width: int = 2) -> DataFrame:
    """Encode ``docs`` (doc_id, text), write record files in ascending doc_id order, return the offset index.

    ``tokenizer`` is the path of a byte-level tokenizer file, ``width`` the
    bytes per id (2 holds vocabularies up to 65,536). Null texts count as
    empty; each document ends with ``end_id``. A retried task writes a new
    file, and only files named in the index count.
    """
    folder = shared_uri(docs.sparkSession, "records")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, out, offset, first = shared_encoder(tokenizer, width), None, 0, 0
        end, part = encoder.pack([end_id]), TaskContext.get().partitionId()
        name = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.records"
        for batch in batches:
            if out is None:
                store, path = fs.FileSystem.from_uri(name)
                store.create_dir(path.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(path, buffer_size=1 << 20)
            rows = []
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                data += end
                head = struct.pack("<Q", len(data))
                out.write(head + struct.pack("<I", masked(head)) + data + struct.pack("<I", masked(data)))
                rows.append((doc_id, name, part, offset, len(data) + 16, first, len(data) // width))
                offset, first = offset + len(data) + 16, first + len(data) // width
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4))],
                    ["doc_id", "file", "part", "offset", "bytes", "first", "n_tokens"])
        if out:
            out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, INDEX), "record-index")


def read_records(index: DataFrame, width: int = 2) -> DataFrame:
    """Read the records that ``index`` names and check them.

    Returns doc_id, start (ids of all records before it), n_tokens and
    ids_crc32 (CRC-32 of the ids as 4-byte little-endian integers). A damaged
    record stops the job with its file and offset.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, name = None, None
        for batch in batches:
            sums = []
            for file, offset, size in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "bytes"))):
                if file != name:
                    if source:
                        source.close()
                    store, path = fs.FileSystem.from_uri(file)
                    source, name = store.open_input_file(path), file
                frame = source.read_at(size, offset)
                data = frame[12:-4]
                if frame[:12] != (head := struct.pack("<Q", len(data))) + struct.pack("<I", masked(head)) \
                        or frame[-4:] != struct.pack("<I", masked(data)):
                    raise ValueError(f"damaged record in {file} at {offset}")
                sums.append((len(data) // width, zlib.crc32(np.frombuffer(data, f"<u{width}").astype("<u4").tobytes())))
            counts, crcs = zip(*sums) if sums else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(counts, pa.int64()), pa.array(crcs, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = index.groupBy("file", "part").agg(F.sum("n_tokens").alias("ids"))
    files = files.select("file", F.expr("sum(ids) OVER (ORDER BY part) - ids").alias("before"))
    placed = index.join(files, "file").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "file", "offset", "bytes")
    return placed.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
