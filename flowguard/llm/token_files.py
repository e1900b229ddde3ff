"""Token ids of documents in seekable files of independent zstandard frames.

A file holds consecutive documents. Its first frame lists their keys; then each document has a frame
of its own with its ids as little-endian integers. The file ends with a seek table in a frame that
zstandard readers skip: compressed size, plain size and checksum of every frame. A reader looks up a
document there and decompresses that frame alone. The layout is the public seekable zstandard format,
so ``zstd -d`` restores the whole content as well.

Tasks write their files straight into the shared folder, under new names, and return them. Files of
tasks that were run twice or broke off are never listed, so no reader sees them.
"""

import io
import os
import struct
import uuid
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowguard.functions.shipping import ship_package
from flowguard.llm import spans
from flowguard.llm.pieces import split_pieces
from flowguard.llm.token_counts import read_tokenizer
from flowguard.session import run_dir, write_table

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
_ENTRY, _FOOTER, _HEADER = struct.Struct("<III"), struct.Struct("<IBI"), struct.Struct("<II")
_WITH_CHECKSUMS = 0x80
DOCUMENTS_PER_FILE = 20_000
BYTES_PER_FILE = 64 << 20
MANIFEST = "file string, first_key {key}, n_documents long, n_ids long"


class FrameWriter:
    """Writes frames to a binary file object, then the seek table."""

    def __init__(self, out, level: int = 1):
        self.out, self.entries = out, []
        self.compressor = zstandard.ZstdCompressor(level=level)

    def write(self, content: bytes):
        frame = self.compressor.compress(content)
        self.out.write(frame)
        self.entries.append(_ENTRY.pack(len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def finish(self):
        table = b"".join(self.entries) + _FOOTER.pack(len(self.entries), _WITH_CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Reads single frames of a seekable file, checking each against the seek table."""

    def __init__(self, source):
        self.source = source
        end = source.seek(0, io.SEEK_END)
        source.seek(end - _FOOTER.size)
        count, flags, magic = _FOOTER.unpack(source.read(_FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != _WITH_CHECKSUMS:
            raise ValueError("not a seekable file with checksums")
        source.seek(end - _FOOTER.size - count * _ENTRY.size)
        self.entries = np.frombuffer(source.read(count * _ENTRY.size), "<u4").reshape(count, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.entries[:, 0], dtype=np.int64)])
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self):
        return len(self.entries)

    def read(self, frame: int) -> bytes:
        size, plain, checksum = self.entries[frame].tolist()
        self.source.seek(int(self.starts[frame]))
        content = self.decompressor.decompress(self.source.read(size), max_output_size=max(plain, 1))
        if len(content) != plain or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {frame} is damaged")
        return content


class TokenFile:
    """The documents of one file: their keys, and the ids of any of them."""

    def __init__(self, source):
        self.frames = FrameReader(source)
        table = pa.ipc.open_stream(self.frames.read(0)).read_all()
        self.keys = table.column(0).combine_chunks()
        self.item = np.dtype(table.schema.metadata[b"item"].decode())

    def ids(self, place: int) -> np.ndarray:
        return np.frombuffer(self.frames.read(place + 1), self.item).astype("<u4")


@cache
def _encoder(rules: str, item: str):
    """Encoder of distinct pieces to little-endian bytes, one for each worker; and of whole texts."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(rules)
    as_bytes = lambda encoded: np.array(encoded.ids, item).tobytes()

    def encode(pieces):
        return list(map(as_bytes, tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)))

    return spans.Remembered(encode), encode, [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]


def _encoded_texts(column, encoder):
    """The ids of every text of an Arrow column, as bytes, in order."""
    pieces, encode, added = encoder
    for _, data, offsets in spans.text_runs(column):
        starts, bounds = split_pieces(data, offsets)
        values, inverse = pieces.values(data, starts, np.append(starts[1:], len(data)))
        parts = np.empty(len(values), object)
        parts[:] = values
        parts, bounds, raw = parts[inverse].tolist(), bounds.tolist(), data.tobytes()
        marked = any(mark in raw for mark in added)
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            text = raw[offsets[i] : offsets[i + 1]] if marked else b""
            # An added token written out in a text is cut from it first: the library does that.
            yield encode([text])[0] if any(mark in text for mark in added) else b"".join(parts[a:b])


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode the texts in ascending key order into files in ``folder``; return the list of files.

    ``tokenizer`` is the path, on the Spark driver, of a byte-level BPE tokenizer in JSON form.
    ``end_id`` follows each document. A null or empty text has that id alone; a null key comes first;
    rows with equal keys are all written, ordered by text. ``folder`` may be in any store that
    pyarrow can write to. The list has, for each file, its first key and its documents and ids.
    """
    rules = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    item = "<u2" if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    end = np.array([end_id], item).tobytes()
    ship_package(documents.sparkSession)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)

    def write(place, keys, contents):
        # Names rise with the order of the documents, also where files begin with equal keys.
        name = f"{TaskContext.get().partitionId():08d}-{place:08d}-{uuid.uuid4().hex}.ids.zst"
        store, root = fs.FileSystem.from_uri(folder)
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            writer, sink = FrameWriter(out), io.BytesIO()
            table = pa.table({"key": keys}).replace_schema_metadata({"item": item})
            with pa.ipc.new_stream(sink, table.schema) as stream:
                stream.write_table(table)
            for content in (sink.getvalue(), *contents):
                writer.write(content)
            writer.finish()
        n_ids = sum(map(len, contents)) // len(end)
        return pa.RecordBatch.from_arrays([pa.array([name]), pa.array(keys[:1]), pa.array([len(keys)]), pa.array([n_ids])],
                                          names=["file", "first_key", "n_documents", "n_ids"])

    def written(batches):
        encoder, keys, contents, size, place = _encoder(rules.value, item), [], [], 0, 0
        for batch in batches:
            column = batch.column(key)
            for i, content in enumerate(_encoded_texts(batch.column(text), encoder)):
                keys.append(column[i])
                contents.append(content + end)
                size += len(contents[-1])
                if len(keys) == DOCUMENTS_PER_FILE or size >= BYTES_PER_FILE:
                    yield write(place, pa.array([k.as_py() for k in keys], column.type), contents)
                    keys, contents, size, place = [], [], 0, place + 1
        if keys:
            yield write(place, pa.array([k.as_py() for k in keys], column.type), contents)

    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(key, text)
    ordered = rows.repartitionByRange(key, F.xxhash64(text)).sortWithinPartitions(key, F.xxhash64(text))
    return write_table(ordered.mapInArrow(written, MANIFEST.format(key=kind)), f"{folder}/files")


def read_token_files(folder: str, files: DataFrame, describe, kind: str) -> DataFrame:
    """One row for each document of the listed files: key, first id's position, and what is asked of its ids.

    ``describe(ids)`` returns a tuple with the columns of the schema ``kind``. Positions count all ids of
    earlier documents. Only one document's ids are held at a time.
    """
    # One row for each file, so the running sum's single task has little to read.
    before = Window.orderBy(F.col("first_key").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    schema = f"key {files.schema['first_key'].dataType.simpleString()}, start long, {kind}"
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as source:
                    documents, start, rows = TokenFile(source), row["start"], []
                    for place in range(len(documents.keys)):
                        ids = documents.ids(place)
                        rows.append((start, *describe(ids)))
                        start += len(ids)
                    columns = [documents.keys, *map(pa.array, zip(*rows))]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    # The number is given, so that the few rows of the list are not put into one task.
    return placed.repartition(max(1, files.count()), "file").mapInArrow(read, schema)


def _length_and_checksum(ids):
    return len(ids), zlib.crc32(ids.tobytes())


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back each one's position, length and checksum."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    path = run_dir(spark, "token_files")
    files = write_token_files(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path, end_id=2)
    read = read_token_files(path, files, _length_and_checksum, "n_tokens long, ids_crc32 long")
    return read.withColumnRenamed("key", "doc_id")
