"""Token ids of documents in files from which single documents can be read.

A file is in the seekable Zstandard format: one frame for each document, with its ids as
little-endian unsigned 32-bit integers and a checksum, then a skippable frame with the document
numbers, then the seek table, a skippable frame with the sizes of all frames.  A reader takes the
table from the end of the file and decompresses only the documents it wants.  Any tool that knows
the format reads the files too.

The files of a folder are in order of document number.  ``files.json`` lists them with the number
of ids before each, and is written last: files of tasks that failed or ran twice aren't in it.
The folder must be one that the driver and all executors reach, given as a path or as a URI.
"""

import json
import os
import struct
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from clickrank.llm.words import Words, chunks, separator_table

#: Id that ends each document.
END_ID = 1

#: Different words whose ids a Python worker keeps; beyond that it starts anew.
KNOWN_WORDS = 1_000_000

#: A control character that hardly any text holds, and that tokenizers give an id of its own.
MARK = "\x01"

#: What the seekable format fixes: the marks of skippable frames and of the table's last bytes.
NUMBERS_MARK = 0x184D2A50
TABLE_MARK = 0x184D2A5E
END_MARK = 0x8F92EAB1
FRAME_HEAD = struct.Struct("<II")  # mark, size
TABLE_END = struct.Struct("<IBI")  # frames, flags, mark
TABLE_ENTRY = np.dtype([("compressed", "<u4"), ("size", "<u4")])

#: Stands for a missing document number.
NO_NUMBER = -(2**63)

#: Compressed bytes that a reader takes from a file at once.
READ_BYTES = 4_000_000

MANIFEST = "files.json"
SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


# ---------------------------------------------------------------- encoding

def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and how many each has."""
    found = [encoding.ids for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts


class _Encoder:
    """Encodes texts with one tokenizer, which is kept for all tasks of a Python worker.

    If the tokenizer drops white space, the ids of a word don't depend on its neighbours.  Then
    each different word is encoded once, and its ids are kept under its hash, in sorted arrays.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = all(
            self._ids(f"{a}{space}{b}") == self._ids(a) + self._ids(b)
            for a, b in (("it", "is"), ("a", "'s"), ("1", "2"), ("(", "."), ("", "x"), ("x", ""))
            for space in (" ", "\n", "\t ")
        )
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.starts, self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode``, but for many words in one text, each with a mark after it; that takes less time."""
        texts = [f" {MARK} ".join([*words[i : i + 1000], ""]) for i in range(0, len(words), 1000)]
        ids, _ = _encode(self.tokenizer, texts)
        marks = np.flatnonzero(ids == self._ids(MARK)[0])
        if len(marks) != len(words):  # some word holds the mark itself
            return _encode(self.tokenizer, words)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _learn(self, words: Words, hashes: np.ndarray, sample: np.ndarray) -> None:
        """Encode the words that aren't known yet; ``sample`` has a place of each hash."""
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[at] != hashes
        new[at == len(self.known)] = True
        if len(self.known) + new.sum() > KNOWN_WORDS and len(self.known):
            self._forget()
            return self._learn(words, hashes, sample)
        if not new.any():
            return None
        data = words.data.tobytes()
        places = zip(words.starts[sample[new]].tolist(), words.ends[sample[new]].tolist(), strict=True)
        ids, counts = self._encode_words([data[a:b].decode() for a, b in places])
        self.known = np.insert(self.known, at[new], hashes[new])
        self.starts = np.insert(self.starts, at[new], len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at[new], counts)
        self.ids = np.concatenate([self.ids, ids])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        if not self.by_word:
            return _encode(self.tokenizer, texts.to_pylist())
        words = Words(texts, separator_table())
        hashes, sample, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        self._learn(words, hashes, sample)
        at = np.searchsorted(self.known, hashes)[which]
        counts = self.counts[at]
        ends = np.cumsum(counts)
        places = np.arange(len(counts) and ends[-1]) + np.repeat(self.starts[at] - ends + counts, counts)
        return self.ids[places], np.diff(np.append(0, ends)[words.first])


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def _encode_batches(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            ids, counts = _encoder(path)(batch.column("text").fill_null(""))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            ends = np.concatenate([[0], np.cumsum(counts + 1) * 4]).astype(np.int64)
            column = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "ids": column.cast(pa.binary())})

    return run


def _default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")


def encode_documents(documents: DataFrame, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """The token ids of each document: ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.

    ``tokenizer`` is a file of the tokenizers library that all executors have, by default the
    word vocabulary in the folder that TOKENIZER_DIR names.  Each document ends with ``end_id``.
    A null or empty text has that id alone.  Repeated rows stay, other columns go, and a text of
    any length is encoded as a whole.
    """
    return _texts(documents).mapInArrow(_encode_batches(tokenizer or _default_tokenizer(), end_id), "doc_id bigint, ids binary")


# ---------------------------------------------------------------- files

def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


@dataclass
class WrittenFile(WriterCommitMessage):
    """What a task wrote; ``name`` is None if it had no rows."""

    part: int
    name: str | None = None
    documents: int = 0
    tokens: int = 0


class TokenFileWriter(DataSourceArrowWriter):
    """Encodes texts and writes one file for each partition, and lists the files once all are there."""

    def __init__(self, path: str, tokenizer: str, end_id: int):
        self.path = path
        self.tokenizer = tokenizer
        self.end_id = end_id

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        part = TaskContext.get().partitionId()
        batches = _encode_batches(self.tokenizer, self.end_id)(iterator)
        batch = next(batches, None)
        if batch is None:
            return WrittenFile(part)
        folder, root = _open_folder(self.path)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.zst"
        compressor = zstandard.ZstdCompressor(write_checksum=True, write_content_size=True)
        numbers, entries = [], []
        with folder.open_output_stream(f"{root}/{name}", compression=None) as out:
            while batch is not None:
                ids = batch.column("ids")
                frames = [compressor.compress(one.as_buffer()) for one in ids]
                out.write(b"".join(frames))
                entry = np.zeros(len(frames), TABLE_ENTRY)
                entry["compressed"] = list(map(len, frames))
                entry["size"] = pc.binary_length(ids)
                entries.append(entry)
                numbers.append(batch.column("doc_id").fill_null(NO_NUMBER).to_numpy())
                batch = next(batches, None)
            listed = np.concatenate(numbers).astype("<i8").tobytes()
            out.write(FRAME_HEAD.pack(NUMBERS_MARK, len(listed)) + listed)
            table = np.concatenate([*entries, np.array([(FRAME_HEAD.size + len(listed), 0)], TABLE_ENTRY)])
            out.write(FRAME_HEAD.pack(TABLE_MARK, table.nbytes + TABLE_END.size) + table.tobytes())
            out.write(TABLE_END.pack(len(table), 0, END_MARK))
        return WrittenFile(part, name, len(table) - 1, int(table["size"].sum(dtype=np.int64)) // 4)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        folder, root = _open_folder(self.path)
        files, start = [], 0
        for file in sorted((m for m in messages if m and m.name), key=lambda m: m.part):
            files.append({"name": file.name, "start": start, "documents": file.documents})
            start += file.tokens
        with folder.open_output_stream(f"{root}/{MANIFEST}.new") as out:
            out.write(json.dumps({"tokens": start, "files": files}).encode())
        folder.move(f"{root}/{MANIFEST}.new", f"{root}/{MANIFEST}")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        folder, root = _open_folder(self.path)
        for file in messages:
            if file and file.name:
                folder.delete_file(f"{root}/{file.name}")


@dataclass
class ListedFile(InputPartition):
    """A file and the number of ids in the files before it."""

    name: str
    start: int


class TokenFileReader(DataSourceReader):
    """Reads all documents of the files, or only those with the numbers in ``wanted``."""

    def __init__(self, path: str, wanted: list[int] | None):
        self.path = path
        self.wanted = wanted

    def partitions(self) -> list[ListedFile]:
        folder, root = _open_folder(self.path)
        with folder.open_input_stream(f"{root}/{MANIFEST}") as listed:
            return [ListedFile(file["name"], file["start"]) for file in json.loads(listed.read())["files"]] or [ListedFile("", 0)]

    def read(self, partition: ListedFile) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        folder, root = _open_folder(self.path)
        with folder.open_input_file(f"{root}/{partition.name}") as file:
            numbers, table = _contents(file)
            places = np.cumsum(table["compressed"], dtype=np.int64) - table["compressed"]
            tokens = table["size"].astype(np.int64) // 4
            starts = partition.start + np.cumsum(tokens) - tokens
            take = np.arange(len(numbers)) if self.wanted is None else np.flatnonzero(np.isin(numbers, self.wanted))
            # A block is a run of neighbouring frames of some megabytes.
            block = np.cumsum(table["compressed"][take], dtype=np.int64) // READ_BYTES
            cuts = np.flatnonzero((np.diff(block) > 0) | (np.diff(take) > 1)) + 1
            decompressor = zstandard.ZstdDecompressor()
            for frames in np.split(take, cuts) if len(take) else []:
                first = places[frames[0]]
                file.seek(int(first))
                data = memoryview(file.read(int(places[frames[-1]] + table["compressed"][frames[-1]] - first)))
                ends = (places[frames] - first + table["compressed"][frames]).tolist()
                ids = [decompressor.decompress(data[a:b]) for a, b in zip((places[frames] - first).tolist(), ends, strict=True)]
                yield pa.record_batch({
                    "doc_id": pa.array(numbers[frames], mask=numbers[frames] == NO_NUMBER),
                    "start": starts[frames],
                    "n_tokens": tokens[frames],
                    "ids": pa.array(ids, pa.binary()),
                })


def _contents(file: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
    """The document numbers and the seek table's entries for the documents of an open file."""
    end = file.size() - TABLE_END.size
    file.seek(end)
    n_frames, _, mark = TABLE_END.unpack(file.read(TABLE_END.size))
    if mark != END_MARK:
        raise ValueError("the file has no seek table at its end")
    begin = end - n_frames * TABLE_ENTRY.itemsize
    file.seek(begin)
    table = np.frombuffer(file.read(end - begin), TABLE_ENTRY)
    listed = int(table["compressed"][-1])  # the frame before the table, its head included
    file.seek(begin - listed)
    return np.frombuffer(file.read(listed - FRAME_HEAD.size), "<i8"), table[:-1]


class TokenFiles(DataSource):
    """The Spark data source ``token_files``: takes ``doc_id`` and ``text``, gives ids."""

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return SCHEMA

    def writer(self, schema: StructType, overwrite: bool) -> TokenFileWriter:
        return TokenFileWriter(self.options["path"], self.options["tokenizer"], int(self.options["end_id"]))

    def reader(self, schema: StructType) -> TokenFileReader:
        wanted = self.options.get("doc_ids")
        return TokenFileReader(self.options["path"], None if wanted is None else [int(i) for i in wanted.split(",") if i])


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``documents`` and write their ids to a new folder, in ascending order of ``doc_id``.

    Rows without a number come first; rows with the same number stand next to each other.
    A table without rows gives a folder without documents.  Fails if the folder holds files already.
    The tasks that write the files encode the texts too, so only texts are sorted and passed on.
    """
    folder, root = _open_folder(path)
    if folder.get_file_info(f"{root}/{MANIFEST}").type != fs.FileType.NotFound:
        raise ValueError(f"{path} holds token files already")
    folder.create_dir(root, recursive=True)
    documents.sparkSession.dataSource.register(TokenFiles)
    writer = _texts(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id").write.format("token_files")
    writer.options(path=path, tokenizer=tokenizer or _default_tokenizer(), end_id=end_id).mode("append").save()


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    With ``doc_ids`` only these documents are decompressed.  A frame whose checksum doesn't fit fails the read.
    """
    spark.dataSource.register(TokenFiles)
    reader = spark.read.format("token_files").option("path", path)
    return (reader if doc_ids is None else reader.option("doc_ids", ",".join(map(str, doc_ids)))).load()

