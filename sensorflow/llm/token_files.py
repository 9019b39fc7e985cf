"""Token ids in compressed plane-shuffled files, read back by chunk.

Layout of a file (integers little-endian):

- ``TOKPLANE``, then one frame after the other;
- a footer, compressed with zstandard: doc_ids (int64; the smallest value stands
  for a missing id), lengths in ids (int64), then for each plane of each chunk
  the offset and the size of its frame (int64 each);
- the numbers of documents, chunks and ids, the ids per chunk, the planes per
  chunk and the footer's size (int64 each).

A chunk holds a fixed number of ids. It is cut into planes: plane k has the
k-th byte (or bit) of every id, and each plane is one zstandard frame. The high
planes are nearly constant and take almost no room, and any chunk can be
read alone.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpointed

MAGIC = b"TOKPLANE"
IDS_PER_CHUNK = 1 << 16
#: Parts of words whose ids a task remembers.
REMEMBERED = 800_000
#: Bytes of text, and new parts of words, that a task encodes together.
TEXT_AT_ONCE = 1 << 23
PARTS_AT_ONCE = 20_000
NO_ID = -(2**63)


def to_planes(ids: np.ndarray, planes: int) -> list[bytes]:
    """Cut unsigned 32-bit ids into 4 byte planes or 32 bit planes."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if planes == 32:
        octets = np.packbits(np.unpackbits(octets, axis=1, bitorder="little"), axis=0)
    return [octets[:, k].tobytes() for k in range(planes)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids whose planes these are."""
    octets = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    if len(planes) == 32:
        octets = np.packbits(np.unpackbits(octets, axis=0, count=n), axis=1, bitorder="little")
    return np.ascontiguousarray(octets).view("<u4").ravel()


class TokenFileWriter:
    """Writes documents to one file; holds no more than a chunk of ids."""

    def __init__(self, out, planes: int = 4):
        self.out, self.planes, self.at = out, planes, len(MAGIC)
        self.ids, self.held, self.n_ids = [], 0, 0
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.frames: list[int] = []
        self.packer = zstandard.ZstdCompressor(level=1)
        out.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document, its ids given as little-endian unsigned 32-bit integers."""
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.lengths.append(len(ids) // 4)
        self.ids.append(ids)
        self.held += len(ids) // 4
        self.n_ids += len(ids) // 4
        if self.held >= IDS_PER_CHUNK:
            waiting = np.frombuffer(b"".join(self.ids), "<u4")
            whole = len(waiting) - len(waiting) % IDS_PER_CHUNK
            for k in range(0, whole, IDS_PER_CHUNK):
                self._write_chunk(waiting[k : k + IDS_PER_CHUNK])
            self.ids, self.held = [waiting[whole:].tobytes()], len(waiting) - whole

    def _write_chunk(self, ids: np.ndarray) -> None:
        for plane in to_planes(ids, self.planes):
            frame = self.packer.compress(plane)
            self.out.write(frame)
            self.frames += [self.at, len(frame)]
            self.at += len(frame)

    def finish(self) -> None:
        if self.held:
            self._write_chunk(np.frombuffer(b"".join(self.ids), "<u4"))
        footer = self.packer.compress(np.array([*self.doc_ids, *self.lengths, *self.frames], "<i8").tobytes())
        chunks = len(self.frames) // (2 * self.planes)
        self.out.write(footer)
        self.out.write(np.array([len(self.doc_ids), chunks, self.n_ids, IDS_PER_CHUNK, self.planes, len(footer)], "<i8").tobytes())


def read_documents(source, size: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of an open file of ``size`` bytes, one chunk in memory at a time."""
    source.seek(size - 48)
    docs, chunks, n_ids, per_chunk, planes, footer = np.frombuffer(source.read(48), "<i8").tolist()
    source.seek(size - 48 - footer)
    unpacker = zstandard.ZstdDecompressor()
    index = np.frombuffer(unpacker.decompress(source.read(footer)), "<i8")
    frames = index[2 * docs :].reshape(chunks, planes, 2)
    held, following = np.empty(0, "<u4"), 0
    for doc_id, length in zip(index[:docs].tolist(), index[docs : 2 * docs].tolist()):
        parts, missing = [held[:length]], length - len(held[:length])
        held = held[length:]
        while missing:
            cut = []
            for at, taken in frames[following].tolist():
                source.seek(at)
                cut.append(unpacker.decompress(source.read(taken)))
            held = from_planes(cut, min(per_chunk, n_ids - following * per_chunk))
            following += 1
            parts.append(held[:missing])
            held, missing = held[missing:], missing - len(parts[-1])
        yield None if doc_id == NO_ID else doc_id, np.concatenate(parts)


class WordEncoder:
    """Encodes texts with a tokenizer that splits them into words and marks the last token of each.

    No token may reach over a space, a line feed or the edge between letters and
    punctuation, and letters are compared without regard to case. Each distinct word
    of the texts given together is taken apart once into letters and closing
    punctuation. Their ids are remembered, up to a number of parts, and new letters
    are encoded many at a time. A word whose normal form isn't all letters is encoded
    whole, because its last mark may belong with the punctuation.
    """

    PUNCTUATION = ".,;:!?#*$%&|()\"-"
    WORD_END = "</w>"

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.letters: dict[str, bytes | None] = {}
        self.whole: dict[str, bytes | None] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(self.WORD_END)]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letter_ids(self, parts: list[str]) -> dict[str, bytes | None]:
        """The ids of parts that are one word each to the tokenizer, and None for others."""
        found: dict[str, bytes | None] = dict.fromkeys(parts)
        words = [p for p in parts if p.isalpha() and (p.isascii() or normalize("NFC", p).lower().isalpha())]
        octets = self._ids([" ".join(words)])[0]
        ends = 4 * np.flatnonzero(self.last[np.frombuffer(octets, "<u4")]) + 4
        if len(ends) == len(words):
            start = 0
            for word, end in zip(words, ends.tolist()):
                found[word] = octets[start:end]
                start = end
        else:  # a letter that the tokenizer takes apart
            found.update(zip(words, self._ids(words)))
        return found | {"": b""}

    def _recall(self, known: dict[str, bytes | None], parts: pa.Array, learn: Callable[[list[str]], dict]) -> pa.Array:
        """The ids of distinct parts; those that aren't known are learned."""
        wanted = parts.to_numpy(zero_copy_only=False).tolist()
        new = [p for p in wanted if p not in known]
        if len(self.letters) + len(self.whole) + len(new) > REMEMBERED:
            self.letters.clear()
            self.whole.clear()
            new = wanted
        for k in range(0, len(new), PARTS_AT_ONCE):
            known.update(learn(new[k : k + PARTS_AT_ONCE]))
        return pa.array([known[p] for p in wanted], pa.large_binary())

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words."""
        def whole(parts: pa.Array) -> pa.Array:
            return self._recall(self.whole, parts, lambda new: dict(zip(new, self._ids(new))))

        letters = pc.utf8_rtrim(words, characters=self.PUNCTUATION)
        letters = pc.if_else(pc.string_is_ascii(letters), pc.ascii_lower(letters), letters).dictionary_encode()
        marks = pc.replace_substring_regex(words, f"(?s)^.*[^{re.escape(self.PUNCTUATION)}]", "").dictionary_encode()
        ids = pc.binary_join_element_wise(
            self._recall(self.letters, letters.dictionary, self._letter_ids).take(letters.indices),
            whole(marks.dictionary).take(marks.indices), pa.scalar(b"", pa.large_binary()))
        return pc.replace_with_mask(ids, ids.is_null(), whole(words.filter(ids.is_null()))) if ids.null_count else ids

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text is an empty one."""
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        found = words.flatten().dictionary_encode()
        _, offsets, octets = self._word_ids(found.dictionary).take(found.indices).buffers()
        edges = np.cumsum([0, *pc.list_value_length(words).to_pylist()])
        starts = np.frombuffer(offsets, np.int64)[edges].tolist()
        for start, end in zip(starts, starts[1:]):
            yield octets[start:end].to_pybytes()

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        return next(self.encode_all(pa.array([text])))


@lru_cache(1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer_json)


def cut_by_size(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts whose texts take about ``size`` bytes; no text is cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // size)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, planes: int = 4) -> DataFrame:
    """Encode the texts of ``docs`` (``doc_id, text``) and write their ids in the order in which the rows lie.

    Every task writes one file with the rows of its partition into ``folder``, a path
    or URI that all executors share. ``end_id`` follows each document. Returns the
    list of files in order: ``file, size, n_docs, n_ids, start``, where ``start``
    counts the ids of all files before. A task that is run again writes a file of
    another name, and only listed files count.

    A null text is an empty one, rows may repeat, and an empty table gives no files.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        encoder, writer = word_encoder(tokenizer_json), None
        name = f"{path}/{uuid.uuid4().hex}.tokens"
        for batch in cut_by_size(batches, "text", TEXT_AT_ONCE):
            if writer is None:
                store.create_dir(path, recursive=True)
                out = store.open_output_stream(name)
                writer = TokenFileWriter(out, planes)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"])):
                writer.add(doc_id, ids + end)
        if writer is not None:
            writer.finish()
            out.close()
            row = {"file": name, "size": store.get_file_info(name).size, "n_docs": len(writer.doc_ids), "n_ids": writer.n_ids, "part": TaskContext.get().partitionId()}
            yield pa.RecordBatch.from_pylist([row])

    files = checkpointed(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(written, "file string, size long, n_docs long, n_ids long, part long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "size", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def by_doc_id(docs: DataFrame) -> DataFrame:
    """``docs`` sorted by doc_id over all partitions; a null one comes first, and rows that repeat one are sorted by text."""
    return docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """What the files hold, per document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts all ids before the document; the checksum is taken over its
    ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                found, start = [], row["start"]
                with store.open_input_file(row["file"]) as source:
                    for doc_id, ids in read_documents(source, row["size"]):
                        found.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, files.count())
    return files.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
