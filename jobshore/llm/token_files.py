"""Token-id files: patched frame-of-reference blocks behind a block index.

Texts are tokenized and their ids written one after the other, in the order
of their document ids.  Each block of 1024 ids keeps its smallest id once and
the distances to it in as many bits as nearly all of them need; the few that
need more have their upper bits in the block's exception list.  A file ends
with the start of every block and the place of every document, so any range
can be read without the rest.

Layout: blocks | ``INDEX`` arrays, one after the other | their lengths as
five little-endian 64-bit integers.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from jobshore.llm.words import slices
from jobshore.session import qualified, ship_package

BLOCK = 1024
FITTING = 0.9  # share of a block's ids that the packed width must hold
FILE_IDS = 16 << 20  # a file is closed when it has this many ids
PACKED_AT_ONCE = 1 << 20  # ids, whole blocks
CACHED_WORDS = 250_000
LEARNED_AT_ONCE = 20_000  # words for each call of the tokenizer, which bounds its memory
JOINED = 200  # words that the tokenizer gets as one text
DIVIDER = "\x01"  # stands between them; hardly any text has it

BLOCK_INDEX = np.dtype([("start", "<u8"), ("least", "<u4"), ("exceptions", "<u2"), ("width", "u1")])
DOC_INDEX = np.dtype([("id", "<i8"), ("ids", "<u8"), ("known", "u1")])


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' blocks and the blocks' index; the last block is filled up."""
    ids = np.concatenate([ids, np.repeat(ids[-1:], -len(ids) % BLOCK)]).reshape(-1, BLOCK).astype(np.uint32)
    index = np.zeros(len(ids), dtype=BLOCK_INDEX)
    index["least"] = ids.min(axis=1) if len(ids) else 0
    rest = ids - index["least"][:, None]
    at = int(np.ceil(FITTING * BLOCK)) - 1
    index["width"] = np.ceil(np.log2(np.partition(rest, at, axis=1)[:, at].astype(np.float64) + 1))
    blocks: list[bytes] = [b""] * len(ids)
    for width in np.unique(index["width"]).tolist():
        rows = np.flatnonzero(index["width"] == width)
        for some in np.array_split(rows, len(rows) // 256 + 1):
            values = rest[some]
            bits = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(len(some), BLOCK, 4),
                                 axis=2, count=width, bitorder="little")
            packed = np.packbits(bits.reshape(len(some), -1), axis=1, bitorder="little")
            upper = (values.astype(np.uint64) >> np.uint64(width)).astype("<u4")
            for row, body, high in zip(some.tolist(), packed, upper):
                where = np.flatnonzero(high)
                index["exceptions"][row] = len(where)
                blocks[row] = body.tobytes() + where.astype("<u2").tobytes() + high[where].tobytes()
    index["start"] = np.cumsum([0, *map(len, blocks)])[:-1]
    return b"".join(blocks), index


def unpack(data: bytes | memoryview, index: np.ndarray, first: int, last: int) -> np.ndarray:
    """Ids number ``first`` to ``last`` (exclusive), from the blocks that hold them."""
    a, b = first // BLOCK, -(-last // BLOCK)
    found = np.empty((b - a, BLOCK), dtype=np.uint32)
    raw = np.frombuffer(data, np.uint8)
    part = index[a:b]
    for width in np.unique(part["width"]).tolist():
        rows = np.flatnonzero(part["width"] == width)
        size = width * BLOCK // 8
        for some in np.array_split(rows, len(rows) // 256 + 1):
            starts = part["start"][some].astype(np.int64)
            bits = np.unpackbits(raw[starts[:, None] + np.arange(size)], axis=1, bitorder="little")
            whole = np.zeros((len(some), BLOCK, 32), dtype=np.uint8)
            whole[:, :, :width] = bits.reshape(len(some), BLOCK, width)
            found[some] = np.packbits(whole, axis=2, bitorder="little").view("<u4")[:, :, 0]
    for row in np.flatnonzero(part["exceptions"]).tolist():
        start, n = int(part["start"][row]) + int(part["width"][row]) * BLOCK // 8, int(part["exceptions"][row])
        where = np.frombuffer(data, "<u2", n, start)
        found[row, where] |= np.frombuffer(data, "<u4", n, start + 2 * n) << np.uint32(part["width"][row])
    return (found + part["least"][:, None]).reshape(-1)[first - a * BLOCK:last - a * BLOCK]


def file_bytes(ids: np.ndarray, docs: np.ndarray) -> bytes:
    """A file's contents.  Ids are packed some at a time: unpacked, they take many times their size."""
    bodies, indexes, size = [], [], 0
    for at in range(0, max(len(ids), 1), PACKED_AT_ONCE):
        body, index = pack(ids[at:at + PACKED_AT_ONCE])
        index["start"] += size
        size += len(body)
        bodies.append(body)
        indexes.append(index)
    index = np.concatenate(indexes)
    sizes = np.array([size, len(index), len(docs), len(ids), BLOCK], dtype="<i8")
    return b"".join([*bodies, index.tobytes(), docs.tobytes(), sizes.tobytes()])


class TokenFile:
    """A token-id file's indexes; ``read`` unpacks any range of its ids."""

    def __init__(self, data: bytes | memoryview):
        self.data = data
        body, blocks, docs, self.n_ids, _ = np.frombuffer(data, "<i8", 5, len(data) - 40).tolist()
        self.blocks = np.frombuffer(data, BLOCK_INDEX, blocks, body)
        self.docs = np.frombuffer(data, DOC_INDEX, docs, body + blocks * BLOCK_INDEX.itemsize)

    def read(self, first: int, last: int) -> np.ndarray:
        return unpack(self.data, self.blocks, first, last)


class WordTokenizer:
    """Encodes texts word by word, which gives the ids of the whole text as
    long as the tokenizer never joins characters across white space."""

    def __init__(self, definition: str):
        # A task has one core: threads of the tokenizer would only wait for it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        divider = self.tokenizer.encode(DIVIDER, add_special_tokens=False).ids
        plain = self.tokenizer.truncation is None and self.tokenizer.padding is None
        self.divider = divider[0] if plain and len(divider) == 1 else None
        self.words: dict[bytes, bytes] = {}
        self.older_words: dict[bytes, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(coded.ids, dtype=self.kind)
                for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Each word's ids.  Joined words take about half the time of single ones; the divider's id parts
        them again, and where a word has that id too, its group is encoded word by word."""
        if self.divider is None:
            yield from (ids.tobytes() for ids in self._ids(words))
            return
        groups = [words[i:i + JOINED] for i in range(0, len(words), JOINED)]
        for group, ids in zip(groups, self._ids([f" {DIVIDER} ".join(group) for group in groups])):
            ends = np.flatnonzero(ids == self.divider)
            if len(ends) == len(group) - 1:
                data, ends = ids.tobytes(), (ends * ids.itemsize).tolist()
                for a, b in zip([0, *[end + ids.itemsize for end in ends]], [*ends, len(data)]):
                    yield data[a:b]
            else:
                yield from (ids.tobytes() for ids in self._ids(group))

    def _learn(self, words: set[bytes]) -> None:
        """Makes sure that all these words are in ``self.words``."""
        if len(self.words) > CACHED_WORDS:  # words not met since the last time are forgotten
            self.older_words, self.words = self.words, {}
        new = []
        for word in words.difference(self.words):
            known = self.older_words.get(word)
            if known is None:
                new.append(word)
            else:
                self.words[word] = known
        for i in range(0, len(new), LEARNED_AT_ONCE):
            some = new[i:i + LEARNED_AT_ONCE]
            self.words.update(zip(some, self._encode_words([word.decode() for word in some])))

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Each text's ids, from its UTF-8 bytes; only ASCII white space divides words."""
        split = [(t or b"").split() for t in texts]
        self._learn({w for words in split for w in words})
        known = self.words
        return [b"".join([known[w] for w in words]) for words in split]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """Kept by a Python worker, whose next tasks meet many of the same words."""
    return WordTokenizer(definition)


def _write(tokenizer, folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _tokenizer(tokenizer.value)
        store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        context = TaskContext.get()
        part, end = context.partitionId(), np.array([end_id], dtype=coder.kind).tobytes()
        texts: list[bytes] = []
        docs: list[tuple] = []
        written: list[tuple[str, int, int]] = []

        def close() -> None:
            ids = np.frombuffer(b"".join(texts), coder.kind)
            name = f"ids-{part:07d}-{len(written):05d}.pfor"
            # Written whole under the attempt's own name first: a second
            # attempt of this task replaces the file by an equal one.
            own = f"{path}/_{context.taskAttemptId()}-{name}"
            with store.open_output_stream(own) as out:
                out.write(file_bytes(ids, np.array(docs, dtype=DOC_INDEX)))
            store.move(own, f"{path}/{name}")
            written.append((name, part, len(ids)))
            texts.clear()
            docs.clear()

        size = 0
        for batch in slices(batches, "text"):
            for i, coded in zip(batch.column("id").to_pylist(),
                                coder.encode(batch.column("text").cast(pa.binary()).to_pylist())):
                texts += [coded, end]
                n = (len(coded) + len(end)) // coder.kind.itemsize
                docs.append((i or 0, n, i is not None))
                size += n
                if size >= FILE_IDS:
                    close()
                    size = 0
        if docs:
            close()
        names, parts, counts = zip(*written) if written else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(parts, pa.int32()), pa.array(counts, pa.int64())],
            names=["file", "part", "n_ids"])
    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int,
                      id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenizes every whole text and writes the ids into files in ``folder``,
    a new folder that all executors reach.

    Documents follow each other by ascending id, null ids first; each ends
    with ``end_id``, and a null or empty text has nothing else.  Rows with one
    id are all written.  Returns the files with the number of ids before each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = qualified(spark, folder)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    store, path = (fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:")
                   else (fs.LocalFileSystem(), folder))
    store.create_dir(path)
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    files = ordered.mapInArrow(_write(definition, folder, end_id), "file string, part int, n_ids long")
    files = spark.createDataFrame(files.toArrow())  # one short row for each file
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("ids_before"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column("file").to_pylist(), batch.column("content")):
            file = TokenFile(memoryview(content.as_buffer()))
            ends = np.cumsum(file.docs["ids"].astype(np.int64))
            starts = ends - file.docs["ids"].astype(np.int64)
            step = np.flatnonzero(np.diff(starts // (1 << 20), prepend=-1)).tolist()  # about a million ids at a time
            for a, b in zip(step, [*step[1:], len(starts)]):
                ids = file.read(int(starts[a]), int(ends[b - 1])).astype("<u4")
                cuts = (starts[a:b] - starts[a]).tolist() + [len(ids)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * (b - a), pa.string()),
                    pa.array(file.docs["id"][a:b], mask=file.docs["known"][a:b] == 0),
                    pa.array(starts[a:b]),
                    pa.array([ids[x:y].tobytes() for x, y in zip(cuts, cuts[1:])], pa.binary())],
                    names=["file", "id", "first", "ids"])


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Reads files back: ``id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    spark = files.sparkSession
    stored = spark.read.format("binaryFile").option("pathGlobFilter", "ids-*.pfor").load(folder)
    found = stored.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(
        _read, "file string, id long, first long, ids binary")
    return found.join(F.broadcast(files), "file").select(
        "id", (F.col("ids_before") + F.col("first")).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")
