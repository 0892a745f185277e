"""Token ids of documents in binary files that can be read in part.

A file is a sequence of independent zstandard frames. The first frames hold
token ids (little-endian unsigned 32-bit) of whole documents, the last one an
index of the file's documents. A seek table ends the file, in the public
seekable format of zstandard: a skippable frame with the compressed size,
size and checksum of every frame. A reader that wants a few documents reads
the table and the index and decompresses only the frames they lie in.

Spark writes and commits the files, so any file system that Spark reaches will
do and a task that is run again leaves no half-written file. Its text writer
ends each record with a separator; here a record is a file and the separator
is the last four bytes of the seek table, which are the same in every file.
"""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Iterable, Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailspark.llm.words import row_slices
from trailspark.session import ship_with_tasks

ship_with_tasks(__name__)

SKIPPABLE, SEEKABLE = struct.pack("<I", 0x184D2A5E), struct.pack("<I", 0x8F92EAB1)
FRAME_BYTES = 1 << 20  # token bytes after which a frame is closed
FILE_BYTES = 16 << 20  # compressed bytes after which a file is closed
SLICE_BYTES = 8 << 20  # text that is encoded together
CACHED_WORDS = 250_000
INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "<u4"), ("n_tokens", "<u4")])


class Encoder:
    """Turns texts into token ids, remembering the ids of words it has met.

    Right for tokenizers that drop white space, so that a text's ids are those
    of its blank-separated pieces one after another; others encode every text
    whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end = np.uint32(end_id).tobytes()
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        probe = self.tokenizer.encode(" a  b\n ", add_special_tokens=False).ids
        self.by_word = probe == self._ids("a") + self._ids("b")
        self.lower = self._ids("AZ") == self._ids("az")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Marks that end a word and are encoded apart from it.
        self.marks = "".join(
            mark for mark in set(string.punctuation).difference(*names)
            if all(self._ids(word + mark) == self._ids(word) + self._ids(mark) for word in ("ab", "1")))
        # The model alone does for words that nothing before it changes or splits.
        self.letters = self.tokenizer
        if self._keeps(string.ascii_lowercase) and not any(name.isalpha() for name in names):
            self.letters = Tokenizer(self.tokenizer.model)
            self.letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()

    def _keeps(self, word: str) -> bool:
        normal, pieces = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        return ((normal is None or normal.normalize_str(word) == word)
                and (pieces is None or [piece for piece, _ in pieces.pre_tokenize_str(word)] == [word]))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, the end id appended, as bytes. Null counts as empty."""
        texts = texts.fill_null("")
        if not self.by_word:
            for text in texts.to_pylist():
                yield np.array(self._ids(text), "<u4").tobytes() + self.end
            return
        if self.lower:  # names of special tokens keep their case
            texts = pc.if_else(pc.match_substring(texts, "<"), texts, pc.ascii_lower(texts))
        pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        places = pieces.flatten().dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_WORDS:  # words not met again until the next time are forgotten
            self.earlier, self.known = self.known, {}
        new = []
        for word in filterfalse(self.known.__contains__, words):
            ids = self.earlier.get(word)
            if ids is None:
                new.append(word)
            else:
                self.known[word] = ids
        self._learn(new)
        ids = list(map(self.known.__getitem__, words))
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int64)
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids),
                                               [None, pa.py_buffer(ends), pa.py_buffer(b"".join(ids))])
        _, starts, data = ids.take(places.indices).buffers()
        starts = np.frombuffer(starts, np.int64)[pieces.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        for start, end in zip(starts, starts[1:]):
            yield data[start:end].tobytes() + self.end

    def _learn(self, new: list[str]) -> None:
        known, tails, bare = self.known, [], set()
        # A word before a full stop or other marks has the ids of both, so only
        # the bare word and the marks are encoded.
        for word in new:
            stem = word.rstrip(self.marks)
            if len(stem) < len(word) and stem[-1:].isascii() and stem[-1:].isalnum():
                tails.append((word, stem, word[len(stem):]))
                bare.update(tails[-1][1:])
            else:
                bare.add(word)
        # Words of letters alone go through together: one ends where a token
        # that ends words does. Others are encoded one by one.
        simple, plain, rest = [], [], []
        for word in bare.difference(known):
            if not word.isalpha():
                rest.append(word)
            elif word.isascii() and word.islower():
                simple.append(word)
            else:
                plain.append(word)
        for tokenizer, group in ((self.letters, simple), (self.tokenizer, plain)):
            for at in range(0, len(group), 1000):
                words = group[at:at + 1000]
                ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
                ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist()
                if len(ends) != len(words):
                    rest += words
                    continue
                data = ids.tobytes()
                known.update(zip(words, map(data.__getitem__, map(slice, [0, *ends], ends))))
        for at in range(0, len(rest), 5000):
            words = rest[at:at + 5000]
            for word, done in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
                known[word] = np.array(done.ids, "<u4").tobytes()
        for word, stem, marks in tails:
            known[word] = known[stem] + known[marks]


class FileBuilder:
    """Collects documents into frames and frames into a file's bytes."""

    def __init__(self):
        self.zstd = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)
        self.frames, self.entries, self.index, self.open, self.size = [], [], [], bytearray(), 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.index.append((doc_id or 0, doc_id is not None, len(ids) // 4))
        self.open += ids
        if len(self.open) >= FRAME_BYTES:
            self._frame()

    def _frame(self, data: bytes | None = None) -> None:
        data = bytes(self.open) if data is None else data
        packed = self.zstd.compress(data)
        self.frames.append(packed)
        self.entries.append(struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.size += len(packed)
        self.open = bytearray()

    def close(self) -> bytes:
        """The file without its last four bytes, which the writer adds."""
        if self.open:
            self._frame()
        self._frame(np.array(self.index, INDEX).tobytes())
        table = b"".join(self.entries) + struct.pack("<IB", len(self.entries), 0x80)
        head = SKIPPABLE + struct.pack("<I", len(table) + len(SEEKABLE))
        return b"".join([*self.frames, head, table])


def read_documents(data: bytes | memoryview, wanted: Iterable[int] | None = None) -> Iterator[tuple]:
    """``(doc_id, ids)`` of a file's documents in order, or of those in
    ``wanted`` only. Frames that hold no wanted document are not
    decompressed; a frame that fails its checksum raises ValueError."""
    data = memoryview(data)
    if bytes(data[-4:]) != SEEKABLE:
        raise ValueError("no seek table at the end of the file")
    count, _ = struct.unpack("<IB", data[-9:-4])
    table = np.frombuffer(data[len(data) - 9 - 12 * count:len(data) - 9], "<u4").reshape(count, 3)
    places = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
    firsts = np.concatenate([[0], np.cumsum(table[:, 1], dtype=np.int64)])
    unpack = zstandard.ZstdDecompressor()

    def frame(k: int) -> bytes:
        out = unpack.decompress(data[places[k]:places[k + 1]])
        if xxhash.xxh64_intdigest(out) & 0xFFFFFFFF != table[k, 2]:
            raise ValueError(f"frame {k} does not match its checksum")
        return out

    index = np.frombuffer(frame(count - 1), INDEX)
    starts = np.concatenate([[0], np.cumsum(index["n_tokens"], dtype=np.int64)]) * 4
    homes = np.searchsorted(firsts, starts[:-1], "right") - 1
    wanted, held, ids = None if wanted is None else set(wanted), -1, b""
    for row, k, start, end in zip(index, homes, starts, starts[1:]):
        doc_id = int(row["doc_id"]) if row["has_id"] else None
        if wanted is None or doc_id in wanted:
            if k != held:
                held, ids = k, frame(k)
            yield doc_id, np.frombuffer(ids, "<u4", int(end - start) // 4, int(start - firsts[k]))


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every text of ``docs`` and write the ids under ``path`` in
    ascending order of ``doc_id``, null ids first; the files' names sort in
    the same order. Null texts count as empty and hold the end id alone;
    repeated rows are all written; an empty table leaves no file. Memory in a
    task follows ``FILE_BYTES`` and the longest document."""
    # A Python worker keeps a broadcast value from task to task, and so the
    # encoder with the words it has met.
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer_json})

    def build(batches):
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(shared.value["tokenizer"], end_id)
        encode, file = shared.value["encoder"], None
        for batch in batches:
            for part in row_slices(batch, "text", SLICE_BYTES):
                for key, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text"))):
                    file = file or FileBuilder()
                    file.add(key, ids)
                    if file.size >= FILE_BYTES:
                        yield pa.record_batch([pa.array([file.close()], pa.binary())], ["file"])
                        file = None
        if file:
            yield pa.record_batch([pa.array([file.close()], pa.binary())], ["file"])

    (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(build, "file binary").select(F.col("file").cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", SEEKABLE.decode("ISO-8859-1")).text(path))


def read_token_files(spark: SparkSession, path: str, summary, schema: str) -> DataFrame:
    """Read every document of the files under ``path``. ``summary(ids)`` makes
    a tuple of values from a document's ids, ``schema`` names and types them.
    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens``
    and those values."""

    def documents(batches):
        names = ["file", "place", "doc_id", "before", "n_tokens", *own]
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, before = [], 0
                for place, (key, ids) in enumerate(read_documents(data.as_buffer())):
                    rows.append((name, place, key, before, len(ids), *summary(ids)))
                    before += len(ids)
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    head = "file string, place bigint, doc_id bigint, before bigint, n_tokens bigint"
    fields = StructType.fromDDL(f"{head}, {schema}")
    types, own = to_arrow_schema(fields).types, fields.names[5:]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    found = files.select("path", "content").mapInArrow(documents, fields)
    # The ids before each file, from one row per file. Names hold the number of
    # the writing task and of its file.
    number = F.regexp_extract("file", r"/part-(\d+)[^/]*$", 1).cast("bigint")
    part = F.regexp_extract("file", r"-c(\d+)[^/]*$", 1).cast("bigint")
    before = Window.orderBy(number, part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    bases = sizes.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    return found.join(bases, "file").select("doc_id", (F.col("base") + F.col("before")).alias("start"),
                                            "n_tokens", *own)
