"""Token ids of a corpus in compressed files that can be searched.

Each shard of documents becomes one wavelet matrix: a bit-plane per bit of the
ids, most significant first, where every plane is ordered by the bits above it
(zeros first, order kept). One small rank table per plane then answers, without
unpacking the shard, which id stands at a position (access), how often an id
occurs before it (rank) and where its k-th occurrence is (select)."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide.llm.piece_ids import PieceIds
from jobtide.session import run_folder
from jobtide.sources.tables import read_table

#: Tokens per shard, unless one document has more.
SHARD_TOKENS = 1 << 21
#: Documents encoded at a time, in bytes.
BATCH_BYTES = 1 << 23
#: Bits per entry of the rank table.
BLOCK = 512


class WaveletMatrix:
    """A sequence of unsigned ids as bit-planes with rank tables.

    planes: packed bits of all planes, each padded to whole blocks.
    ranks: per plane the ones before each block, and after the last one."""

    def __init__(self, size: int, bits: int, planes: bytes, ranks: bytes):
        self.size, self.bits = size, bits
        blocks = -(-size // BLOCK)
        self.planes = np.frombuffer(planes, "u1").reshape(bits, blocks * BLOCK // 8)
        self.ranks = np.frombuffer(ranks, "<u4").reshape(bits, blocks + 1)

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        blocks = -(-len(ids) // BLOCK)
        planes = np.zeros((bits, blocks * BLOCK // 8), "u1")
        ranks = np.zeros((bits, blocks + 1), "<u4")
        for level in range(bits):
            ones = (ids >> (bits - 1 - level)) & 1 == 1
            packed = np.packbits(ones)
            planes[level, : len(packed)] = packed
            words = np.bitwise_count(planes[level].view("u8"))
            ranks[level, 1:] = words.reshape(blocks, BLOCK // 64).sum(1).cumsum()
            # Places are several times faster than masks where bits are mixed.
            ids = np.concatenate([ids[np.flatnonzero(~ones)], ids[np.flatnonzero(ones)]])
        return cls(len(ids), bits, planes.tobytes(), ranks.tobytes())

    def _ones(self, level: int, end: int) -> int:
        """The ones before position end of a plane."""
        block = end // BLOCK
        part = self.planes[level, block * BLOCK // 8 : -(-end // 8)]
        extra = int(np.bitwise_count(part).sum())
        if end % 8:
            extra -= (int(part[-1]) & (0xFF >> end % 8)).bit_count()
        return int(self.ranks[level, block]) + extra

    def access(self, position: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(self.bits):
            bit = int(self.planes[level, position // 8]) >> (7 - position % 8) & 1
            ones = self._ones(level, position)
            position = self.size - int(self.ranks[level, -1]) + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of value before end stand below the last plane."""
        begin = 0
        if value >> self.bits:
            return 0, 0
        for level in range(self.bits):
            ones = self._ones(level, begin), self._ones(level, end)
            if value >> (self.bits - 1 - level) & 1:
                zeros = self.size - int(self.ranks[level, -1])
                begin, end = zeros + ones[0], zeros + ones[1]
            else:
                begin, end = begin - ones[0], end - ones[1]
        return begin, end

    def rank(self, value: int, end: int | None = None) -> int:
        """How often value occurs before position end (the size by default)."""
        begin, end = self._range(value, self.size if end is None else end)
        return end - begin

    def select(self, value: int, k: int) -> int:
        """The position of the k-th occurrence of value, counted from 0."""
        begin, end = self._range(value, self.size)
        if not 0 <= k < end - begin:
            raise IndexError(f"{value} occurs {end - begin} times")
        position = begin + k
        for level in reversed(range(self.bits)):
            zeros = self.size - int(self.ranks[level, -1])
            bit = int(position >= zeros)
            position = self._place(level, bit, position - zeros * bit)
        return position

    def _place(self, level: int, bit: int, k: int) -> int:
        """The position of the k-th one or zero of a plane."""
        before = self.ranks[level].astype("i8")
        if not bit:
            before = np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * BLOCK // 8 : (block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def decode(self) -> np.ndarray:
        """All ids in order: the planes' reorderings undone from the last up."""
        ids = np.zeros(self.size, "u4" if self.bits > 16 else "u2")
        for level in reversed(range(self.bits)):
            ones = np.unpackbits(self.planes[level], count=self.size).view(bool)
            zeros = self.size - int(self.ranks[level, -1])
            above = np.empty_like(ids)
            above[np.flatnonzero(~ones)] = ids[:zeros]
            above[np.flatnonzero(ones)] = ids[zeros:] | ids.dtype.type(1 << (self.bits - 1 - level))
            ids = above
        return ids


@cache
def _encoder(vocabulary: str) -> PieceIds:
    """The worker's encoder, which keeps what it has learnt between tasks."""
    return PieceIds(vocabulary)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, append end_id to each, and write the ids in
    ascending id_column order (null first) to Parquet files under path, one
    shard per file: its number (part, shard), its documents' ids and lengths,
    and its wavelet matrix.

    vocabulary is the text of a tokenizers .json file with byte-level BPE. No
    other special token is added; special strings inside texts are encoded as
    the library does by default. A null text has end_id alone; rows with equal
    ids are all written, ordered by text. An empty table writes no shard.

    Texts are sorted over the cluster in ranges of ids, so shards have
    an order without any task seeing all of them. A document is never split,
    so a shard is as long as its longest document at least."""
    kind = docs.schema[id_column].dataType
    rows = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text"))
    fields = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("shard", T.IntegerType()),
            T.StructField("ids", T.ArrayType(kind)),
            T.StructField("lengths", T.ArrayType(T.LongType())),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("bits", T.IntegerType()),
            T.StructField("planes", T.BinaryType()),
            T.StructField("ranks", T.BinaryType()),
        ]
    )

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        part, shard, ids, tokens, held = TaskContext.get().partitionId(), 0, [], [], 0

        def full() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(tokens), encoder.bits)
            row = [part, shard, ids, list(map(len, tokens)), matrix.size, encoder.bits, matrix.planes.tobytes(), matrix.ranks.tobytes()]
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in zip(row, arrow, strict=True)], names=fields.names
            )

        arrow = None
        for batch in batches:
            arrow = arrow or [pa.int32(), pa.int32(), pa.list_(batch.schema.field("id").type), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            keys, texts, begin = batch.column("id").to_pylist(), batch.column("text"), 0
            sizes = pc.binary_length(texts).to_numpy().cumsum(dtype="i8")
            while begin < len(texts):
                stop = int(np.searchsorted(sizes, (sizes[begin - 1] if begin else 0) + BATCH_BYTES)) + 1
                found, begins = encoder.encode(texts[begin:stop])
                ended = np.insert(found, begins[1:], end_id)
                begins = begins + np.arange(len(begins))
                for key, a, b in zip(keys[begin:stop], begins[:-1].tolist(), begins[1:].tolist(), strict=True):
                    if held and held + b - a > SHARD_TOKENS:
                        yield full()
                        shard, ids, tokens, held = shard + 1, [], [], 0
                    ids.append(key)
                    tokens.append(ended[a:b])
                    held += b - a
                begin = stop
        if held:
            yield full()

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(shards, fields).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: id, start (ids of all documents before
    it), n_tokens and ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers).

    Starts are summed up over one row per shard."""
    files = spark.read.parquet(path)
    kind = files.schema["ids"].dataType.elementType
    fields = T.StructType(
        [
            T.StructField("part", T.IntegerType()),
            T.StructField("shard", T.IntegerType()),
            T.StructField("id", kind),
            T.StructField("offset", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
    )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                part, shard, lengths, size, bits, planes, ranks = (
                    row.column(name)[0].as_py() for name in ("part", "shard", "lengths", "n_tokens", "bits", "planes", "ranks")
                )
                ids = WaveletMatrix(size, bits, planes, ranks).decode().astype("<u4")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part] * len(lengths), pa.int32()),
                        pa.array([shard] * len(lengths), pa.int32()),
                        row.column("ids").flatten(),
                        pa.array(starts),
                        pa.array(lengths, pa.int64()),
                        pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                    ],
                    names=fields.names,
                )

    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.select("part", "shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    documents = files.mapInArrow(unpack, fields).join(shards, ["part", "shard"])
    return documents.select("id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Per shard (part, shard) how often a token id occurs, by rank alone."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            found = [WaveletMatrix(x["n_tokens"], x["bits"], x["planes"], x["ranks"]).rank(token) for x in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("shard"), pa.array(found, pa.int64())], names=["part", "shard", "n"]
            )

    return spark.read.parquet(path).drop("ids", "lengths").mapInArrow(count, "part int, shard int, n long")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' token ids to files in a new run folder and read
    each document's place, length and checksum back from them."""
    return token_file_index(read_table(spark, folder, "documents"), tokenizer)


def token_file_index(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """As document_token_files, for a given table of documents.

    tokenizer is the path of the vocabulary file, byte_bpe_50k.json in
    TOKENIZER_DIR by default."""
    path = run_folder(docs.sparkSession, "token-files")
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        write_token_files(docs, path, file.read())
    return read_token_files(docs.sparkSession, path).withColumnRenamed("id", "doc_id")
