"""Token ids in succinct shards: one wavelet matrix per shard.

A shard holds the ids of consecutive documents as bit-planes, the highest bit first. After
each plane the ids are parted by that bit, zeros first. Counts of ones before every 512th bit
make rank and select fast, so a reader gets single ids, counts of an id and its places from
the file as it is, without unpacking it.

Shards are rows of a Parquet table. That way they reach any store Spark can write to, a lost
executor's shards are written again, and a failed job leaves none behind.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.tokens import worker_tokenizer

#: Ids per shard, more only if one document is longer.
SHARD_TOKENS = 1 << 20
_BLOCK = 512
_HEAD = "<4sQI"


def wavelet_bytes(ids: np.ndarray) -> bytes:
    """The file of a wavelet matrix over the ids: head, zeros per plane, planes, ranks."""
    planes = max(1, int(ids.max(initial=0)).bit_length())
    ids = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    zeros, bits, ranks = [], [], []
    for p in reversed(range(planes)):
        ones = (ids & ids.dtype.type(1 << p)) != 0
        packed = np.packbits(ones, bitorder="little")
        packed = np.pad(packed, (0, -len(packed) % (_BLOCK // 8)))
        per_block = np.bitwise_count(packed.view("<u8")).reshape(-1, _BLOCK // 64).sum(1, dtype=np.uint32)
        ranks.append(np.concatenate([[0], np.cumsum(per_block)]).astype("<u4").tobytes())
        bits.append(packed.tobytes())
        zeros.append(len(ids) - int(np.count_nonzero(ones)))
        ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
    return b"".join([struct.pack(_HEAD, b"WVM1", len(ids), planes), np.array(zeros, "<u8").tobytes(), *bits, *ranks])


class WaveletMatrix:
    """Reads the file that ``wavelet_bytes`` makes."""

    def __init__(self, data: bytes):
        magic, self.size, self.planes = struct.unpack_from(_HEAD, data)
        if magic != b"WVM1":
            raise ValueError("not a wavelet matrix")
        at, blocks = struct.calcsize(_HEAD), -(-self.size // _BLOCK)
        self.zeros = np.frombuffer(data, "<u8", self.planes, at).tolist()
        at += 8 * self.planes
        self.bits = np.frombuffer(data, np.uint8, self.planes * blocks * _BLOCK // 8, at).reshape(self.planes, -1)
        at += self.bits.size
        self.ranks = np.frombuffer(data, "<u4", self.planes * (blocks + 1), at).reshape(self.planes, -1)

    def _ones(self, plane: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block = i // _BLOCK
        whole = self.bits[plane, block * _BLOCK // 8 : i // 8]
        last = int(self.bits[plane, i // 8]) & ((1 << i % 8) - 1) if i % 8 else 0
        return int(self.ranks[plane, block]) + int(np.bitwise_count(whole).sum()) + last.bit_count()

    def __getitem__(self, i: int) -> int:
        """The id at a place."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for p in range(self.planes):
            bit = int(self.bits[p, i // 8]) >> i % 8 & 1
            ones = self._ones(p, i)
            i = self.zeros[p] + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the ``value``s among the first ``end`` ids lie after the last plane."""
        start = 0
        for p in range(self.planes):
            a, b = self._ones(p, start), self._ones(p, end)
            start, end = (self.zeros[p] + a, self.zeros[p] + b) if value >> self.planes - 1 - p & 1 else (start - a, end - b)
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """How often an id occurs among the first ``end`` ids, or among all."""
        if value >> self.planes:
            return 0
        start, stop = self._range(value, self.size if end is None else end)
        return stop - start

    def select(self, value: int, k: int) -> int:
        """Place of the id's occurrence number ``k``, from 0; -1 if there are fewer."""
        if not 0 <= k < self.rank(value):
            return -1
        i = self._range(value, self.size)[0] + k
        for p in reversed(range(self.planes)):
            bit = value >> self.planes - 1 - p & 1
            k = i - self.zeros[p] if bit else i
            low, high = 0, self.size  # smallest prefix with k + 1 such bits
            while low < high:
                mid = (low + high) // 2
                ones = self._ones(p, mid)
                low, high = (mid + 1, high) if (ones if bit else mid - ones) <= k else (low, mid)
            i = low - 1
        return i

    def ids(self) -> np.ndarray:
        """All ids in order, by undoing the parting plane by plane."""
        out = np.zeros(self.size, np.uint16 if self.planes <= 16 else np.uint32)
        for p in reversed(range(self.planes)):
            ones = np.unpackbits(self.bits[p], count=self.size, bitorder="little").view(bool)
            before = np.empty_like(out)
            before[np.flatnonzero(~ones)] = out[: self.zeros[p]]
            before[np.flatnonzero(ones)] = out[self.zeros[p] :] | out.dtype.type(1 << self.planes - 1 - p)
            out = before
        return out.astype("<u4")


def write_shards(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every text, close it with ``end_id`` and write the shards to ``path``.

    Documents lie in ascending order of id, then of text; NULL ids come first. NULL and
    empty texts are one ``end_id``. Repeated rows are written as often as they occur.
    Columns: part, shard (order of the shards), doc_ids, doc_tokens, n_tokens, wavelet.
    """

    def run(batches: Iterator[pa.RecordBatch]):
        fast = worker_tokenizer(tokenizer)
        part, shard = TaskContext.get().partitionId(), 0
        ids, sizes, held, size = [], [], [], 0

        def full():
            tokens = np.concatenate(held)
            doc_ids = pa.array([ids], pa.list_(kind))
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([shard]), doc_ids, pa.array([sizes], pa.list_(pa.int64())), pa.array([len(tokens)]), pa.array([wavelet_bytes(tokens)], pa.binary())],
                ["part", "shard", "doc_ids", "doc_tokens", "n_tokens", "wavelet"],
            )

        for batch in batches:
            kind = batch.schema.field("id").type
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                own = np.append(fast.encode(text.as_py()), np.uint32(end_id))
                ids.append(doc_id)
                sizes.append(len(own))
                held.append(own)
                size += len(own)
                if size >= SHARD_TOKENS:
                    yield full()
                    ids, sizes, held, size, shard = [], [], [], 0, shard + 1
        if held:
            yield full()

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"), "text")
    kind_name = docs.schema[id_column].dataType.simpleString()
    rows.mapInArrow(
        run, f"part long, shard long, doc_ids array<{kind_name}>, doc_tokens array<long>, n_tokens long, wavelet binary"
    ).write.parquet(path)


def read_shards(shards: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document in the shards; ``start`` counts the
    ids of all documents before it."""
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One row per written partition, so this order is short however large the corpus.
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = Window.partitionBy("part").orderBy("shard")
    places = shards.select("part", "shard", (F.sum("n_tokens").over(inside) - F.col("n_tokens")).alias("at"))
    places = places.join(parts, "part").select("part", "shard", (F.col("at") + F.col("before")).alias("start"))

    def run(batches):
        for batch in batches:
            for row in range(len(batch)):
                sizes = np.array(batch.column("doc_tokens")[row].as_py(), np.int64)
                ids = WaveletMatrix(batch.column("wavelet")[row].as_py()).ids()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                starts = ends - sizes + batch.column("start")[row].as_py()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["id", "start", "n_tokens", "ids_crc32"],
                )

    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    return (
        shards.join(places, ["part", "shard"]).select("start", "doc_ids", "doc_tokens", "wavelet")
        .mapInArrow(run, f"id {kind}, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_column)
    )
