"""Packing of tokenized documents into fixed-length training sequences.

Documents are cut to pieces that fit a sequence, and each piece is dealt to a random group.
Inside a group the pieces go, longest first, into the first sequence with room. A tournament
tree over the free room of all sequences finds that one in logarithmic time. Groups are
independent and of bounded size, so packing spreads over the cluster; being random, each has
the mixture of lengths that first-fit needs to leave little padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.tokens import worker_tokenizer

#: UTF-8 bytes of text per group, about three million tokens.
GROUP_BYTES = 8_000_000


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of every item: longest first, into the first bin with room."""
    size = 1 << max(0, len(lengths) - 1).bit_length()
    # Leaves: free room of the bins in order. Inner nodes: the most room below them.
    tree = [capacity] * (2 * size)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < size:
            node *= 2
            if tree[node] < length:
                node += 1
        bins[item], offsets[item] = node - size, capacity - tree[node]
        tree[node] -= length
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int, groups: int) -> DataFrame:
    """(group, id, start, doc_tokens, ids): the documents' ids, cut to at most ``length``."""

    def run(batches: Iterator[pa.RecordBatch]):
        fast = worker_tokenizer(tokenizer)
        for batch in batches:
            rows, group, start, total, ids = [], [], [], [], []
            for row, (text, draw) in enumerate(zip(batch.column("text"), batch.column("draw").to_pylist())):
                own = np.append(fast.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                for at in range(0, len(own), length):
                    rows.append(row)
                    group.append((draw + at // length) % groups)
                    start.append(at)
                    total.append(len(own))
                    ids.append(own[at : at + length].tobytes())
            if rows:
                numbers = [pa.array(x, pa.int64()) for x in (start, total)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group, pa.int64()), batch.column("id").take(pa.array(rows)), *numbers, pa.array(ids, pa.binary())],
                    ["group", "id", "start", "doc_tokens", "ids"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"group long, id {kind}, start long, doc_tokens long, ids binary")


def packed_sequences(
    docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
    length: int = 4096, pad_id: int = 0, seed: int = 17,
) -> DataFrame:
    """(sequence_id, n_tokens, tokens, pieces): training sequences of ``length`` tokens.

    Every document's ids, closed by ``end_id``, lie in exactly one place each. ``tokens``:
    little-endian unsigned 32-bit ids, padded with ``pad_id`` to ``length`` unless the
    ``n_tokens`` used are a power of two. ``pieces``, in order and without gaps: (id, start
    in the document, length, offset in the sequence, doc_tokens).

    NULL and empty texts are documents of one ``end_id``. Repeated rows are packed as often
    as they occur; an empty table gives no sequences; other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES
    drawn = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.floor(F.rand(seed) * groups).alias("draw"))
    pieces = _pieces(drawn, tokenizer, end_id, length, groups)

    def pack(table: pa.Table) -> pa.Table:
        ids = table.column("ids").combine_chunks()
        lengths = np.diff(np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1]) // 4
        bins, offsets = first_fit_decreasing(lengths, length)
        order = np.lexsort((offsets, bins))
        first = table.column("group")[0].as_py() << 32
        cuts = np.flatnonzero(np.diff(bins[order], prepend=-1))
        used = np.add.reduceat(lengths[order], cuts)
        padding = np.where(used & (used - 1), length - used, 0)
        parts = ids.take(pa.array(order)).to_pylist()
        ends = [*cuts[1:].tolist(), len(order)]
        pad = np.uint32(pad_id).astype("<u4").tobytes()
        tokens = [b"".join(parts[a:b]) + pad * p for a, b, p in zip(cuts.tolist(), ends, padding.tolist())]
        own = table.take(pa.array(order))
        fields = {"id": own["id"], "start": own["start"], "length": pa.array(lengths[order].astype(np.int64)),
                  "offset": pa.array(offsets[order]), "doc_tokens": own["doc_tokens"]}
        flat = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in fields.values()]
        lists = pa.ListArray.from_arrays(pa.array([*cuts.tolist(), len(order)], pa.int32()), pa.StructArray.from_arrays(flat, list(fields)))
        return pa.table({"sequence_id": first + bins[order][cuts], "n_tokens": used.astype(np.int64), "tokens": pa.array(tokens, pa.binary()), "pieces": lists})

    kind = docs.schema[id_column].dataType.simpleString()
    return pieces.groupBy("group").applyInArrow(
        pack,
        "sequence_id long, n_tokens long, tokens binary, "
        f"pieces array<struct<id: {kind}, start: long, length: long, offset: long, doc_tokens: long>>",
    )
