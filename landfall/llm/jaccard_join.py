"""Groups of documents whose sets of word shingles overlap: an exact Jaccard self-join.

All sets share one order of shingles, rare ones first, and the join works on cuts through it.

1. *Which documents can have a partner at all?* The 64-bit hash range is cut into fragments,
   more than two linked sets can differ in, so linked sets agree in a known number of whole
   fragments. Documents that share fewer with other sets leave here.
2. *Which pairs?* Two linked sets share a shingle among their rarest ones (prefix filter).
   Per such shingle only the set that has it earliest is paired with all others, so a group
   of n copies costs n pairs, not n squared. Those that turn out linked are one component;
   pairs between different components follow, under the tight bound for their sizes.
3. *Do they link?* Both sets are cut into fragments by hash range, each fragment counts its
   part of the overlap on its own, and the parts are summed per pair.

Leaving out pairs inside a component loses no link between components, so the components are
exactly those of the full join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.llm.words import MEMO_ENTRIES, Memo, blank_words, mix, shingle_hashes, utf8, values
from landfall.operators.components import connected_components
from landfall.session import discard, stored

#: Counters of the table that estimates how common a shingle is: its size never grows.
SKETCH_BITS = 20
#: Hash ranges whose overlaps are counted apart.
FRAGMENTS = 8
#: Bits of the table that tells which texts to compare.
CHOSEN_BITS = 25
#: Finer hash ranges, of which just the number of shingles is compared first.
RANGES = 256


def size_levels(percent: int) -> list[int]:
    """Lower bounds of set-size levels, from the smallest set that can link to another one."""
    bounds = [-(-percent // (100 - percent))]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 3 // 2 + 1)
    return bounds


def fragment_marks(shingles: np.ndarray, percent: int, bounds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a set's fragments, and beside each how many of them a linked partner shares.

    They are made for the set's own size level and those its partners may be in. Linked sets
    a, b differ in at most (100-p)/(100+p) * (|a|+|b|) shingles. All fragments beyond that
    number, the spare ones and one more, are equal in both; of these only the set's own empty
    fragments can go unseen. A set with more empty fragments than spare ones shares at least
    one, if empty fragments count too.
    """
    n, out, needs = len(shingles), [], []
    level = int(np.searchsorted(bounds, n, "right")) - 1
    while 0 <= level < len(bounds) - 1 and bounds[level] * percent <= 100 * n:
        differ = 2 * (bounds[level + 1] - 1) * (100 - percent) // (100 + percent)
        spare = 2 + differ // 4
        parts = differ + 1 + spare
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        keys, sums = part[starts], np.add.reduceat(mix(shingles), starts)
        need = 1 + spare - (parts - len(keys))
        if need < 1:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), keys)
            keys, sums = np.concatenate([keys, empty]), np.concatenate([sums, np.zeros(len(empty), np.uint64)])
            need = 1
        out.append(mix(sums + mix(keys + np.uint64(level << 40))))
        needs.append(np.full(len(keys), need, np.int32))
        level += 1
    return (np.concatenate(out), np.concatenate(needs)) if out else (shingles[:0], np.empty(0, np.int32))


def _sets(batches: Iterator[pa.RecordBatch], width: int):
    hashes = Memo(xxhash.xxh64_intdigest)
    for batch in batches:
        for i, text in enumerate(values(batch.column("text"))):
            words = blank_words((text or b"").lower())
            found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
            yield batch, i, shingle_hashes(found, width)


def _short(shingles: np.ndarray) -> int:
    """Short form of a set: the first 64 bits of its digest."""
    return int.from_bytes(xxhash.xxh3_128_digest(shingles.tobytes())[:8], "little")


def _once(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, int]]:
    """(set, short form) of the texts, mostly once for equal sets of a task."""
    seen = set()
    for _, _, shingles in _sets(batches, width):
        short = _short(shingles)
        if short not in seen:
            if len(seen) >= MEMO_ENTRIES:
                seen.clear()
            seen.add(short)
            yield shingles, short


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)])
    flat = np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _batches(rows: Iterator, make, most_rows: int = 500, most_values: int = 1 << 21):
    """``make`` of rows or sets, few at a time; a very long set goes alone."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row)
        if len(held) >= most_rows or total >= most_values:
            yield make(held)
            held, total = [], 0
    if held:
        yield make(held)


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, set) per row; ``set`` identifies equal sets."""

    def run(batches):
        def make(held):
            ids, sizes, sets = zip(*held)
            ids = pa.array([x.as_py() for x in ids], ids[0].type)
            return pa.RecordBatch.from_arrays([ids, pa.array(sizes, pa.int64()), pa.array(sets, pa.binary())], ["id", "n_shingles", "set"])

        rows = ((b.column("id")[i], len(s), xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None) for b, i, s in _sets(batches, width))
        return _batches(rows, make)

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, set binary")


def _candidates(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Short forms of the sets that share as many fragments with different sets as a link needs.

    A task speaks once for equal sets, so the copies of one text don't pile up on its marks.
    """

    def run(batches):
        bounds = size_levels(percent)

        def make(held):
            marks, needs = zip(*(fragment_marks(s, percent, bounds) for s in held))
            owners = np.array([_short(s) for s in held], np.uint64)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(marks).view(np.int64)),
                    pa.array(np.repeat(owners, [len(m) for m in marks]).view(np.int64)),
                    pa.array(np.concatenate(needs)),
                ],
                ["mark", "s", "need"],
            )

        return _batches((s for s, _ in _once(batches, width)), make)

    # One row per set and mark: equal texts of several tasks are told by their neighbour.
    order = Window.partitionBy("mark").orderBy("s")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    new, shared = ~F.col("s").eqNullSafe(F.lag("s").over(order)), F.first("s").over(whole) != F.last("s").over(whole)
    marks = docs.mapInArrow(run, "mark long, s long, need int")
    shared = marks.select("s", "need", (new & shared).alias("shared")).where("shared")
    # Size levels of a set that need the same number are counted together: more pass, none is lost.
    return shared.groupBy("s", "need").count().where("count >= need").select("s").distinct()


def _fragments(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """(set, digest, n, sizes, fragments) of the chosen sets: their shingles, cut by hash range.

    ``set`` is a short number for the set, ``sizes`` counts its shingles per finer range.
    Texts are told by a bit table of ``chosen`` (short forms) whose size is fixed, so they are
    not shuffled. Sets that share a bit with a chosen one come along, which adds no links.
    """
    slots = chosen.select(F.col("s").bitwiseAND(F.lit((1 << CHOSEN_BITS) - 1)).cast("int").alias("slot")).distinct().toArrow()
    table = np.zeros(1 << CHOSEN_BITS, bool)
    table[slots.column("slot").to_numpy()] = True
    table = docs.sparkSession.sparkContext.broadcast(np.packbits(table, bitorder="little"))

    def run(batches):
        bits = table.value

        def is_chosen(short: int) -> bool:
            slot = short & ((1 << CHOSEN_BITS) - 1)
            return bool(bits[slot >> 3] >> (slot & 7) & 1)

        def make(held):
            cuts = np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(61)
            parts = [p for s in held for p in np.split(s, np.searchsorted(s, cuts))]
            lists = pa.ListArray.from_arrays(pa.array(range(0, len(parts) + 1, FRAGMENTS), pa.int32()), _lists(parts))
            sizes = np.concatenate([np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=RANGES) for s in held])
            sizes = pa.ListArray.from_arrays(pa.array(range(0, len(sizes) + 1, RANGES), pa.int32()), pa.array(sizes, pa.int32()))
            return pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in held], pa.binary()), pa.array([len(s) for s in held], pa.int64()), sizes, lists],
                ["digest", "n", "sizes", "fragments"],
            )

        return _batches((s for s, short in _once(batches, width) if len(s) and is_chosen(short)), make)

    found = docs.select("text").mapInArrow(run, "digest binary, n long, sizes array<int>, fragments array<array<long>>")
    return found.withColumn("set", F.monotonically_increasing_id())


def _commonness(sets: DataFrame) -> np.ndarray:
    """Counts of shingles by the low bits of their hash. Never below a shingle's own count."""
    slot = F.col("e").bitwiseAND(F.lit((1 << SKETCH_BITS) - 1))
    counted = sets.select(F.explode(F.flatten("fragments")).alias("e")).groupBy(slot.cast("int").alias("slot")).count()
    table = counted.toArrow()
    out = np.zeros(1 << SKETCH_BITS, np.int64)
    out[table.column("slot").to_numpy()] = table.column("count").to_numpy()
    return out


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(e, pos, set, n): each set's rarest shingles, as many as a linked partner must hit."""
    common = sets.sparkSession.sparkContext.broadcast(_commonness(sets))

    def run(batches):
        counts = common.value
        for batch in batches:
            shingle, pos, own, size = [], [], [], []
            for key, n, parts in zip(batch.column("set").to_pylist(), batch.column("n").to_pylist(), batch.column("fragments")):
                e = parts.values.flatten().to_numpy()
                c = counts[e & ((1 << SKETCH_BITS) - 1)]
                first = np.lexsort((e, c))[: n - -(-percent * n // 100) + 1]
                kept = np.flatnonzero(c[first] > 1)
                shingle.append(e[first][kept])
                pos.append(kept)
                own += [key] * len(kept)
                size += [n] * len(kept)
            if own:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(shingle)), pa.array(np.concatenate(pos)), pa.array(own, pa.int64()), pa.array(size, pa.int64())],
                    ["e", "pos", "set", "n"],
                )

    return sets.select("set", "n", "fragments").mapInArrow(run, "e long, pos long, set long, n long")


def _needed(na: Column, nb: Column, percent: int) -> Column:
    """The overlap two sets of these sizes need to link."""
    return F.ceil(F.lit(percent) * (na + nb) / F.lit(100 + percent) - F.lit(1e-6))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets link: overlaps counted per fragment and summed.

    No range can add more to the overlap than the smaller number of shingles in it, which
    settles most pairs before any shingles are sent.
    """
    met = stored(pairs, "shingle-pairs")
    sizes = [sets.select(F.col("set").alias(k), F.col("n").alias(f"n{k}"), F.col("sizes").alias(f"s{k}")) for k in "ab"]
    most = F.aggregate(F.zip_with("sa", "sb", lambda x, y: F.least(x, y)), F.lit(0), lambda total, n: total + n)
    pairs = stored(met.join(sizes[0], "a").join(sizes[1], "b").where(most >= _needed(F.col("na"), F.col("nb"), percent)).select("a", "b"), "shingle-pairs")

    def fragments(side: str) -> DataFrame:
        # Stored, so that Spark sees when few sets are paired and can be broadcast.
        chosen = stored(sets.join(pairs.select(F.col(side).alias("set")).distinct(), "set", "left_semi"), "paired-sets")
        made.append(chosen)
        return chosen.select(F.col("set").alias(side), F.col("n").alias(f"n{side}"), F.posexplode("fragments").alias("fragment", f"p{side}"))

    made = [met, pairs]
    overlaps = (
        pairs.join(fragments("a"), "a").join(fragments("b"), ["b", "fragment"])
        .groupBy("a", "b", "na", "nb")
        .agg(F.sum(F.size(F.array_intersect("pa", "pb"))).alias("common"))
    )
    union = F.col("na") + F.col("nb") - F.col("common")
    links = stored(overlaps.where(100 * F.col("common") >= percent * union).select("a", "b"), "shingle-links")
    discard(*made)
    return links


def jaccard_components(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id) per row of ``docs``.

    A document's set: its distinct runs of ``width`` words, split at ASCII white space with
    A-Z in lower case; a shorter text counts as one run. Documents link when their sets'
    Jaccard similarity is ``percent`` / 100 or more; ``component_id`` is the smallest id
    reachable over links.

    Rows with no words (NULL or blank text) have no shingles, link with nothing and are
    their own component. Repeated rows and equal sets share a component. A NULL id is never
    a component's id unless all its rows lack one. Other columns are ignored; an empty table
    gives an empty result.
    """
    keyed = docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    profiles = stored(_profiles(keyed, width), "shingle-profiles")
    shared = stored(_candidates(keyed.select("text"), width, percent), "shingle-candidates")
    sets = stored(_fragments(keyed, shared, width), "shingle-sets")
    if not sets.groupBy("digest").count().where("count > 1").isEmpty():  # copies in several tasks
        several, sets = sets, stored(sets.dropDuplicates(["digest"]), "shingle-sets")
        discard(several)
    prefixes = stored(_prefixes(sets, percent), "shingle-prefixes")

    earliest = prefixes.groupBy("e").agg(F.min(F.struct("pos", "set", "n")).alias("p"), F.count(F.lit(1)).alias("k"))
    pivots = earliest.where("k > 1").select("e", F.col("p.set").alias("b"), (F.col("p.n") - F.col("p.pos")).alias("left"), F.col("p.n").alias("nb"))
    # What follows the shared shingle must be enough for a link. Pairs that first meet later in
    # their order than this allows can't link over it, and any link missed here is found below.
    enough = F.least(F.col("n") - F.col("pos"), "left") >= _needed(F.col("n"), F.col("nb"), percent)
    stars = prefixes.join(pivots, "e").where((F.col("set") != F.col("b")) & enough).select(F.col("set").alias("a"), "b").distinct()
    links = _linked(stars, sets, percent)

    joined = connected_components(links)
    placed = stored(
        prefixes.join(joined, prefixes["set"] == joined["node"], "left").select("e", "pos", "set", "n", F.coalesce("component", "set").alias("c")),
        "shingle-prefixes",
    )
    x, y = placed.alias("x"), placed.alias("y")
    need = _needed(F.col("x.n"), F.col("y.n"), percent)
    enough = (F.col("x.n") - F.col("x.pos") >= need) & (F.col("y.n") - F.col("y.pos") >= need)
    rest = x.join(y, (F.col("x.e") == F.col("y.e")) & (F.col("x.c") < F.col("y.c")) & enough)
    more = _linked(rest.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct(), sets, percent)
    if not more.isEmpty():
        joined = connected_components(links.unionByName(more))
    joined = joined.join(sets.select(F.col("set").alias("node"), F.col("digest").alias("set")), "node")
    firsts = profiles.where(F.col("set").isNotNull()).groupBy("set").agg(F.min("id").alias("first"))
    classes = joined.join(firsts, "set").select("set", "component", "first")
    lowest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = stored(classes.join(lowest, "component").select("set", "component_id"), "shingle-classes")
    discard(sets, prefixes, placed)
    # Sets that link with no other are told by their equal copies alone.
    named = firsts.join(classes, "set", "left").select("set", F.coalesce("component_id", "first").alias("component_id"))
    return profiles.join(named, "set", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
