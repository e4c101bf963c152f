"""Groups of documents whose sets of word runs overlap, by an exact Jaccard join.

Every set is hashed into bands of a parity sketch: its shingles are dealt into parts by
their hash, and a part's signature is the exclusive-or of the hashes in it.  Sets that
differ in at most D shingles have an equal signature in one of D + 1 parts, so a join on
signatures misses no pair.  D grows with the size of the sets, hence one scheme of parts
per range of sizes.  Short parity sketches of whole sets, whose Hamming distance never
exceeds the number of shingles that differ, then discard most false candidates, and the
sets themselves decide the rest.

Documents with equal sets count as one throughout, and large buckets are first linked to
one member each, so that a large group of copies costs no more than its size.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import flat
from encore.llm.components import components
from encore.llm.words import gather
from encore.sources import store

ENTRY = np.dtype([("key", "<u8"), ("member", "<i8"), ("before", "<u4")])
FLUSH = 1 << 18
SLICE_BYTES = 1 << 20
SMALL_BUCKET = 8
PIVOTS = 4
PIVOT_TURNS = 2
LEVELS = 6
WORDS = 32  # longs in a sketch
SHORT = 8  # longs in its short form
PARITY_SETS = 64
LONG_BITS = 8192  # of the sketches that spare long sets the journey
BROADCAST_ROWS = 1_000_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

FOUND = "kind int, a long, b long, n long, sketch array<long>"
_FOUND = pa.schema([("kind", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64()), ("sketch", pa.list_(pa.int64()))])
DOCUMENT, PAIR, MEMBER = 0, 1, 2


@dataclass(frozen=True)
class Rule:
    """Texts are alike if their sets of runs of ``width`` words have a Jaccard index of ``percent`` or more."""

    width: int = 5
    percent: int = 80

    def most_different(self, total: int) -> int:
        """Shingles in which two alike sets of ``total`` shingles together can differ."""
        return total * (100 - self.percent) // (100 + self.percent)

    @functools.cached_property
    def ranges(self) -> list[int]:
        """Upper ends of the ranges of sizes; a set is alike only to sets of its own range and the next ones."""
        ends = [1]
        while ends[-1] < 1 << 40:
            ends.append(max(ends[-1] + 1, ends[-1] * 100 // self.percent))
        return ends

    @functools.lru_cache(maxsize=None)
    def _parts(self, i: int) -> tuple[int, int]:
        """Parts and spare parts of a scheme; the spare ones cover the empty parts of its smallest sets."""
        most, smallest = self.most_different(2 * self.ranges[i]), ((self.ranges[i - 1] if i else 0) + 1) * self.percent / 100
        parts = most + 1
        for _ in range(3):
            empty = parts * math.exp(-smallest / parts) if most else 0
            spare = math.ceil(empty + math.sqrt(empty))
            parts = most + 1 + spare
        return parts, spare

    def schemes(self, n: int) -> Iterator[tuple[int, int, int]]:
        """Number, parts and spare parts of each scheme in which a set of ``n`` shingles takes part.

        A pair meets in the scheme of its larger set.  Spare parts make up for parts that
        hold no shingle of either set and so tell nothing.
        """
        i = int(np.searchsorted(self.ranges, n))
        while i == 0 or (self.ranges[i - 1] + 1) * self.percent <= 100 * n:
            yield i, *self._parts(i)
            i += 1


def shingle_sets(data: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of words of each text, sorted, and where each text's end.

    A text with fewer words than ``width`` is one run; one without words has none.
    """
    hashes, upto = flat.words(data, ends)
    counts = np.diff(upto, prepend=0)
    runs, run_ends = flat.shingles(hashes, upto, width)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = [flat.shingles(hashes[upto[i] - counts[i] : upto[i]], counts[i : i + 1], int(counts[i]))[0][0] for i in short]
        runs = np.insert(runs, run_ends[short], whole)
        run_ends = run_ends + np.cumsum(np.isin(np.arange(len(ends)), short))
    owner = np.repeat(np.arange(len(ends)), np.diff(run_ends, prepend=0))
    for a, b in zip([0, *run_ends[:-1]], run_ends, strict=True):
        runs[a:b].sort()
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    return runs[first], np.cumsum(np.bincount(owner[first], minlength=len(ends)))


def _signatures(
    hashes: np.ndarray, ends: np.ndarray, parts: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, trace of the part before, owner and number of every part that holds a shingle.

    Two sets that agree in a part and in the one before meet in the earlier one too.
    """
    counts = np.diff(ends, prepend=0)
    owner = np.repeat(np.arange(len(ends)), counts)
    place = ((hashes >> np.uint64(32)) * np.repeat(parts.astype(np.uint64), counts)) >> np.uint64(32)
    new = np.ones(len(hashes), bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    begins = np.flatnonzero(new)
    held, owner = place[begins], owner[begins]
    keys = np.bitwise_xor.reduceat(hashes, begins) if len(begins) else hashes
    keys = flat.mix(keys ^ flat.mix(held + tags[owner]))
    before = np.zeros(len(keys), np.uint32)
    next_to = np.flatnonzero((np.diff(held.astype(np.int64)) == 1) & (owner[1:] == owner[:-1])) + 1
    before[next_to] = (keys[next_to - 1] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    return keys, before, owner, held


def _entries(hashes: np.ndarray, ends: np.ndarray, members: np.ndarray, rule: Rule) -> Iterator[np.ndarray]:
    """Entries of all parts of all sets, in every scheme in which a set takes part."""
    schemes = [list(rule.schemes(n)) if n else [] for n in np.diff(ends, prepend=0).tolist()]
    for turn in range(max(map(len, schemes), default=0)):
        rows = np.flatnonzero([len(s) > turn for s in schemes])
        scheme, parts, spare = np.array([schemes[i][turn] for i in rows]).T
        sizes = np.diff(ends, prepend=0)[rows]
        own, own_ends = gather(hashes, ends[rows] - sizes, sizes), np.cumsum(sizes)
        for level in range(LEVELS + 1):
            tags = (scheme.astype(np.uint64) * np.uint64(LEVELS + 1) + np.uint64(level)) << np.uint64(42)
            keys, before, owner, held = _signatures(own, own_ends, parts, tags)
            yield _packed(keys, members[rows][owner], before)
            full = np.bincount(owner, minlength=len(rows))
            # Where too many parts are empty, the rest are not sure to meet; nor are those of a partner
            # missed here, which then has as many, so both are dealt out anew.
            again = np.flatnonzero(parts - full > spare)
            if not len(again):
                break
            if level == LEVELS:
                for i in again:
                    empty = np.setdiff1d(np.arange(parts[i], dtype=np.uint64), held[owner == i])
                    keys = flat.mix(empty + tags[i] + np.uint64(1 << 41))
                    yield _packed(keys, np.full(len(keys), members[rows[i]]), np.zeros(len(keys), np.uint32))
                break
            sizes = np.diff(own_ends, prepend=0)[again]
            own = flat.mix(gather(own, own_ends[again] - sizes, sizes) + np.uint64(level + 1))
            own_ends, rows, scheme, parts, spare = np.cumsum(sizes), rows[again], scheme[again], parts[again], spare[again]
            for a, b in zip([0, *own_ends[:-1]], own_ends, strict=True):
                own[a:b].sort()


def _packed(keys: np.ndarray, members: np.ndarray, before: np.ndarray) -> np.ndarray:
    entries = np.empty(len(keys), ENTRY)
    entries["key"], entries["member"], entries["before"] = keys, members, before
    return entries


def _sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ends of the texts' sets, a key that equal sets share, and a parity sketch of each."""
    hashes, ends = shingle_sets(*flat.texts(column), width)
    counts = np.diff(ends, prepend=0)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(flat.mix(hashes + np.uint64(9)))])
    members = flat.mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)).view(np.int64)
    return hashes, ends, members, _parity(hashes, ends)


def _parity(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A sketch of every set: which of its bits an odd number of hashes fall on.

    Counting takes eight bytes a bit, so few sets are counted at a time.
    """
    width, sketches = 64 * WORDS, np.empty((len(ends), WORDS), np.int64)
    for a in range(0, len(ends), PARITY_SETS):
        own = ends[a : a + PARITY_SETS]
        start = ends[a - 1] if a else 0
        bits = np.repeat(np.arange(len(own)) * width, np.diff(own, prepend=start))
        bits += (hashes[start : own[-1]] & np.uint64(width - 1)).astype(np.int64)
        parity = (np.bincount(bits, minlength=len(own) * width) & 1).astype(np.uint8)
        sketches[a : a + PARITY_SETS] = np.packbits(parity).view(np.int64).reshape(-1, WORDS)
    return sketches.ravel()


def _signed(batches: Iterable[pa.RecordBatch], rule: Rule, parts: int) -> Iterator[pa.RecordBatch]:
    """One row per document, and the signatures of all sets, packed by part of the key space.

    A set that a task has met before adds its document and no more signatures.
    """
    flat.free_worker()
    known: set[int] = set()
    entries: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        every = np.concatenate(entries)
        owner = (every["key"] % np.uint64(parts)).astype(np.int32)
        order = np.argsort(owner, kind="stable")
        every, owner = every[order], owner[order]
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        blobs = [every[a:b].tobytes() for a, b in zip(begins, [*begins[1:], len(every)], strict=True)]
        empty = [pa.nulls(len(begins), f.type) for f in _FOUND]
        entries.clear()
        return pa.RecordBatch.from_arrays([pa.array(owner[begins]), pa.array(blobs, pa.binary()), *empty], schema=_SENT)

    for batch in batches:
        for part in flat.slices(batch, "text", SLICE_BYTES):
            hashes, ends, members, sketches = _sets(part.column(1), rule.width)
            sizes, n = np.diff(ends, prepend=0), len(part)
            sketch = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * WORDS, sketches)
            spread = pa.array((members % parts).astype(np.int32))
            own = [pa.array(np.full(n, DOCUMENT, np.int32)), part.column(0), pa.array(members), pa.array(sizes), sketch]
            yield pa.RecordBatch.from_arrays([spread, pa.nulls(n, pa.binary()), *own], schema=_SENT)
            _, first = np.unique(members, return_index=True)
            new = np.array([i for i in first if sizes[i] and members[i] not in known], np.int64)
            if len(known) < FLUSH // 2:
                known.update(members[new].tolist())
            entries += _entries(gather(hashes, ends[new] - sizes[new], sizes[new]), np.cumsum(sizes[new]), members[new], rule)
            if sum(map(len, entries)) >= FLUSH:
                yield flush()
    if sum(map(len, entries)):
        yield flush()


_SENT = pa.schema([("part", pa.int32()), ("entries", pa.binary()), *_FOUND])


def _met(entries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pairs to compare in one part of the key space, and members of buckets too large for all their pairs."""
    keys = entries["key"]
    order = np.argsort(keys)
    shared = np.zeros(len(keys) + 1, bool)
    shared[1:-1] = keys[order][1:] == keys[order][:-1]
    entries = entries[order[shared[1:] | shared[:-1]]]
    if not len(entries):
        return
    entries = entries[np.lexsort((entries["member"], entries["key"]))]
    same = (entries[1:]["key"] == entries[:-1]["key"]) & (entries[1:]["member"] == entries[:-1]["member"])
    entries = entries[np.concatenate([[True], ~same])]
    begins = np.flatnonzero(np.concatenate([[True], entries[1:]["key"] != entries[:-1]["key"]]))
    sizes = np.diff(begins, append=len(entries))
    member, before = entries["member"], entries["before"]
    lefts, rights = [], []
    for size in range(2, SMALL_BUCKET + 1):
        at = begins[sizes == size]
        for i in range(size):
            for j in range(i + 1, size):
                fresh = at[(before[at + i] != before[at + j]) | (before[at + i] == 0)]
                lefts.append(member[fresh + i])
                rights.append(member[fresh + j])
    for at, size in zip(begins[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET], strict=True):
        own = before[at : at + size]
        if own.min() == own.max() != 0:
            continue
        members = member[at : at + size]
        lefts.append(np.repeat(members[:1], size - 1))
        rights.append(members[1:])
        yield MEMBER, np.full(size, entries["key"][at].view(np.int64)), members
    if lefts:
        pairs = np.unique(np.stack([np.concatenate(lefts), np.concatenate(rights)], axis=1), axis=0)
        yield PAIR, pairs[:, 0], pairs[:, 1]


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as they came; pairs and large buckets of each part, whose rows follow each other."""
    part, held = None, []

    def done() -> Iterator[pa.RecordBatch]:
        for kind, a, b in _met(np.concatenate(held)) if held else ():
            blank = pa.nulls(len(a))
            columns = [pa.array(np.full(len(a), kind, np.int32)), pa.array(a), pa.array(b), blank.cast(pa.int64()), blank.cast(_FOUND.field(4).type)]
            yield pa.RecordBatch.from_arrays(columns, schema=_FOUND)

    for batch in batches:
        documents = batch.filter(pc.is_null(batch.column(1)))
        yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(documents.columns[2:], _FOUND, strict=True)], schema=_FOUND)
        packed = batch.filter(pc.is_valid(batch.column(1)))
        for key, entries in zip(packed.column(0).to_pylist(), packed.column(1), strict=True):
            if key != part:
                yield from done()
                part, held = key, []
            held.append(np.frombuffer(entries.as_buffer(), ENTRY))
    yield from done()


def _long_sketches(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for members, own in _by_text(batches, width):
        parity = [np.bincount((h & np.uint64(LONG_BITS - 1)).astype(np.int64), minlength=LONG_BITS).astype(np.uint8) & 1 for h in own]
        sketches = pa.array([np.packbits(p).view(np.int64) for p in parity], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([members, pa.array([len(h) for h in own], pa.int64()), sketches], ["member", "n", "sketch"])


def _hashes(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for members, own in _by_text(batches, width):
        yield pa.RecordBatch.from_arrays([members, pa.array([h.tobytes() for h in own], pa.binary())], ["member", "hashes"])


def _by_text(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for part in flat.slices(batch, "text", SLICE_BYTES):
            hashes, ends, members, _ = _sets(part.column(0), width)
            yield pa.array(members), [hashes[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def _alike(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column(2), batch.column(3), strict=True):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([a, b]))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= percent * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _short(sketch: Column) -> Column:
    """A sketch folded onto its first longs: the parity sketch of the same set in fewer bits."""
    folds = [F.slice(sketch, 1 + i, SHORT) for i in range(0, WORDS, SHORT)]
    return functools.reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), folds)


def _within(rule: Rule, apart: Column) -> Column:
    """Whether the sets of ``a`` and ``b`` may be alike, if their sketches are so many bits apart."""
    return apart * (100 + rule.percent) <= (F.col("n_a") + F.col("n_b")) * (100 - rule.percent)


def _short_alike(rule: Rule) -> Column:
    """The test of short sketches, unrolled, since it meets most pairs."""
    return _within(rule, sum(F.bit_count(F.col("short_a")[i].bitwiseXOR(F.col("short_b")[i])) for i in range(SHORT)))


def _sketches_alike(rule: Rule) -> Column:
    bits = F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return _within(rule, F.aggregate(bits, F.lit(0), lambda total, n: total + n))


def _of(sets: DataFrame, end: str, *columns: str) -> DataFrame:
    return sets.select(F.col("member").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in columns))


def _at_ends(documents: DataFrame, sets: DataFrame, pairs: DataFrame, made: Callable, schema: str) -> DataFrame:
    """What ``made`` derives from the texts of the sets in pairs, one row per set."""
    ends = pairs.select(F.col("a").alias("member")).union(pairs.select("b")).distinct()
    texts = store.materialize(sets.join(ends, "member", "left_semi").select(F.col("doc_id").alias("_id")).distinct(), "near-texts")
    if texts.count() <= BROADCAST_ROWS:
        texts = F.broadcast(texts)
    chosen = documents.join(texts, documents["doc_id"].eqNullSafe(texts["_id"]), "left_semi").select("text")
    return store.materialize(chosen.mapInArrow(made, schema).dropDuplicates(["member"]), "near-sets")


def _links(documents: DataFrame, sets: DataFrame, pairs: DataFrame, rule: Rule) -> DataFrame:
    """Those of the candidate pairs whose sets are alike, found by comparing the sets.

    Short sketches of long sets prove little, so longer ones discard pairs before the
    sets of the remaining ones move.
    """
    pairs = store.materialize(pairs, "near-pairs")
    sketches = _at_ends(documents, sets, pairs, lambda b: _long_sketches(b, rule.width), "member long, n long, sketch array<long>")
    for end in ("a", "b"):
        pairs = pairs.join(_of(sketches, end, "n", "sketch"), end)
    pairs = pairs.where(_sketches_alike(rule)).select("a", "b")
    pairs = store.materialize(pairs, "near-pairs")
    hashes = _at_ends(documents, sets, pairs, lambda b: _hashes(b, rule.width), "member long, hashes binary")
    for end in ("a", "b"):
        pairs = pairs.join(hashes.select(F.col("member").alias(end), F.col("hashes").alias(f"hashes_{end}")), end)
    pairs = pairs.select("a", "b", "hashes_a", "hashes_b")
    return pairs.mapInArrow(lambda b: _alike(b, rule.percent), "a long, b long")


def _mixed(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Members, with component and sketch, of the buckets that hold more than one component."""
    members = members.join(groups.withColumnRenamed("node", "member"), "member", "left")
    members = members.withColumn("component", F.coalesce("component", "member"))
    several = members.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return store.materialize(members.join(several.select("bucket"), "bucket").join(sets.drop("doc_id"), "member"), "near-mixed")


SIDE = ("member", "component", "n", "short", "sketch")


def _side(mixed: DataFrame, end: str) -> DataFrame:
    return mixed.select("bucket", *(F.col(c).alias(f"{c}_{end}") for c in SIDE))


def _with_pivots(mixed: DataFrame, turn: int) -> DataFrame:
    """Every member of a bucket beside a few others, which a hash chooses anew in each turn."""
    own = F.struct(*SIDE)
    chosen = (F.min_by(own, F.xxhash64("member", F.lit(turn * PIVOTS + i))) for i in range(PIVOTS))
    pivots = mixed.groupBy("bucket").agg(F.array_distinct(F.array(*chosen)).alias("pivots")).select("bucket", F.explode("pivots").alias("p"))
    return _side(mixed, "a").join(_side(pivots.select("bucket", "p.*"), "b"), "bucket").where("component_a != component_b")


def _with_all(mixed: DataFrame) -> DataFrame:
    """All pairs of members of one bucket that are still in two components."""
    return _side(mixed, "a").join(_side(mixed, "b"), "bucket").where("component_a < component_b")


def group(documents: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    The component is the smallest doc_id that links reach from the document.  Null and
    empty texts are linked with nothing.  A repeated doc_id gives a row each time, and
    joins the components of its texts only if the texts are alike; null doc_ids are never
    a component's smallest.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), F.translate("text", UPPER, UPPER.lower()).alias("text"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    signed = documents.mapInArrow(lambda b: _signed(b, rule, parts), f"part int, entries binary, {FOUND}")
    found = signed.repartition("part").sortWithinPartitions("part").mapInArrow(_joined, FOUND)
    found = store.materialize(found, "near-found")

    rows = found.where(F.col("kind") == DOCUMENT).select(F.col("a").alias("doc_id"), F.col("b").alias("member"), "n", "sketch")
    sets = rows.groupBy("member").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    sets = sets.withColumn("short", _short(F.col("sketch")))
    sets = store.materialize(sets, "near-sets")
    pairs = found.where(F.col("kind") == PAIR).select("a", "b").distinct()
    pairs = pairs.join(_of(sets, "a", "n", "short"), "a").join(_of(sets, "b", "n", "short"), "b").where(_short_alike(rule)).select("a", "b")
    links = store.materialize(_links(documents, sets, pairs, rule), "near-links")
    groups = components(links)

    # In a large bucket every member was compared with the first only.  Pivots settle most of
    # the rest at a cost in proportion to the bucket; only what they leave apart meets as pairs.
    members = found.where(F.col("kind") == MEMBER).select(F.col("a").alias("bucket"), F.col("b").alias("member"))
    for turn in range(PIVOT_TURNS + 1):
        mixed = _mixed(members, groups, sets)
        members = mixed.select("bucket", "member")
        more = (_with_pivots(mixed, turn) if turn < PIVOT_TURNS else _with_all(mixed)).where(_short_alike(rule) & _sketches_alike(rule))
        more = more.select(F.least("member_a", "member_b").alias("a"), F.greatest("member_a", "member_b").alias("b")).distinct()
        more = store.materialize(more, "near-pairs")
        if more.isEmpty():
            continue
        links = store.materialize(links.union(_links(documents, sets, more, rule)), "near-links")
        groups = components(links)

    groups = groups.withColumnRenamed("node", "member")
    known = sets.join(groups, "member", "left").withColumn("component", F.coalesce("component", "member"))
    least = known.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = known.join(least, "component").select("member", "component_id")
    alone = F.col("n") == 0
    return rows.join(named, "member").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 of 100 runs of four words."""
    return group(spark.read.parquet(f"{folder}/documents.parquet"), Rule(width=4, percent=85))
