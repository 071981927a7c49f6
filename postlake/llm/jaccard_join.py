"""Exact Jaccard join of word n-gram sets: subsets for small sets, inverted lists for large ones.

Every document becomes the set of its distinct shingles; equal sets are handled
once. Two sets are linked when their Jaccard similarity reaches the threshold.

* **Small sets** enumerate the fixed-size subsets of themselves that a similar set
  could share. Two of them are similar exactly if they have such a subset in
  common that is large enough for their sizes, so no text is looked at again.
* **Large sets** enter inverted lists. Shingles are ordered by how common they are;
  two similar sets must share some of the first fifth in that order, so only those
  are listed, and common passages fall out of the lists. As a little more than a
  fifth is listed, one list in common isn't enough: sets that share a rare passage
  and no more are ruled out by the number of their lists. Counts of all shingles are
  kept in a table of fixed size; where several fall into one slot only the order
  suffers, not the result.
* **The boundary** is the set size at which all subsets and all list entries
  together cost the least, from the sizes found in the corpus.

Lists are then turned into links without all pairs of a list: each set is first
compared with one that leads most lists it is in, and may so be the common source.
What is left are sets of one list in different components, mostly copies changed too
much to be similar to their source. Each is kept as its difference from the source: a bit
for each of the source's shingles and the shingles that the source lacks. What two of
them have in common follows from those exactly, without reading the sets again. So
components are exact, and a group of n near copies costs about n comparisons of sets.

Shingles and sets are identified by 64-bit hashes (see ``bytewords``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.bytewords import Words, mix, runs, split_batch
from postlake.operators.graph import connected_components
from postlake.session import checkpointed, release_finished_shuffles, work_path

SHINGLE, PERCENT = 5, 80
SLOTS, SLICES = 1 << 20, 16  # counters of shingles, and the rows that hold them
LIST_COST = 4  # what an entry of an inverted list costs, in subsets
LARGEST_SMALL = 14  # above it a set has hundreds of subsets
PER_BUCKET = 1 << 20  # list entries that one task sorts
ENTRY = np.dtype([("key", "<u8"), ("set", "<i8"), ("size", "<u4")])


def shingle_sets(words: Words, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; all words as one where it has fewer than ``k``."""
    h = runs(words.hashes, k)
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        yield runs(words.hashes[a:b], b - a) if 0 < b - a < k else np.unique(h[a : b - k + 1]) if b > a else h[:0]


def set_id(s: np.ndarray) -> int:
    parts = np.array([np.add.reduce(mix(s, np.uint64(len(s)))), np.bitwise_xor.reduce(s)], np.uint64)
    return int(mix(parts[:1], parts[1:]).view(np.int64)[0])


def needed(size: int, percent: int) -> int:
    """The least overlap of a set with any similar one."""
    return -(-percent * size // 100)


def shared_lists(need: int) -> int:
    """How many more entries than one must be listed, and so be shared, by the least overlap."""
    return need // 12


def subsets(s: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Size and hash of each subset that a similar set could share."""
    for k in range(needed(len(s), percent), len(s) + 1):
        for c in combinations(s.tolist(), k):
            h = np.uint64(k)
            yield k, int(runs(np.array(c, np.uint64) ^ h, k)[0])


def _summaries(docs: DataFrame, k: int, path: str) -> None:
    """Write each row's set id and size, and, in other rows, counts of shingles by slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        names = ["row", "doc_id", "n_shingles", "set_id", "slice", "counts"]
        for batch in batches:
            ids, sizes = [], []
            for _, words in split_batch(batch.column("text"), lower=True):
                sets = list(shingle_sets(words, k))
                sizes += map(len, sets)
                ids += [set_id(s) if len(s) else None for s in sets]
                counts += np.bincount((np.concatenate(sets) >> np.uint64(44)).astype(np.int64), minlength=SLOTS)
            nulls = pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), *nulls], names)
        if counts.any():
            rows = [x.astype("<u4").tobytes() for x in counts.reshape(SLICES, -1)]
            empty = [pa.nulls(SLICES, pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([*empty, pa.array(range(SLICES), pa.int32()), pa.array(rows, pa.binary())], names)

    schema = "row long, doc_id long, n_shingles long, set_id long, slice int, counts binary"
    docs.select("row", "doc_id", "text").mapInArrow(run, schema).write.parquet(path)


def _slot_counts(summaries: DataFrame) -> np.ndarray:
    """Counts over all documents; their number is fixed, so they fit the driver."""

    def add(t: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, "<u4").astype(np.int64) for x in t.column("counts").to_pylist())
        return pa.table({"slice": t.column("slice")[:1], "counts": pa.array([np.minimum(total, 2**32 - 1).astype("<u4").tobytes()])})

    rows = summaries.filter("slice is not null").select("slice", "counts").groupBy("slice").applyInArrow(add, "slice int, counts binary").collect()
    return np.concatenate([np.frombuffer(r["counts"], "<u4") for r in sorted(rows)] or [np.zeros(SLOTS, "<u4")])


def boundary(sizes: dict[int, int], percent: int, list_cost: float = LIST_COST) -> int:
    """The largest size of small sets at which subsets and list entries cost the least together."""

    def cost(b: int) -> float:
        listed = sum(n * (s - needed(s, percent) + 1) for s, n in sizes.items() if s * 100 >= percent * (b + 1))
        made = sum(n * sum(math.comb(s, k) for k in range(needed(s, percent), s + 1)) for s, n in sizes.items() if s <= b)
        return made + list_cost * listed

    return min(range(1, LARGEST_SMALL + 1), key=cost)


def _entries(docs: DataFrame, k: int, percent: int, small: int, counts, buckets: int) -> DataFrame:
    """``bucket, common, entries``: list entries (``common`` 0) and subsets of size ``common``, packed by bucket."""

    def pack(common: int, arrays: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        e = np.concatenate(arrays)
        part = (e["key"] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        e, part = e[order], part[order]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        blobs = [x.tobytes() for x in np.split(e, first[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(part[first], pa.int64()), pa.array([common] * len(blobs), pa.int32()), pa.array(blobs, pa.binary())], ["bucket", "common", "entries"])

    def entries(keys, s: int, size: int) -> np.ndarray:
        e = np.empty(len(keys), ENTRY)
        e["key"], e["set"], e["size"] = keys, s, size
        return e

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, held, n = counts.value, {}, 0
        for batch in batches:
            for _, words in split_batch(batch.column("text"), lower=True):
                for s in shingle_sets(words, k):
                    size = len(s)
                    if not size:
                        continue
                    me = set_id(s)
                    if size <= small:
                        for common, key in subsets(s, percent):
                            held.setdefault(common, []).append(entries([key], me, size))
                    if size * 100 >= percent * (small + 1):
                        order = np.argsort(frequency[(s >> np.uint64(44)).astype(np.int64)], kind="stable")
                        need = needed(size, percent)
                        first = s[order[: size - need + 1 + shared_lists(need)]]
                        held.setdefault(0, []).append(entries(first, me, size))
                        n += len(first)
                if n > 2 * PER_BUCKET:
                    for common, arrays in held.items():
                        yield from pack(common, arrays)
                    held, n = {}, 0
        for common, arrays in held.items():
            yield from pack(common, arrays)

    return docs.select("text").mapInArrow(run, "bucket long, common int, entries binary")


def _lists(entries: DataFrame) -> DataFrame:
    """Entries of every list with two sets or more, each with the smallest set of the list."""

    def run(t: pa.Table) -> pa.Table:
        found = []
        commons = t.column("common").to_numpy()
        blobs = t.column("entries")
        for common in np.unique(commons).tolist():
            e = np.concatenate([np.frombuffer(blobs[int(i)].as_buffer(), ENTRY) for i in np.flatnonzero(commons == common)])
            e = e[np.lexsort((e["set"], e["size"], e["key"]) if common else (e["size"], e["set"], e["key"]))]
            e = e[np.r_[True, (e["key"][1:] != e["key"][:-1]) | (e["set"][1:] != e["set"][:-1])]]
            first = np.flatnonzero(np.r_[True, e["key"][1:] != e["key"][:-1]])
            n = np.diff(np.r_[first, len(e)])
            many = np.repeat(n > 1, n)
            lead = e[np.repeat(first, n)][many]
            e = e[many]
            columns = [e["key"].view(np.int64) if e["key"].flags.c_contiguous else e["key"].astype(np.int64), e["set"], e["size"].astype(np.int32), lead["set"], lead["size"].astype(np.int32)]
            found.append(pa.table([pa.array(np.ascontiguousarray(c)) for c in columns] + [pa.array(np.full(len(e), common, np.int32))], ["key", "set_id", "size", "lead", "lead_size", "common"]))
        return pa.concat_tables(found)

    schema = "key long, set_id long, size int, lead long, lead_size int, common int"
    return entries.groupBy("bucket").applyInArrow(run, schema)


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b, similar, common, kept, outside`` of ``pairs(a, b)``.

    ``common`` counts the shingles in both, ``kept`` has a bit for each of ``b``, set if ``a``
    has it too, and ``outside`` lists those of ``a`` only. The last two are null where more
    than half of ``a`` is outside.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar, commons, kept, outside = [], [], [], []
            for x, y in zip(batch.column("in_a"), batch.column("in_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), "<u8"), np.frombuffer(y.as_buffer(), "<u8")
                own = np.setdiff1d(x, y, assume_unique=True)
                common = len(x) - len(own)
                similar.append(reaches(common, len(x), len(y), percent))
                commons.append(common)
                near = 2 * len(own) <= len(x)
                bits = np.packbits(np.pad(np.isin(y, x, assume_unique=True), (0, -len(y) % 64))) if near else None
                kept.append(bits.view(np.int64) if near else None)
                outside.append(own.view(np.int64) if near else None)
            longs = pa.list_(pa.int64())
            found = [pa.array(similar, pa.bool_()), pa.array(commons, pa.int32()), pa.array(kept, longs), pa.array(outside, longs)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *found], ["a", "b", "similar", "common", "kept", "outside"])

    both = pairs.join(sets.toDF("a", "in_a"), "a").join(sets.toDF("b", "in_b"), "b")
    return both.select("a", "b", "in_a", "in_b").mapInArrow(run, "a long, b long, similar boolean, common int, kept array<long>, outside array<long>")


def reaches(common, size, other, percent: int):
    """Whether sets of these sizes are similar with so many shingles in common; for numbers and columns."""
    return common * (100 + percent) >= (size + other) * percent


def _members(rest: DataFrame, compared: DataFrame) -> DataFrame:
    """The sets of open lists with the source they were compared with, null if they have little of it.

    A set that as many come from as from its own source, or more, is its own source.
    """
    near = compared.filter("outside is not null").withColumnsRenamed({"a": "set_id", "b": "source"})
    followers = near.groupBy("source").agg(F.count("*").alias("n"))
    sets = rest.select("set_id", "size", "component").distinct().join(near, "set_id", "left")
    sets = sets.join(followers.toDF("set_id", "own_n"), "set_id", "left").join(followers, "source", "left")
    sets = sets.withColumn("leads", F.coalesce(F.col("own_n") >= F.coalesce("n", F.lit(0)), F.lit(False)))
    own = lambda mine, other: F.when(F.col("leads"), mine).otherwise(F.col(other)).alias(other)
    return sets.select(
        "set_id", "size", "component", own(F.col("set_id"), "source"), own(F.col("size"), "common"),
        own(F.array_repeat(F.lit(-1).cast("long"), F.ceil(F.col("size") / 64).cast("int")), "kept"), own(F.array().cast("array<long>"), "outside"), (~own(F.lit(True), "similar")).alias("stray"),
    )


def _same_source(members: DataFrame, percent: int) -> DataFrame:
    """Similar sets ``a, b`` near one source that are in different components.

    Sets similar to the source are in its component, so one of each pair is a stray that isn't.
    """
    fits = lambda common: reaches(common, F.col("size"), F.col("size_b"), percent)
    apart = (F.col("component") != F.col("component_b")) & (~F.col("stray_b") | (F.col("component") < F.col("component_b")))
    near = members.filter("source is not null").withColumn("extra", F.size("outside"))
    renamed = lambda df: df.select(*[F.col(c).alias(c if c in ("source", "key") else f"{c}_b") for c in df.columns])
    least = F.least("common", "common_b")
    bits = F.zip_with("kept", "kept_b", lambda x, y: F.bit_count(x.bitwiseAND(y)))
    inside = F.aggregate(bits, F.lit(0), lambda total, n: total + n)

    # those that share shingles which the source lacks
    listed = near.select("set_id", "size", "component", "source", "common", "kept", "stray", "extra", F.explode("outside").alias("key"))
    sharing = listed.filter("stray").join(renamed(listed), ["source", "key"])
    extra = F.least("extra", "extra_b")
    sharing = sharing.filter(apart & fits(least + extra) & fits(inside + extra)).select("set_id", "set_id_b", "size", "size_b", inside.alias("inside"))
    sharing = sharing.groupBy("set_id", "set_id_b", "size", "size_b", "inside").agg(F.count("*").alias("n")).filter(fits(F.col("inside") + F.col("n")))

    # those that are similar by what they kept of the source alone
    plain = near.select("set_id", "size", "component", "source", "common", "kept", "stray")
    smallest = plain.groupBy("source").agg(F.min("size").alias("least_size"), F.min(F.when(F.col("stray"), F.col("size"))).alias("least_stray"))
    plain = plain.join(smallest, "source")
    strays = plain.filter("stray").filter(reaches(F.col("common"), F.col("size"), F.col("least_size"), percent))
    others = plain.filter(reaches(F.col("common"), F.col("size"), F.col("least_stray"), percent))
    keeping = strays.join(renamed(others), "source").filter(apart & fits(least) & fits(inside))
    return sharing.select("set_id", "set_id_b").union(keeping.select("set_id", "set_id_b")).toDF("a", "b")


def _usual(listed: DataFrame) -> DataFrame:
    """``key, usual``: the source that most sets of a list come from."""
    counts = listed.filter("source is not null").groupBy("key", "source").count()
    return counts.groupBy("key").agg(F.max_by("source", F.struct("count", "source")).alias("usual"))


def _usual_sources(rest: DataFrame, members: DataFrame) -> DataFrame:
    """``a, b``: sets with the usual source of most of their lists, where it is another than theirs."""
    listed = rest.join(members.select("set_id", "source"), "set_id")
    counts = listed.join(_usual(listed), "key").groupBy("set_id", "source", "usual").count()
    best = counts.groupBy("set_id", "source").agg(F.max_by("usual", F.struct("count", "usual")).alias("usual"))
    return best.filter("set_id != usual and (source is null or source != usual)").select(F.col("set_id").alias("a"), F.col("usual").alias("b"))


def _other_sources(rest: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets from different components and sources that share enough lists."""
    listed = rest.join(members.select("set_id", "source"), "set_id")
    listed = listed.join(_usual(listed), "key", "left").select("key", "source", F.struct("component", "set_id", "size").alias("a"), (~F.coalesce(F.col("source") == F.col("usual"), F.lit(False))).alias("rare"))
    # one of each pair isn't from the list's usual source
    other = listed.toDF("key", "source_b", "b", "rare_b")
    size, size_b = F.col("a.size"), F.col("b.size")
    pairs = listed.filter("rare").join(other, "key").filter("a.component != b.component and (not rare_b or a.component < b.component)")
    pairs = pairs.filter("source is null or source_b is null or source != source_b").filter((size * 100 >= size_b * percent) & (size_b * 100 >= size * percent))
    pairs = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).count()
    return pairs.filter(F.col("count") >= F.least(_shared(size, percent), _shared(size_b, percent))).select("a.set_id", "b.set_id").toDF("a", "b")


def _shared(size: Column, percent: int) -> Column:
    """How many lists a set shares with any similar one at the least."""
    return 1 + F.floor(F.floor((size * percent + 99) / 100) / 12)


def _components(links: DataFrame) -> DataFrame:
    """``set_id, component`` of all linked sets."""
    way = lambda src, dst: F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))
    both = checkpointed(links.select(F.inline(F.array(way("a", "b"), way("b", "a")))).distinct())
    return connected_components(both.select(F.col("src").alias("user_id")), both).toDF("set_id", "component")


def joined(docs: DataFrame, k: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links of ``percent`` % Jaccard
    similarity lead to. Documents without words are linked with nothing. A document
    without ``doc_id`` takes part, but names no component. Rows that share an id are
    compared each on its own. Work tables go to the shared checkpoint folder.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    return _grouped(rows, k, percent).select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def _grouped(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """``row, doc_id, n_shingles, first`` of ``docs(row, doc_id, text)``.

    ``first`` holds the ``doc_id`` and ``row`` that come first in the component, rows
    without ``doc_id`` last; it is null for documents without words.
    """
    spark = docs.sparkSession
    path = work_path(spark, "jaccard")
    _summaries(docs, k, f"{path}/summaries")
    summaries = spark.read.parquet(f"{path}/summaries")
    documents = summaries.filter("slice is null")
    counts = spark.sparkContext.broadcast(_slot_counts(summaries))
    sizes = documents.filter("n_shingles > 0").groupBy(F.when(F.col("n_shingles") <= 2 * LARGEST_SMALL, F.col("n_shingles")).alias("size"))
    by_size = {r["size"]: (r["n"], r["all"]) for r in sizes.agg(F.count("*").alias("n"), F.sum("n_shingles").alias("all")).collect()}
    small = boundary({s: n for s, (n, _) in by_size.items() if s}, percent)
    buckets = 1 + sum(total for _, total in by_size.values()) * (100 - percent) // 100 // PER_BUCKET
    buckets = max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))

    _lists(_entries(docs, k, percent, small, counts, buckets)).write.parquet(f"{path}/lists")
    lists = spark.read.parquet(f"{path}/lists")
    release_finished_shuffles(spark)
    least = lambda size: F.floor((size * percent + 99) / 100)  # the least size of a partner
    enough = lists.filter("common = 0").groupBy("set_id").agg(F.count("*").alias("n"), F.first("size").alias("size"))
    enough = enough.filter(F.col("n") >= _shared(least(F.col("size")), percent)).select("set_id", (F.col("n") / F.col("size")).alias("share"))
    enough.write.parquet(f"{path}/enough")
    enough = spark.read.parquet(f"{path}/enough")
    large = lists.filter("common = 0").join(enough, "set_id").select("key", "set_id", "size", "share")
    # the set that shares most of its entries is the nearest to what the others were copied from
    leads = large.groupBy("key").agg(F.max(F.struct("share", "set_id", "size")).alias("lead"))
    firsts = documents.filter("set_id is not null").groupBy("set_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))

    wanted = enough.join(firsts, "set_id").select("first.row")
    _sets(docs.select("row", "text").join(wanted.distinct(), "row"), k).dropDuplicates(["set_id"]).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    release_finished_shuffles(spark)

    fits = lambda x, y: (F.col(x) * 100 >= F.col(y) * percent) & (F.col(y) * 100 >= F.col(x) * percent)
    similar = F.col("common") * 100 >= (F.col("size") + F.col("lead_size") - F.col("common")) * percent
    sure = lists.filter("common > 0 and set_id != lead").filter(similar).select(F.col("set_id").alias("a"), F.col("lead").alias("b")).distinct()
    led = large.join(leads.select("key", F.col("lead.set_id").alias("lead"), F.col("lead.size").alias("lead_size")), "key")
    led = led.filter("set_id != lead").filter(fits("size", "lead_size")).groupBy("set_id", "lead").count()
    stars = led.groupBy("set_id").agg(F.max_by("lead", F.struct("count", "lead")).alias("b")).withColumnRenamed("set_id", "a")
    compared = checkpointed(_compared(stars, sets, percent))
    links = checkpointed(compared.filter("similar").select("a", "b").union(sure))
    release_finished_shuffles(spark)

    # what the lists hold beyond the components found so far
    labelled = large.join(_components(links), "set_id", "left").select("key", "set_id", "size", F.coalesce("component", "set_id").alias("component"))
    open_keys = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("key")
    rest = checkpointed(labelled.join(open_keys, "key"))
    # sets compared with something else than what most others in their lists come from are compared with that
    sources = checkpointed(_members(rest, compared).select("set_id", "source"))
    again = checkpointed(_compared(_usual_sources(rest, sources), sets, percent))
    release_finished_shuffles(spark)
    links = links.union(again.filter("similar").select("a", "b"))
    again = again.filter("outside is not null")
    members = checkpointed(_members(rest, again.union(compared.join(again.select("a"), "a", "left_anti").select(again.columns))))
    near = checkpointed(_same_source(members, percent))
    others = checkpointed(_other_sources(rest, members, percent))
    others = _compared(others, sets, percent).filter("similar").select("a", "b")
    found = _components(links.union(near).union(others))

    named = firsts.join(found, "set_id")
    lowest = named.groupBy("component").agg(F.min("first").alias("lowest"))
    grouped = firsts.join(named.join(lowest, "component").select("set_id", "lowest"), "set_id", "left")
    ids = grouped.select("set_id", F.coalesce("lowest", "first").alias("first"))
    return documents.join(ids, "set_id", "left").select("row", "doc_id", "n_shingles", "first")


def _sets(docs: DataFrame, k: int) -> DataFrame:
    """``set_id, members`` of each document with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in split_batch(batch.column("text"), lower=True):
                sets = [s for s in shingle_sets(words, k) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array(map(set_id, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["set_id", "members"])

    return docs.select("text").mapInArrow(run, "set_id long, members binary")


def one_of_each(docs: DataFrame, k: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row of ``docs`` per component: that with the smallest ``doc_id``.

    Of several rows with that id one stays, and a row without ``doc_id`` stays only if all
    of its component lack one. Documents without words all stay.
    """
    spark = docs.sparkSession
    path = work_path(spark, "numbered")
    # ids may repeat or be missing, so rows are told apart by a number, which is stored to last
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    numbered.write.option("compression", "zstd").parquet(path)
    stored = spark.read.schema(numbered.schema).parquet(path)
    gone = _grouped(stored.select("row", "document.doc_id", "document.text"), k, percent).filter("row != first.row").select("row")
    return stored.join(gone, "row", "left_anti").select("document.*")
