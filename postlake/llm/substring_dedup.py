"""Removal of word passages that occur more than once, within a document or across documents.

A word goes if it lies in a run of ``window`` words that also starts elsewhere. Every
word starts a suffix of the corpus, and suffixes are matched by hashes of their first
words, at two fixed lengths. No suffix tree is built: which words go depends only on
whether ``window`` words occur again, not on how far a repeat goes on.

1. By their first ``PREFIX`` words. What occurs once here is dropped, which is what
   happens to most text. Of each ``window`` words only the prefix with the least hash
   is looked at, so about one suffix in fourteen is shuffled; passages that are equal
   choose equal prefixes.
2. Suffixes that remain are dealt out by the hash of their first ``window`` words.
   Each part sorts its hashes, and equal neighbours are repeated windows. Together
   these cover the repeated passages of a document whole.

Suffixes that a task already finds equal in its own documents are known to repeat;
only one of them is sent on to be compared, so a passage that a third of all
documents share gives no part more rows than there are tasks.

Prefixes are compared by 64-bit hashes (see ``bytewords``). Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.bytewords import _M1, Words, mix, runs, split_batch
from postlake.session import release_finished_shuffles, work_path

WINDOW, PREFIX = 35, 8
PER_BUCKET = 1 << 20  # suffixes that one part holds, about
SUFFIX = np.dtype([("key", "<u8"), ("row", "<i8"), ("at", "<u4")])


def _slide(x: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x, done = pick(x[:-done], x[done:]), 2 * done
    return pick(x[: len(x) - width + done], x[width - done :]) if done < width else x


def chosen(prefixes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of ``width`` prefixes its least one; and which places hold the least of some run."""
    least = _slide(prefixes, width, np.minimum)
    pad = np.zeros(width - 1, np.uint64)
    return least, _slide(np.concatenate([pad, least, pad]), width, np.maximum) == prefixes


def window_keys(prefixes: np.ndarray, window: int) -> np.ndarray:
    """Hash of every ``window`` words, put together from the hashes of the prefixes in them."""
    n = len(prefixes) - (window - PREFIX)
    h = np.full(n, _M1)
    for at in sorted({*range(0, window - PREFIX, PREFIX), window - PREFIX}):
        h = mix(h, prefixes[at : at + n])
    return h


def _texts(words: Words, window: int) -> Iterator[tuple[int, np.ndarray]]:
    """Index and prefix hashes of each text with ``window`` words or more."""
    all_prefixes = runs(words.hashes, PREFIX)
    a, b = words.offsets[:-1], words.offsets[1:]
    for i in np.flatnonzero(b - a >= window).tolist():
        yield i, all_prefixes[a[i] : b[i] - PREFIX + 1]


def _short_prefixes(docs: DataFrame, window: int) -> DataFrame:
    """``row, prefix`` for each chosen prefix of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for first, words in split_batch(batch.column("text")):
                found = [(i, p[chosen(p, window - PREFIX + 1)[1]]) for i, p in _texts(words, window)]
                if found:
                    which = np.repeat([first + i for i, _ in found], [len(p) for _, p in found])
                    yield pa.RecordBatch.from_arrays([pa.array(rows[which]), pa.array(np.concatenate([p for _, p in found]).view(np.int64))], ["row", "prefix"])

    return docs.select("row", "text").mapInArrow(run, "row long, prefix long")


def _suffixes(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Suffixes below repeated short prefixes, packed by ``bucket``; those from ``buckets`` on are known to repeat."""

    def pack(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        s = np.concatenate(parts)
        s = s[np.argsort(s["key"], kind="stable")]
        same = s["key"][1:] == s["key"][:-1]
        again, known = np.r_[False, same], np.r_[False, same] | np.r_[same, False]
        bucket = np.concatenate([(s["key"][~again] % np.uint64(buckets)).astype(np.int64), buckets + s["row"][known] % buckets])
        sure = s[known]
        sure["key"] = 0  # nothing is left to compare, and equal bytes take less room
        s = np.concatenate([s[~again], sure])
        order = np.lexsort((s["at"], s["row"], bucket))
        s, bucket = s[order], bucket[order]
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        yield pa.RecordBatch.from_arrays([pa.array(bucket[first]), pa.array([x.tobytes() for x in np.split(s, first[1:])], pa.binary())], ["bucket", "suffixes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            rows, repeated = batch.column("row").to_numpy(), batch.column("prefixes")
            for first, words in split_batch(batch.column("text")):
                for i, p in _texts(words, window):
                    least, _ = chosen(p, window - PREFIX + 1)
                    at = np.flatnonzero(np.isin(least, repeated[first + i].values.to_numpy().view(np.uint64)))
                    s = np.empty(len(at), SUFFIX)
                    s["key"], s["row"], s["at"] = window_keys(p, window)[at], rows[first + i], at
                    held.append(s)
                    n += len(s)
                if n > 2 * PER_BUCKET:
                    yield from pack(held)
                    held, n = [], 0
        if n:
            yield from pack(held)

    return docs.select("row", "text", "prefixes").mapInArrow(run, "bucket long, suffixes binary")


def _by_row(s: np.ndarray) -> list[np.ndarray]:
    s = s[np.argsort(s["row"], kind="stable")]
    return np.split(s, np.flatnonzero(s["row"][1:] != s["row"][:-1]) + 1) if len(s) else []


def _repeated(suffixes: DataFrame, buckets: int) -> DataFrame:
    """``row, places``: where windows that occur again start, as packed 32-bit numbers."""

    def compare(t: pa.Table) -> pa.Table:
        s = np.concatenate([np.frombuffer(x.as_buffer(), SUFFIX) for x in t.column("suffixes")])
        if t.column("bucket")[0].as_py() < buckets:
            s = s[np.argsort(s["key"], kind="stable")]
            same = s["key"][1:] == s["key"][:-1]
            s = s[np.r_[False, same] | np.r_[same, False]]
        # from here on only the places count; equal keys take less room
        home = s["row"] % buckets
        s["key"] = 0
        order = np.lexsort((s["at"], s["row"], home))
        homes, first = np.unique(home[order], return_index=True)
        parts = np.split(s[order], first[1:]) if len(s) else []
        return pa.table({"home": pa.array(homes, pa.int64()), "found": pa.array([x.tobytes() for x in parts], pa.binary())})

    def gather(t: pa.Table) -> pa.Table:
        parts = _by_row(np.concatenate([np.frombuffer(x.as_buffer(), SUFFIX) for x in t.column("found")]))
        return pa.table({"row": pa.array([int(x["row"][0]) for x in parts], pa.int64()), "places": pa.array([x["at"].tobytes() for x in parts], pa.binary())})

    found = suffixes.groupBy("bucket").applyInArrow(compare, "home long, found binary")
    return found.groupBy("home").applyInArrow(gather, "row long, places binary")


def repeated_windows(docs: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """``docs`` with ``places``: per document, where windows that also start elsewhere start (null: none).

    Columns of ``docs`` come back in ``document``, its text also in ``text``.
    """
    spark = docs.sparkSession
    # a row is known by a hash of all it holds; equal rows are equal in all that follows
    rows = docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    rows = rows.select(F.xxhash64("document").alias("row"), "document", "text")
    path = work_path(spark, "prefixes")
    _short_prefixes(rows, window).write.parquet(path)
    prefixes = spark.read.schema("row long, prefix long").parquet(path)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), prefixes.count() * (window - PREFIX) // 2 // PER_BUCKET)

    # stored first, so that the join may split the rows of a common prefix over many tasks
    prefixes.groupBy("prefix").count().filter("count > 1").select("prefix").write.parquet(f"{path}-several")
    several = spark.read.schema("prefix long").parquet(f"{path}-several")
    prefixes.join(several, "prefix").groupBy("row").agg(F.collect_set("prefix").alias("prefixes")).write.parquet(f"{path}-repeated")
    release_finished_shuffles(spark)
    marked = spark.read.schema("row long, prefixes array<long>").parquet(f"{path}-repeated")
    _repeated(_suffixes(rows.join(marked, "row"), window, buckets), buckets).write.parquet(f"{path}-places")
    release_finished_shuffles(spark)
    places = spark.read.schema("row long, places binary").parquet(f"{path}-places")
    return rows.join(places, "row", "left").select("document", "text", "places")


def _removed(n: int, places: pa.Scalar, window: int) -> np.ndarray:
    """Which of ``n`` words some repeated window covers."""
    edge = np.zeros(n + 1, np.int64)
    if places.is_valid:
        at = np.unique(np.frombuffer(places.as_buffer(), "<u4"))
        edge[at] += 1
        edge[at + window] -= 1
    return np.cumsum(edge[:-1]) > 0


def removal_report(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: ``doc_id, n_words, n_removed, kept_sha256``, the digest of the kept words joined by spaces."""
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, out = batch.column("places"), []
            for first, words in split_batch(batch.column("text")):
                for i, n in enumerate(np.diff(words.offsets).tolist()):
                    gone = _removed(n, places[first + i], window)
                    out.append((n, int(gone.sum()), hashlib.sha256(words.joined(i, ~gone)).hexdigest()))
            n, removed, digest = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest, pa.string())], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    found = repeated_windows(docs.select("doc_id", "text"), window).select("document.doc_id", "text", "places")
    return found.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; what stays keeps its spaces and line breaks.

    A document that loses all its words stays, with an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, places = pc.struct_field(batch.column("document"), "text"), batch.column("places")
            texts = column.to_pylist()
            for first, words in split_batch(column):
                for i, n in enumerate(np.diff(words.offsets).tolist()):
                    if places[first + i].is_valid:
                        gone = _removed(n, places[first + i], window)
                        a, b = words.offsets[i], words.offsets[i + 1]
                        # a word goes with the blanks after it
                        begins = np.append(words.starts[a:b], words.ends[b - 1])
                        texts[first + i] = b"".join(words.data[begins[k] : begins[k + 1]].tobytes() for k in np.flatnonzero(~gone).tolist()).decode().rstrip()
            yield pa.RecordBatch.from_arrays([batch.column("document"), pa.array(texts, pa.string())], ["document", "kept"])

    found = repeated_windows(docs, window).select("document", "places")
    schema = found.select("document", F.col("document.text").alias("kept")).schema
    kept = found.mapInArrow(run, schema)
    return kept.select(*[F.col("kept").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
