"""Checks on the archive and the stores around it: bad lines, file reports, listings, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.time import file_minute_millis, millis_or_null
from postlake.operators.records import REC, bad_line_reason, is_complete_post, time_string

LATE_MS = 120_000
MINUTE_MS = 60_000


def quarantine_bad_lines(records_with_value: DataFrame) -> DataFrame:
    """Lines that are neither complete posts nor delete notices, with the first reason that applies.

    Reasons: ``corrupt``, ``no_user`` (no ``user.id``), ``no_time`` (time absent,
    null or not starting with ten digits), ``no_text`` (no ``text``). The raw
    line is kept unchanged.
    """
    return (
        records_with_value.select("file_path", "line_no", bad_line_reason(REC).alias("reason"), "value")
        .filter(F.col("reason").isNotNull())
    )


def validate_archive_files(records_with_value: DataFrame) -> DataFrame:
    """Per archive file: lines, corrupt, incomplete, posts, deletes, repeated and late lines.

    ``repeated`` counts lines whose exact text occurs earlier in the same file;
    it is computed from a per-(file, line digest) count, so only a 16-byte MD5
    digest of each line is shuffled, not the line (equal digests are taken as
    equal lines). ``late`` counts
    complete posts whose time is over two minutes before the end of the file's
    minute.
    """
    r = F.col(REC)
    complete = is_complete_post(REC)
    ts_ms = millis_or_null(time_string(REC))
    lag = file_minute_millis("file_path") + MINUTE_MS - ts_ms
    per_line = records_with_value.select(
        "file_path",
        F.unhex(F.md5(F.col("value"))).alias("digest"),
        r.isNull().cast("int").alias("corrupt"),
        complete.cast("int").alias("posts"),
        (r.isNotNull() & ~complete & F.col("is_delete")).cast("int").alias("deletes"),
        (r.isNotNull() & ~complete & ~F.col("is_delete")).cast("int").alias("incomplete"),
        F.coalesce(complete & (lag > LATE_MS), F.lit(False)).cast("int").alias("late"),
    )
    per_value = per_line.groupBy("file_path", "digest").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(c) for c in ("corrupt", "incomplete", "posts", "deletes", "late")],
    )
    return per_value.groupBy("file_path").agg(
        F.sum("n").alias("lines"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("corrupt", "incomplete", "posts", "deletes")],
        F.sum(F.col("n") - 1).alias("repeated"),
        F.sum("late").cast("bigint").alias("late"),
    )


def listing_audit(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each listed object with the archive's lines: partial, empty, size mismatch or ok.

    Lines are reduced per file first (count and UTF-8 bytes plus one newline
    each), so the join with the listing is between two per-file tables.
    """
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("value") + 1).alias("line_bytes")
    )
    j = listing.join(per_file, listing["path"] == per_file["file_path"], "left")
    lines_n = F.coalesce("lines", F.lit(0)).cast("bigint")
    bytes_n = F.coalesce("line_bytes", F.lit(0)).cast("bigint")
    status = (
        F.when(~F.col("path").endswith(".json"), F.lit("partial"))
        .when(F.col("size") == 0, F.lit("empty"))
        .when(F.col("size") != bytes_n, F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return j.select("path", "size", lines_n.alias("lines"), bytes_n.alias("line_bytes"), status.alias("status"))


def first_files(listing: DataFrame, n: int = 9) -> DataFrame:
    """The ``n`` listed objects with the smallest keys (byte order), numbered from 1.

    Empty objects and partial uploads take a number too.
    """
    top = listing.orderBy(F.asc("path")).limit(n)
    w = Window.orderBy(F.asc("path"))
    return top.select(F.row_number().over(w).cast("int").alias("file_no"), "path", "size")


def kv_hash_drift(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare computed values with stored hash fields by exact text.

    ``computed(field, computed)``, ``stored(field, stored)``. Status is
    ``missing`` (computed only), ``stale`` (stored only), ``equal`` or
    ``different``.
    """
    j = computed.join(stored, "field", "full_outer")
    status = (
        F.when(F.col("stored").isNull(), F.lit("missing"))
        .when(F.col("computed").isNull(), F.lit("stale"))
        .when(F.col("stored") == F.col("computed"), F.lit("equal"))
        .otherwise(F.lit("different"))
    )
    return j.select("field", "stored", "computed", status.alias("status"))
