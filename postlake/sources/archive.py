"""Reading the archive as files: lines, globs, inferred schemas and listings.

The archive is a folder (any Hadoop URI) of JSON-lines files named
``YYYY/MM/DD/HH/mm.json``, one per minute. Reading goes through Spark's text
source, which packs many small files into each split, so a month of minute
files is one scan rather than one job per file. Line splitting is on ``\\n``
only, so a stray carriage return stays part of its line.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

LISTING_TASKS = 10_000


def glob_to_regex(glob: str) -> str:
    """Translate an object-key glob (``*``, ``?``, ``[...]``, ``{a,b}``) into an anchored regex.

    ``*`` and ``?`` never cross a ``/``, as in Hadoop path globs.
    """
    out, i, depth = [], 0, 0
    while i < len(glob):
        c = glob[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(re.escape(c))
            else:
                body = glob[i + 1 : j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body + "]")
                i = j
        elif c == "{":
            out.append("(?:")
            depth += 1
        elif c == "}" and depth:
            out.append(")")
            depth -= 1
        elif c == "," and depth:
            out.append("|")
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "$"


def _root_uri(root: str) -> str:
    if "://" in root or root.startswith("file:"):
        return root.rstrip("/")
    return "file:" + os.path.abspath(root).rstrip("/")


def relative_path(file_uri: Column, root: str) -> Column:
    """Path of a scanned file relative to ``root`` (decoded from the URI form Spark reports)."""
    norm = F.regexp_replace(file_uri, "^file:///", "file:/")
    prefix = _root_uri(root).replace("file:///", "file:/") + "/"
    # a plus sign stands for itself in a path, but url_decode takes it for a blank
    return F.url_decode(F.replace(F.substr(norm, F.lit(len(prefix) + 1)), F.lit("+"), F.lit("%2B")))


def file_blocks(reader: DataFrameReader | DataStreamReader, path: str, root: str) -> DataFrame:
    """Lines of text files with the part of the file each was read in: ``file_path, block, value``.

    ``block`` is where that part begins in the file; its lines come in order. Takes
    ``spark.read`` or ``spark.readStream``.
    """
    meta = F.col("_metadata")
    return reader.option("lineSep", "\n").text(path).select(
        relative_path(meta["file_path"], root).alias("file_path"), meta["file_block_start"].alias("block"), "value"
    )


def scan_lines(spark: SparkSession, paths: str | Sequence[str], root: str) -> DataFrame:
    """Read one archive file or several as raw lines: ``file_path`` (relative to ``root``), ``value``.

    Lines are exactly as stored: no trimming and no decoding of escapes; an
    empty line is an empty string. A missing path raises.
    """
    if isinstance(paths, str):
        paths = [paths]
    full = [p if ("://" in p or os.path.isabs(p)) else os.path.join(root, p) for p in paths]
    df = spark.read.option("lineSep", "\n").text(full)
    return df.select(relative_path(F.col("_metadata.file_path"), root).alias("file_path"), "value")


def archive_glob(root: str, year: int, month: int, day: int | None = None, hour: int | None = None) -> str:
    """The path glob selecting a month, a day or an hour of the archive."""
    if hour is not None and day is None:
        raise ValueError("an hour needs a day")
    parts = [f"{year:04d}", f"{month:02d}", "*" if day is None else f"{day:02d}", "*" if hour is None else f"{hour:02d}", "*.json"]
    return root.rstrip("/") + "/" + "/".join(parts)


def scan_archive(spark: SparkSession, root: str, year: int, month: int, day: int | None = None, hour: int | None = None) -> DataFrame:
    """Lines of the archive files of a month, a day or an hour, chosen by folder time.

    Only objects ending in ``.json`` are read; the times inside the records play
    no part, so a late record stays in the file where it arrived.
    """
    glob = archive_glob(root, year, month, day, hour)
    df = spark.read.option("lineSep", "\n").text(glob)
    return df.select(relative_path(F.col("_metadata.file_path"), root).alias("file_path"), "value")


def infer_record_type(records: DataFrame, col: str = "record") -> str:
    """The merged schema of a VARIANT column as a Spark DDL type, inferred with one aggregate."""
    row = records.agg(F.schema_of_variant_agg(col).alias("s")).first()
    ddl = (row["s"] if row is not None else None) or "STRUCT<>"
    return re.sub(r"\bOBJECT<", "STRUCT<", ddl)


def scan_json_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Load JSON-lines files as a nested table whose schema Spark infers from the data."""
    return spark.read.json(path)


def records_as_table(records: DataFrame, col: str = "record") -> DataFrame:
    """Turn parsed VARIANT records into nested typed columns with an inferred schema.

    The schema is merged over all records by a distributed aggregate; only the
    schema text reaches the driver.
    """
    ddl = infer_record_type(records, col)
    # keys only ever seen as null, and empty objects, are kept as strings
    ddl = re.sub(r"\bVOID\b", "STRING", ddl).replace("STRUCT<>", "STRING")
    return records.filter(F.col(col).isNotNull()).select(F.try_variant_get(col, "$", ddl).alias("r")).select("r.*")


def _flatten_type(dt: T.DataType, keys: tuple, label: str, nullable: bool, out: list) -> None:
    """Append ``(label, type, schema nullability, key path or None under arrays)`` for a type tree."""
    kind = dt.typeName() if isinstance(dt, (T.StructType, T.ArrayType)) else dt.simpleString()
    out.append((label, kind, nullable, keys))
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            _flatten_type(f.dataType, keys + (f.name,) if keys is not None else None, f"{label}.{f.name}", f.nullable, out)
    elif isinstance(dt, T.ArrayType):
        _flatten_type(dt.elementType, None, label + "[]", dt.containsNull, out)


def _key_path(keys: tuple) -> str:
    return "$" + "".join("['" + k.replace("\\", "\\\\").replace("'", "\\'") + "']" for k in keys)


def profile_schema(spark: SparkSession, records: DataFrame, col: str = "record") -> DataFrame:
    """The union schema of the records as one row per nested path.

    Columns: ``path`` (array elements appear as ``path[]``), ``type``,
    ``nullable`` and ``records``. Outside arrays, ``records`` counts the records
    holding a non-null value at the path and ``nullable`` says whether some
    record lacks it or holds null; inside arrays both come from the schema.
    The schema is one distributed aggregate and the counts a second one; only
    the schema and one row of counts reach the driver.
    """
    ddl = infer_record_type(records, col)
    schema = spark.createDataFrame([], f"r {ddl}").schema["r"].dataType
    rows: list = []
    if isinstance(schema, T.StructType):
        for f in schema.fields:
            _flatten_type(f.dataType, (f.name,), f.name, f.nullable, rows)
    counted = [i for i, r in enumerate(rows) if r[3] is not None]
    present = records.filter(F.col(col).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in counted:
        node = F.try_variant_get(F.col(col), _key_path(rows[i][3]), "variant")
        aggs.append(F.count_if(node.isNotNull() & ~F.is_variant_null(node)).alias(f"c{i}"))
    totals = present.agg(*aggs).first()
    out = []
    for i, (label, kind, nullable, keys) in enumerate(rows):
        if keys is None:
            out.append((label, kind, nullable, None))
        else:
            c = int(totals[f"c{i}"])
            out.append((label, kind, c < int(totals["n"]), c))
    return spark.createDataFrame(out, "path string, type string, nullable boolean, records bigint")


def file_manifest(spark: SparkSession, root: str, depth: int = 3) -> DataFrame:
    """Every object under ``root`` with its path relative to the root and its byte length.

    The first ``depth`` levels of folders, down to the days of an archive, are listed on the
    driver; tasks list what each of those folders holds. Listings include empty objects and partial
    uploads, and nothing is read from inside the objects. Tasks use Arrow's file systems
    (local disks, HDFS, S3, Google Cloud Storage, Azure).
    """
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(_root_uri(root))
    hadoop = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    top = hadoop.makeQualified(top)
    base = top.toUri().getPath().rstrip("/") + "/"
    level, found = [top], []
    for _ in range(depth):
        inside = [status for folder in level for status in hadoop.listStatus(folder)]
        found += [(s.getPath().toUri().getPath().removeprefix(base), s.getLen()) for s in inside if s.isFile()]
        level = [s.getPath() for s in inside if s.isDirectory()]
    schema = "path string, length bigint"
    above = spark.createDataFrame(found, schema)
    if not level:
        return above
    folders = [(_arrow_uri(p), p.toUri().getPath().removeprefix(base)) for p in level]
    below = spark.createDataFrame(folders, "folder string, path string").repartition(min(len(level), LISTING_TASKS), "folder")
    return above.union(below.mapInArrow(_objects_below, schema))


def _arrow_uri(path) -> str:
    """The location as Arrow reads it: a plain path on local disks."""
    uri = path.toUri()
    return uri.getPath() if uri.getScheme() == "file" else uri.toString()


def _objects_below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for batch in batches for r in batch.to_pylist()):
        store, folder = (fs.LocalFileSystem(), row["folder"]) if row["folder"].startswith("/") else fs.FileSystem.from_uri(row["folder"])
        files = [f for f in store.get_file_info(fs.FileSelector(folder, recursive=True)) if f.is_file]
        # checksums that Hadoop keeps beside local files are no objects of the archive
        files = [f for f in files if not (f.base_name.startswith(".") and f.extension == "crc")]
        paths = [row["path"] + f.path[len(folder.rstrip("/")) :] for f in files]
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array([f.size for f in files], pa.int64())], ["path", "length"])
