"""From archive lines to typed records, documents and repost edges.

The input of every function here is a *lines* DataFrame with at least
``file_path STRING, line_no BIGINT, value STRING``: one row per line of an
archive file. ``parse_posts`` turns it into *records* (a VARIANT per line plus
flags); the other functions select, filter and project those records. Nothing
leaves the JVM: parsing, path access and filtering are built-in expressions.

The JSON parse is the expensive step. It is wrapped in a generator so that
Catalyst cannot copy it into each pushed-down predicate: a filter on a derived
field stops at the generator instead of re-parsing the line once per predicate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.record import get_geo, get_long, get_numbers, get_string, node, present
from postlake.functions.time import (
    format_day_us,
    has_usable_time,
    millis_or_null,
    utc_day,
)

DOC_COLUMNS = ["usr_id", "ttext", "ttimes", "post_id", "ts_ms"]
REJECT_KEY = "000"

# A line holding one JSON object starts with '{' and ends with '}' apart from
# JSON white space (space, tab, CR, LF).
_OBJECT_START = r"^[ \t\r\n]*\{"
_OBJECT_END = r"\}[ \t\r\n]*$"

# Records carry the line parsed as a one-element array; fields are read below $[0].
REC = "_rec"


def at(path: str) -> str:
    """The JSON path of a dotted record field inside the parsed one-element array."""
    return "$[0]." + path


def _once(df: DataFrame, keep: Sequence[str], **exprs: Column) -> DataFrame:
    """Evaluate ``exprs`` exactly once per row, behind a generator boundary."""
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(k) for k, e in exprs.items()]))))


def parse_posts(lines: DataFrame, strict: bool = False, keep_value: bool = False) -> DataFrame:
    """Parse each line into a record, flagging lines that are not one JSON object.

    A line is *corrupt* when it is not exactly one JSON object: empty or blank,
    truncated, not JSON, a top-level array or scalar, trailing text after the
    object, or an object with a key given twice at any depth. Corrupt lines keep
    their row with a null ``record``; with ``strict=True`` the first one raises.

    The line is parsed inside a one-element JSON array, so that a second value
    or trailing text after the object makes the parse fail or yields a second
    element, instead of being silently ignored.

    Output: the input columns (``value`` only with ``keep_value``) plus
    ``corrupt``, ``is_delete``, ``post_id``, ``record VARIANT`` (the object)
    and ``_rec``, the same line as the parsed one-element array. The other
    operators read fields through ``_rec`` with paths under ``$[0]``, which
    avoids copying each object out of the array; ``record`` is computed only
    when a caller selects it.
    """
    passthrough = [c for c in lines.columns if c != "value"]
    # the parser stops after one value, so a number made from the line follows it: only
    # where the line is exactly one value is that number the array's second element
    line_mark = F.xxhash64("value")
    wrapped = _once(
        lines,
        passthrough + ["value"],
        _w=F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(","), line_mark.cast("string"), F.lit("]"))),
    )
    single_object = (
        F.col("value").rlike(_OBJECT_START)
        & F.col("value").rlike(_OBJECT_END)
        & F.col("_w").isNotNull()
        & F.coalesce(F.try_variant_get("_w", "$[1]", "bigint") == line_mark, F.lit(False))
    )
    parsed = _once(
        wrapped,
        passthrough + (["value"] if keep_value else []),
        **{REC: F.when(F.coalesce(single_object, F.lit(False)), F.col("_w"))},
    )
    corrupt = F.col(REC).isNull()
    if strict:
        corrupt = F.when(
            corrupt,
            F.raise_error(F.concat(F.lit("corrupt archive line "), F.col("file_path"), F.lit(":"), F.col("line_no").cast("string"))),
        ).otherwise(F.lit(False))
    out_cols = passthrough + (["value"] if keep_value else [])
    return parsed.select(
        *out_cols,
        corrupt.alias("corrupt"),
        present(REC, at("delete")).alias("is_delete"),
        get_long(REC, at("id")).alias("post_id"),
        # the object itself is only materialised when a caller selects it
        F.try_variant_get(REC, "$[0]", "variant").alias("record"),
        REC,
    )


def filter_present(records: DataFrame, paths: Sequence[str], non_null: bool = False) -> DataFrame:
    """Keep records in which every dotted path is present.

    Presence walks objects only: a null or non-object parent means absent. A
    present key with a JSON null value passes unless ``non_null`` is set.
    Corrupt lines never pass.
    """
    cond = F.col(REC).isNotNull()
    for p in paths:
        n = node(REC, at(p))
        cond = cond & n.isNotNull()
        if non_null:
            cond = cond & ~F.is_variant_null(n)
    return records.filter(cond)


def time_string(rec: Column | str = REC) -> Column:
    """The top-level ``timestamp_ms`` when it is a string."""
    return get_string(rec, at("timestamp_ms"))


def raw_time(rec: Column | str = REC) -> Column:
    """``timestamp_ms``, or ``delete.timestamp_ms`` of a delete notice, when a string."""
    return F.coalesce(get_string(rec, at("timestamp_ms")), get_string(rec, at("delete.timestamp_ms")))


def is_complete_post(rec: Column | str = REC) -> Column:
    """User id, time and text present, and a time whose first ten characters are digits."""
    r = F.col(rec) if isinstance(rec, str) else rec
    return (
        r.isNotNull()
        & present(r, at("user.id"))
        & present(r, at("text"))
        & has_usable_time(time_string(r))
    )


def complete_posts(records: DataFrame) -> DataFrame:
    """Keep complete posts: ``user.id``, ``timestamp_ms`` and ``text`` present, usable time.

    Values may be null. Reposts stay; delete notices have none of these keys and
    drop out (they never remove the post they name).
    """
    return records.filter(is_complete_post(REC))


def post_doc_columns(day_format: str | None = None, day_col: str = "ttimes", with_post_id: bool = True) -> list[Column]:
    """Document columns of a complete-post record."""
    ts = time_string(REC)
    day = utc_day(ts)
    if day_format is not None:
        if day_format != "MM/dd/yyyy":
            day = F.date_format(day, day_format)
        else:
            day = format_day_us(day)
    cols = [
        get_long(REC, at("user.id")).alias("usr_id"),
        get_string(REC, at("text")).alias("ttext"),
        day.alias(day_col),
        F.col("post_id"),
        millis_or_null(ts).alias("ts_ms"),
    ]
    return cols if with_post_id else cols[:3] + cols[4:]


def post_docs(records: DataFrame, day_format: str | None = None, day_col: str = "ttimes", keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """Project complete posts to documents.

    ``usr_id`` = ``user.id``, ``ttext`` = ``text`` (nulls stay null), ``ttimes`` =
    UTC day of the time's first ten digits, ``post_id`` = top-level id and
    ``ts_ms`` = the whole time string as a number when it is all digits.
    ``day_format='MM/dd/yyyy'`` gives the older string form of the day.

    The few record fields needed are extracted once per line behind a
    generator, so the completeness test and the projection share them.
    """
    keep = [c for c in keep if c in records.columns]
    fields = _once(
        records.filter(F.col(REC).isNotNull()),
        keep + ["post_id"],
        usr_id=get_long(REC, at("user.id")),
        _has_user=present(REC, at("user.id")),
        ttext=get_string(REC, at("text")),
        _has_text=present(REC, at("text")),
        _ts=time_string(REC),
    )
    complete = fields.filter(F.col("_has_user") & F.col("_has_text") & has_usable_time("_ts"))
    day = utc_day("_ts")
    if day_format == "MM/dd/yyyy":
        day = format_day_us(day)
    elif day_format is not None:
        day = F.date_format(day, day_format)
    return complete.select(*keep, "usr_id", "ttext", day.alias(day_col), "post_id", millis_or_null("_ts").alias("ts_ms"))


def fallback_docs(records: DataFrame, raw_time: bool = False) -> DataFrame:
    """One document per record with a ``user.id`` key.

    ``ttext`` is ``''`` when the record has no ``created_at`` key, even if it
    has a text; otherwise the text value, null when absent or null. With
    ``raw_time`` the raw ``timestamp_ms`` string is added as ``time`` for
    records with ``created_at``.
    """
    has_created = present(REC, at("created_at"))
    cols = [
        "file_path",
        "line_no",
        get_long(REC, at("user.id")).alias("usr_id"),
        F.when(has_created, get_string(REC, at("text"))).otherwise(F.lit("")).alias("ttext"),
    ]
    if raw_time:
        cols.append(F.when(has_created, time_string(REC)).alias("time"))
    return records.filter(F.col(REC).isNotNull() & present(REC, at("user.id"))).select(*cols)


_DOC_STRUCT = "struct<usr_id:bigint,ttext:string,ttimes:string>"


def key_by_user(records: DataFrame) -> DataFrame:
    """Key every record by user.

    A complete post gives ``user_key`` = its user id in decimal (null when the
    id is null) and a one-element list of ``(usr_id, ttext, ttimes)`` with the
    day written ``MM/dd/yyyy``. Every other record gives the key ``'000'`` and
    an empty list. Corrupt lines give no row.
    """
    ok = is_complete_post(REC)
    uid = get_long(REC, at("user.id"))
    doc = F.struct(
        uid.alias("usr_id"),
        get_string(REC, at("text")).alias("ttext"),
        format_day_us(utc_day(time_string(REC))).alias("ttimes"),
    )
    return records.filter(F.col(REC).isNotNull()).select(
        "file_path",
        "line_no",
        F.when(ok, uid.cast("string")).otherwise(F.lit(REJECT_KEY)).alias("user_key"),
        F.when(ok, F.array(doc)).otherwise(F.array().cast(f"array<{_DOC_STRUCT}>")).alias("docs"),
    )


def is_repost_edge(rec: Column | str = REC) -> Column:
    """Both user ids present (null values allowed) and a usable time; no text needed."""
    r = F.col(rec) if isinstance(rec, str) else rec
    return (
        r.isNotNull()
        & present(r, at("user.id"))
        & present(r, at("retweeted_status.user.id"))
        & has_usable_time(time_string(r))
    )


def retweet_edges(records: DataFrame, with_day: bool = False) -> DataFrame:
    """One ``(author_id, retweeter_id)`` edge per repost.

    ``author_id`` is the original post's *user* id, ``retweeter_id`` the
    reposting user. Repeated lines and self-reposts stay as separate edges.
    ``with_day`` adds the UTC ``day`` of the repost's time.
    """
    cols = [
        "file_path",
        "line_no",
        get_long(REC, at("retweeted_status.user.id")).alias("author_id"),
        get_long(REC, at("user.id")).alias("retweeter_id"),
    ]
    if with_day:
        cols.append(utc_day(time_string(REC)).alias("day"))
    return records.filter(is_repost_edge(REC)).select(*cols)


def project_geo(records: DataFrame) -> DataFrame:
    """The ``geo`` point of every record that has both a ``created_at`` and a ``geo`` key."""
    return records.filter(
        F.col(REC).isNotNull() & present(REC, at("created_at")) & present(REC, at("geo"))
    ).select("file_path", "line_no", get_geo(REC, at("geo")).alias("geo"))


def project_coordinates(records: DataFrame) -> DataFrame:
    """Point arrays under ``coordinates`` and ``geo`` and the place's bounding polygon.

    ``point`` is (longitude, latitude), ``geo_point`` (latitude, longitude) and
    ``bbox`` the polygon rings, each in source order. Rows with all three null
    are dropped.
    """
    out = records.filter(F.col(REC).isNotNull()).select(
        "file_path",
        "line_no",
        get_numbers(REC, at("coordinates.coordinates")).alias("point"),
        get_numbers(REC, at("geo.coordinates")).alias("geo_point"),
        get_numbers(REC, at("place.bounding_box.coordinates"), 3).alias("bbox"),
    )
    return out.filter(F.col("point").isNotNull() | F.col("geo_point").isNotNull() | F.col("bbox").isNotNull())


def project_post_fields(records: DataFrame) -> DataFrame:
    """Post id, user id, raw time string and text of records with a ``created_at`` key."""
    return records.filter(F.col(REC).isNotNull() & present(REC, at("created_at"))).select(
        "file_path",
        "line_no",
        F.col("post_id"),
        get_long(REC, at("user.id")).alias("usr_id"),
        time_string(REC).alias("timestamp_ms"),
        get_string(REC, at("text")).alias("text"),
    )


def select_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only the named columns; an unknown name raises an analysis error."""
    return df.select(*[F.col(c) for c in columns])


def preview_ids(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` smallest post ids, ascending with nulls last (delete notices and broken lines are null)."""
    return records.select(F.col("post_id").alias("id")).orderBy(F.asc_nulls_last("id")).limit(n)


def bad_line_reason(rec: Column | str = REC) -> Column:
    """Why a line cannot be ingested, or null for complete posts and delete notices.

    The first that applies of ``corrupt``, ``no_user``, ``no_time``, ``no_text``.
    """
    r = F.col(rec) if isinstance(rec, str) else rec
    return (
        F.when(r.isNull(), F.lit("corrupt"))
        .when(is_complete_post(r), F.lit(None))
        .when(present(r, at("delete")), F.lit(None))
        .when(~present(r, at("user.id")), F.lit("no_user"))
        .when(~has_usable_time(time_string(r)), F.lit("no_time"))
        .when(~present(r, at("text")), F.lit("no_text"))
    )


def deleted_post_ids(records: DataFrame) -> DataFrame:
    """Post ids named by delete notices (``delete.status.id``), whatever their time or file."""
    return records.filter(F.col("is_delete")).select(get_long(REC, at("delete.status.id")).alias("post_id")).filter(
        F.col("post_id").isNotNull()
    )


def scan_posts_typed(records: DataFrame) -> DataFrame:
    """Records projected to the declared post schema, with presence kept apart from null.

    Scalars of another JSON type than their column (or integers beyond 64
    bits) are null, never an error. ``has_user_id``, ``has_time`` and
    ``has_text`` tell whether the key exists, even with a null value.
    """
    return records.filter(F.col(REC).isNotNull()).select(
        "file_path",
        "line_no",
        F.col("post_id").alias("id"),
        get_string(REC, at("created_at")).alias("created_at"),
        get_long(REC, at("user.id")).alias("user_id"),
        get_string(REC, at("timestamp_ms")).alias("timestamp_ms"),
        get_string(REC, at("text")).alias("text"),
        get_long(REC, at("retweeted_status.user.id")).alias("author_id"),
        get_geo(REC, at("geo")).alias("geo"),
        get_geo(REC, at("coordinates")).alias("coordinates"),
        get_numbers(REC, at("place.bounding_box.coordinates"), 3).alias("bbox"),
        get_long(REC, at("delete.status.id")).alias("deleted_id"),
        get_long(REC, at("delete.status.user_id")).alias("deleted_user_id"),
        present(REC, at("user.id")).alias("has_user_id"),
        present(REC, at("timestamp_ms")).alias("has_time"),
        present(REC, at("text")).alias("has_text"),
    )
