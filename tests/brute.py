"""Plain-Python statement of what the archive jobs return, used to check the Spark results.

Everything here runs row by row on small tables read with pyarrow; it is the
slow, obvious statement of what each job returns.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import regex

TOKEN_RE = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*")
MISSING = object()


class _Duplicate(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate()
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def parse(value):
    """The record of a line, or None when the line is not exactly one JSON object."""
    if value is None:
        return None
    try:
        r = json.loads(value, object_pairs_hook=_pairs, parse_constant=_no_constant)
    except (ValueError, _Duplicate, RecursionError):
        return None
    return r if isinstance(r, dict) else None


def get(rec, path):
    cur = rec
    for p in path.split("."):
        if not isinstance(cur, dict) or p not in cur:
            return MISSING
        cur = cur[p]
    return cur


def present(rec, path):
    return get(rec, path) is not MISSING


def as_long(x):
    if isinstance(x, bool) or not isinstance(x, int):
        return None
    return x if -(2**63) <= x < 2**63 else None


def as_str(x):
    return x if isinstance(x, str) else None


def usable_time(ts):
    return isinstance(ts, str) and len(ts) >= 10 and all("0" <= c <= "9" for c in ts[:10])


def day_of(ts):
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(ts[:10]) // 86400)


def millis(ts):
    if isinstance(ts, str) and ts and all("0" <= c <= "9" for c in ts):
        v = int(ts)
        return v if v < 2**63 else None
    return None


def is_complete(rec):
    return rec is not None and present(rec, "user.id") and present(rec, "text") and usable_time(get(rec, "timestamp_ms"))


def tokens(text):
    if text is None:
        return None
    return TOKEN_RE.findall(text.lower())


def read_lines(data_dir):
    t = pq.read_table(os.path.join(data_dir, "feed_lines.parquet"), columns=["file_path", "line_no", "value"])
    return t.to_pylist()


def read_table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def records(data_dir):
    """(file_path, line_no, record-or-None, raw line) for every line."""
    return [(r["file_path"], r["line_no"], parse(r["value"]), r["value"]) for r in read_lines(data_dir)]


def docs(data_dir):
    out = []
    for fp, ln, rec, _ in records(data_dir):
        if is_complete(rec):
            ts = get(rec, "timestamp_ms")
            out.append(
                dict(
                    file_path=fp, line_no=ln, usr_id=as_long(get(rec, "user.id")), ttext=as_str(get(rec, "text")),
                    ttimes=day_of(ts), post_id=as_long(get(rec, "id")), ts_ms=millis(ts),
                )
            )
    return out


def edges(data_dir):
    out = []
    for fp, ln, rec, _ in records(data_dir):
        if rec is not None and present(rec, "user.id") and present(rec, "retweeted_status.user.id") and usable_time(get(rec, "timestamp_ms")):
            out.append(dict(file_path=fp, line_no=ln, author_id=as_long(get(rec, "retweeted_status.user.id")),
                            retweeter_id=as_long(get(rec, "user.id")), day=day_of(get(rec, "timestamp_ms"))))
    return out


def nulls_last(*vals):
    return tuple((v is None, v if v is not None else 0) for v in vals)
