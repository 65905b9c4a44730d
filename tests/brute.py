"""Plain-Python versions of the jobs, used as test oracles.

They read the Parquet tables with pyarrow and follow each job's rules row by
row, with no Spark involved, so a Spark plan can be checked against an
independent, obviously-correct implementation on small inputs.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\Z")


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def split_drop_trailing(s, sep):
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    if s == "":
        return [""]
    return parts


def words_of(v):
    return split_drop_trailing(v.lower(), " ")


def word_count(folder):
    c = collections.Counter()
    for r in rows(folder, "text_lines"):
        if r["value"] is not None:
            c.update(words_of(r["value"]))
    return dict(c)


# colour votes ---------------------------------------------------------------------------

def line_votes(folder, allowed=("green", "blue", "red"), cut=None):
    out = []
    for r in sorted(rows(folder, "vote_lines"), key=lambda r: r["seq"]):
        if cut is not None and r["ts"] > cut:
            continue
        v = r["value"]
        if v is None or "," not in v:
            continue
        p = split_drop_trailing(v, ",")
        if len(p) < 2:
            continue
        user, colour = p[0].lower(), p[1].lower()
        if colour in allowed:
            out.append((r["seq"], user, colour, r["ts"]))
    return out


def keyed_votes(folder, allowed=("green", "blue", "red", "black", "yellow"), cut=None):
    out = []
    for r in sorted(rows(folder, "keyed_votes"), key=lambda r: r["seq"]):
        if r["key"] is None or r["value"] is None:
            continue
        if cut is not None and r["ts"] > cut:
            continue
        colour = r["value"].lower()
        if colour in allowed:
            out.append((r["seq"], r["key"], colour, r["ts"]))
    return out


def colour_counts(kept):
    current = {}
    counts = collections.Counter()
    for _, user, colour, _ts in kept:
        if user in current:
            counts[current[user]] -= 1
        current[user] = colour
        counts[colour] += 1
    return dict(counts)


def colour_changelog(kept):
    current = {}
    counts = collections.Counter()
    out = []
    for seq, user, colour, _ts in kept:
        if user in current:
            old = current[user]
            counts[old] -= 1
            out.append((seq, 0, old, counts[old]))
        current[user] = colour
        counts[colour] += 1
        out.append((seq, 1, colour, counts[colour]))
    return out


# transactions ---------------------------------------------------------------------------

def parse_txn(value):
    """(reason, name, amount, time) for a non-null value."""
    try:
        s = bytes(value).decode("utf-8")
        j = json.loads(s)
    except Exception:
        return ("malformed", None, None, None)
    if not isinstance(j, dict):
        return ("malformed", None, None, None)
    a = j.get("amount")
    if "amount" not in j or a is None or isinstance(a, bool) or not isinstance(a, int):
        return ("bad_amount", None, None, None)
    t = None
    if "time" in j and j["time"] is not None:
        tv = j["time"]
        if not isinstance(tv, str) or not ISO.match(tv):
            return ("bad_time", None, None, None)
        t = parse_instant(tv)
        if t is None:
            return ("bad_time", None, None, None)
    name = j.get("name") if isinstance(j.get("name"), str) else None
    return (None, name, a, t)


def parse_instant(s):
    m = re.match(r"^(.*T[0-9:]{8})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$", s)
    frac = (m.group(2) or ".0")[1:]
    frac = (frac + "000000")[:6]
    tz = "+00:00" if m.group(3) == "Z" else m.group(3)
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)}.{frac}{tz}").astimezone(UTC)
    except ValueError:
        return None


def distinct_positions(rs, cols=("topic", "partition", "offset")):
    seen = {}
    for r in rs:
        seen.setdefault(tuple(r[c] for c in cols), r)
    return list(seen.values())


def sends(folder, ts_cut=None):
    """First appearance (lowest partition, offset) of each producer send,
    among records with timestamp at or before ``ts_cut`` when given."""
    best = {}
    for r in rows(folder, "txn_log"):
        if ts_cut is not None and r["timestamp"] > ts_cut:
            continue
        k = (r["producer_id"], r["producer_seq"])
        if k not in best or (r["partition"], r["offset"]) < (best[k]["partition"], best[k]["offset"]):
            best[k] = r
    return list(best.values())


def balances(recs):
    acc = {}
    for r in recs:
        if r["key"] is None or r["value"] is None:
            continue
        reason, _n, amount, t = parse_txn(r["value"])
        if reason:
            continue
        name = bytes(r["key"]).decode("utf-8")
        c, b, tm = acc.get(name, (0, 0, None))
        tm = t if tm is None else (tm if t is None else max(tm, t))
        acc[name] = (c + 1, b + amount, tm)
    return acc


# invoices -------------------------------------------------------------------------------

def invoice_route(r):
    dtp = r["delivery_type"]
    if dtp is None:
        return "invalid"
    if dtp == "HOME-DELIVERY":
        a = r["delivery_address"]
        if a is None or a["contact_number"] is None or a["contact_number"] == "":
            return "invalid"
    return "valid"


def first_invoices(folder):
    best = {}
    for r in rows(folder, "pos_invoices"):
        k = r["invoice_number"]
        o = (r["timestamp"], r["source_topic"], r["partition"], r["offset"])
        if k not in best or o < best[k][0]:
            best[k] = (o, r)
    return [v[1] for v in sorted(best.values(), key=lambda x: x[0])]


# files ----------------------------------------------------------------------------------

def file_lines(content):
    if content == "":
        return []
    parts = re.split(r"\r\n|\r|\n", content)
    if re.search(r"(\r\n|\r|\n)\Z", content):
        parts = parts[:-1]
    return parts
