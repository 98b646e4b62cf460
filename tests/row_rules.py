"""Plain-Python statements of the cleaning and click rules, row by row.

The tests compare the Spark jobs with these straightforward versions on
small inputs; they are deliberately naive and share no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

UTC = dt.timezone.utc


def parse_signup(s):
    if s is None:
        return None
    t = s.strip(" ")
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?", t)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(x) if x else 0 for x in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, se, tzinfo=UTC)
    except ValueError:
        return None


def parse_dec(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", t):
        return None
    v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(v) >= Decimal(10) ** 16:
        return None
    return v


def parse_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?\d+", t):
        return None
    v = int(t)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


SPECS = {
    "shop_users": ("user_id", [("user_id", None), ("signup_date", parse_signup), ("country", None)]),
    "shop_products": ("product_id", [("product_id", None), ("category", None), ("price", parse_dec)]),
    "shop_orders": ("order_id", [("order_id", None), ("user_id", None), ("product_id", None),
                                 ("quantity", parse_int), ("total_amount", parse_dec)]),
}


def clean(rows, table):
    """rows: list of dicts of raw text.  Returns (clean rows, rejects)."""
    key, fields = SPECS[table]
    typed, rejects = [], []
    for r in rows:
        if any(r[f] is None for f, _ in fields):
            rejects.append((table, r["snapshot_date"], r[key], "null_field"))
            continue
        t = {f: (p(r[f]) if p else r[f]) for f, p in fields}
        if any(v is None for v in t.values()):
            rejects.append((table, r["snapshot_date"], r[key], "bad_value"))
            continue
        t["snapshot_date"] = r["snapshot_date"]
        typed.append(t)
    groups = defaultdict(list)
    for t in typed:
        groups[(t["snapshot_date"], t[key])].append(t)
    out = []
    for (day, k), rs in groups.items():
        versions = {tuple(sorted(r.items())) for r in rs}
        if len(versions) == 1:
            out.append(rs[0])
        else:
            rejects.extend((table, day, k, "key_conflict") for _ in rs)
    return out, rejects


EVENT_RE = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")


def parse_event_time(s):
    if not isinstance(s, str) or not EVENT_RE.fullmatch(s):
        return None
    t = s.replace(" ", "T", 1)
    if t.endswith("Z"):
        t = t[:-1] + "+00:00"
    try:
        v = dt.datetime.fromisoformat(t)
    except ValueError:
        return None
    if v.tzinfo is None:
        v = v.replace(tzinfo=UTC)
    return v.astimezone(UTC)


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def parse_payload(value: bytes | None):
    """(valid_json, eventid, userid, url, event_timestamp, action)."""
    if value is None:
        return (False, None, None, None, None, None)
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return (False, None, None, None, None, None)
    if not isinstance(obj, dict):
        return (False, None, None, None, None, None)
    return (True, _text(obj.get("eventid")), _text(obj.get("userid")), _text(obj.get("url")),
            parse_event_time(obj.get("timestamp")), _text(obj.get("action")))


def page_views(events, key="url", seconds=60):
    c = Counter()
    for e in events:
        ts = e["event_timestamp"]
        if ts is None:
            continue
        epoch = int(ts.timestamp())
        start = dt.datetime.fromtimestamp(epoch - epoch % seconds, UTC)
        c[(start, e[key])] += 1
    return c
