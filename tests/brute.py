"""Plain-Python versions of the reports, computed row by row from the raw tables, to check the Spark plans."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

EPOCH = dt.date(1970, 1, 1)


def envelope(data: bytes | None):
    if data is None:
        return None
    try:
        doc = json.loads(bytes(data).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return doc if isinstance(doc, dict) else None


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def attr(env, image, name, tag="S"):
    img = _get(env, "dynamodb", image)
    holder = img.get(name) if isinstance(img, dict) else None
    if not isinstance(holder, dict):
        return None
    v = holder.get(tag)
    if tag == "BOOL":
        return v if isinstance(v, bool) else None
    if isinstance(v, (dict, list)):
        return as_text(v)
    return as_text(v)


def number(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?(NaN|Infinity|inf)", t):
        return None
    try:
        return float(t)
    except ValueError:
        return None


def epoch_ms_date(text):
    v = number(text)
    if v is None or math.isnan(v) or math.isinf(v):
        return None
    day = math.floor(v / 86_400_000)
    if day < -719_162 or day > 2_932_896:
        return None
    return EPOCH + dt.timedelta(days=day)


def epoch_ms_long(text):
    if text is None:
        return None
    t = text.strip()
    if re.fullmatch(r"[+-]?\d+", t):
        n = int(t)
        return n if -(2**63) <= n < 2**63 else None
    v = number(text)
    if v is None or math.isnan(v) or math.isinf(v) or abs(v) >= 9.2e18:
        return None
    return math.floor(v)


def day_keys(d):
    if d is None:
        return (None, None, None)
    return (d.year, f"{d.month:02d}", f"{d.day:02d}")


def log_line(payload):
    if payload is None:
        return None
    return bytes(payload).decode("utf-8", errors="replace").replace("\n", "").replace("\t", "")


def log_field(line, key):
    if line is None:
        return None
    i = line.find(key + "(")
    if i < 0:
        return ""
    rest = line[i + len(key) + 1 :]
    j = rest.find(")")
    if j < 0:
        return ""
    v = rest[:j]
    return "" if "\r" in v else v


def text_date(t):
    if t is None:
        return None
    t = t.strip()
    m = re.fullmatch(r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[T ].*)?)?)?", t, flags=re.S)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return None


def is_entry_request(line):
    return log_field(line, "request_path") is not None and log_field(line, "request_path").startswith("/launch/entries") and log_field(line, "request_method") == "POST"


def body(line):
    try:
        doc = json.loads(log_field(line, "request_body"))
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None
