"""Feed jobs over whole tables against a plain-Python reading of the gateway rules."""

import json

import pytest

from editpulse.plans import panels

INT_FIELDS = {"id", "namespace", "timestamp", "log_id"}
BOOL_FIELDS = {"bot", "minor", "patrolled"}
STRUCT_FIELDS = {"length", "revision", "meta"}
STRING_FIELDS = {"type", "title", "comment", "parsedcomment", "user", "server_url", "server_name",
                 "server_script_path", "wiki", "log_type", "log_action", "log_action_comment"}
META_INT = {"partition", "offset"}
META_STR = {"uri", "request_id", "id", "dt", "domain", "stream", "topic"}


INT32_FIELDS = {"namespace", "partition"}
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def is_int(v, bits=64):
    if v is None:
        return True
    if not isinstance(v, int) or isinstance(v, bool):
        return False
    lim = 2 ** (bits - 1)
    return -lim <= v < lim


def is_scalar(v):
    return v is None or isinstance(v, (str, int, float, bool))


def accepted(payload):
    try:
        obj, _ = json.JSONDecoder().raw_decode(payload.lstrip())
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    for k, v in obj.items():
        if k in INT_FIELDS and not is_int(v, 32 if k in INT32_FIELDS else 64):
            return None
        if k in BOOL_FIELDS and not (v is None or isinstance(v, bool)):
            return None
        if k in STRING_FIELDS and not is_scalar(v):
            return None
        if k in ("length", "revision"):
            if not (v is None or (isinstance(v, dict) and all(is_int(v.get(s)) for s in ("old", "new")))):
                return None
        if k == "meta":
            if v is None:
                continue
            if not isinstance(v, dict):
                return None
            if any(not is_int(v.get(f), 32 if f in INT32_FIELDS else 64) for f in META_INT) or any(
                not is_scalar(v.get(f)) for f in META_STR
            ):
                return None
    return obj


def test_pivot_matches_top_domains(spark, sf001):
    top = {r.domain: r.total for r in panels.most_edited_domains(spark, sf001).collect()}
    row = panels.pivot_domains(spark, sf001).first().asDict()
    assert row == top


STRING_DEFAULT = {"type", "title", "comment", "parsedcomment", "user", "server_url", "server_name",
                  "server_script_path", "wiki", "log_action"}
KEEP_NULL = {"id", "log_id", "log_type", "log_action_comment", "log_params"}


def as_text(v):
    """A scalar given for a string field keeps its JSON text."""
    return v if v is None or isinstance(v, str) else json.dumps(v)


def expected_message(obj):
    """The gateway's message for an accepted object: all 23 fields, defaults filled."""
    out = {}
    for k in ["id", "type", "title", "namespace", "comment", "parsedcomment", "timestamp", "user", "bot",
              "server_url", "server_name", "server_script_path", "wiki", "minor", "patrolled", "length",
              "revision", "log_id", "log_type", "log_action", "log_params", "log_action_comment", "meta"]:
        v = obj.get(k)
        if k in ("length", "revision"):
            v = v or {}
            out[k] = {"old": v.get("old"), "new": v.get("new")}
        elif k == "meta":
            v = v or {}
            out[k] = {f: ("" if v.get(f) is None else as_text(v.get(f))) for f in ["uri", "request_id", "id", "dt", "domain", "stream", "topic"]}
            out[k]["partition"] = v.get("partition") or 0
            out[k]["offset"] = v.get("offset") or 0
        elif k in KEEP_NULL:
            out[k] = as_text(v) if k in ("log_type", "log_action_comment") else v
        elif k in STRING_DEFAULT:
            out[k] = "" if v is None else as_text(v)
        elif k in BOOL_FIELDS:
            out[k] = bool(v)
        else:
            out[k] = v or 0
    return out
