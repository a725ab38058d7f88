"""A plain-Python model of what each job returns, computed row by row.

Slow and single-machine on purpose: it restates each job's definition without Spark, so the
Spark jobs can be compared against it on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

APP = ["LogDate", "LogLevel", "LogMessage", "LogProcessId", "LogMachineName", "LogUser", "LogAppUser",
       "LogDomaine", "LogOperation", "LogType", "LogGuid"]


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def lines(text):
    if text is None:
        return []
    body = text.rstrip("\n")
    if text != "" and body == "":
        return []
    return body.split("\n")


def fields(line):
    return line.replace("[|]", "$").rstrip("$").split("$")


def micros(ts) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def hour(ts):
    ts = ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return micros(ts.replace(minute=0, second=0, microsecond=0))


def topic_lines(recs, topics=None):
    for r in recs:
        if topics is not None and r["topic"] not in topics:
            continue
        for pos, line in enumerate(lines(dec(r["value"]))):
            yield r, pos, line


def distinct_records(recs):
    seen = {}
    for r in recs:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return seen


def valid_log_records(recs):
    out = []
    for r, pos, line in topic_lines(recs):
        f = fields(line)
        if len(f) == 7:
            out.append((r["topic"], r["partition"], r["offset"], pos, *f))
    return out


def null_padded_log_records(recs):
    out = []
    for r, pos, line in topic_lines(recs):
        f = fields(line)
        out.append((r["topic"], r["partition"], r["offset"], pos, *(f if len(f) == 7 else [None] * 7)))
    return out


def payload_lines(recs):
    return [(r["topic"], r["partition"], r["offset"], pos, line) for r, pos, line in topic_lines(recs)]


def malformed_line_counts(recs):
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for r in recs:
        a = acc[r["topic"]]
        a[0] += 1
        a[1] += r["value"] is None
        for line in lines(dec(r["value"])):
            a[2] += 1
            a[3] += len(fields(line)) == 7
    return [(t, a[0], a[1], a[2], a[3], a[2] - a[3]) for t, a in acc.items()]


def quarantine_malformed_lines(recs):
    out = []
    for r, pos, line in topic_lines(recs):
        n = len(fields(line))
        if n != 7:
            out.append((r["topic"], r["partition"], r["offset"], pos, line, n))
    return out


def row_key_collisions(recs):
    tuples = defaultdict(set)
    count = Counter()
    for _, _, line in topic_lines(recs):
        f = fields(line)
        if len(f) == 7:
            k = "row-" + "-".join(f)
            tuples[k].add(tuple(f))
            count[k] += 1
    return [(k, len(t), count[k]) for k, t in tuples.items() if len(t) >= 2]


def record_trace_lines(recs):
    out = []
    for r in recs:
        k, v = dec(r["key"]), dec(r["value"])
        out.append((r["topic"], r["partition"], f"offset = {r['offset']}, key = {'null' if k is None else k}, value = {'null' if v is None else v}"))
    return out


def partition_offset_ranges(recs):
    g = defaultdict(list)
    for r in recs:
        g[(r["topic"], r["partition"])].append(r)
    out = []
    for (t, p), rs in g.items():
        offs = {r["offset"] for r in rs}
        ts = [micros(r["timestamp"]) for r in rs]
        out.append((t, p, len(offs), min(offs), max(offs), max(offs) + 1, min(ts), max(ts)))
    return out


def partition_offset_gaps(recs):
    g = defaultdict(set)
    for r in recs:
        g[(r["topic"], r["partition"])].add(r["offset"])
    out = []
    for (t, p), offs in g.items():
        s = sorted(offs)
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                out.append((t, p, a + 1, b - 1, b - a - 1))
    return out


def latest_offset_commits(commits):
    best = {}
    for c in commits:
        k = (c["group_id"], c["topic"], c["partition"])
        v = (micros(c["commit_ts"]), c["committed_offset"])
        if k not in best or v > best[k]:
            best[k] = v
    return [(*k, v[1], v[0]) for k, v in best.items()]


def consumer_lag(routes, specs, commits, recs):
    parts = {s["topic"]: s["partitions"] for s in specs}
    latest = {k[:3]: k[3] for k in latest_offset_commits(commits)}
    offs = defaultdict(set)
    for r in recs:
        offs[(r["topic"], r["partition"])].add(r["offset"])
    out = []
    for rt in routes:
        if rt["mode"] not in (0, 1, 2, 3):
            continue
        for t in rt["topics"]:
            for p in range(parts[t]):
                c = latest.get((rt["group_id"], t, p))
                o = offs.get((t, p), set())
                end = max(o) + 1 if o else None
                if c is not None:
                    pending = sum(1 for x in o if x >= c)
                else:
                    pending = len(o) if rt["start_earliest"] else 0
                out.append((rt["group_id"], t, p, c, end, pending))
    return out


def out_of_order_records(recs):
    g = defaultdict(dict)
    for r in recs:
        g[(r["topic"], r["partition"])][r["offset"]] = micros(r["timestamp"])
    out = []
    for (t, p), m in g.items():
        best = None
        for o in sorted(m):
            ts = m[o]
            if best is not None and best > ts:
                out.append((t, p, o, ts, best - ts))
            best = ts if best is None else max(best, ts)
    return out


def resent_messages(recs):
    d = distinct_records(r for r in recs if r["value"] is not None)
    groups = defaultdict(list)
    for (t, p, o), r in d.items():
        key = None if r["key"] is None else bytes(r["key"])
        groups[(t, p, key, bytes(r["value"]))].append(o)
    out = []
    for (t, p, _, _), offs in groups.items():
        first = min(offs)
        for o in offs:
            if o > first:
                out.append((t, p, o, first, len(offs)))
    return out


def partition_load(recs):
    d = distinct_records(recs)
    g = defaultdict(Counter)
    n = Counter()
    for (t, p, _), r in d.items():
        n[(t, p)] += 1
        if r["key"] is not None:
            g[(t, p)][bytes(r["key"])] += 1
    out = []
    for tp, total in n.items():
        keys = g[tp]
        keyed = sum(keys.values())
        if keys:
            top = sorted(keys.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            out.append((*tp, total, keyed, len(keys), top[0].decode("utf-8", "replace"), top[1] / total))
        else:
            out.append((*tp, total, 0, 0, None, 0.0))
    return out


def bad_sequences(b: bytes) -> int:
    text = b.decode("utf-8", "replace")
    return text.count("�") - b.count(b"\xef\xbf\xbd")


def invalid_utf8_records(recs):
    out = set()
    for (t, p, o), r in distinct_records(recs).items():
        for f in ("key", "value"):
            b = r[f]
            if b is None:
                continue
            try:
                bytes(b).decode("utf-8")
            except UnicodeDecodeError:
                out.add((t, p, o, f, bad_sequences(bytes(b))))
    return list(out)


def topic_hourly_volume(recs):
    acc = defaultdict(lambda: [0, 0, 0, 0])
    for (t, _, _), r in distinct_records(recs).items():
        a = acc[(t, hour(r["timestamp"]))]
        a[0] += 1
        a[1] += r["value"] is None
        a[2] += len(r["key"] or b"") + len(r["value"] or b"")
        a[3] = max(a[3], len(r["value"] or b""))
    return [(*k, *v) for k, v in acc.items()]


def replay_dedup_records(recs):
    return [(t, p, o, r["key"], r["value"], micros(r["timestamp"]), r["timestampType"]) for (t, p, o), r in distinct_records(recs).items()]


def current_cells(cells):
    best = {}
    for c in cells:
        k = (c["row_key"], c["family"], c["qualifier"])
        if k not in best or c["ts_ms"] > best[k]["ts_ms"]:
            best[k] = c
    return best


def keyed_compaction(cells):
    return [(*k, c["value"], c["ts_ms"]) for k, c in current_cells(cells).items()]


def scan_keyed_rows(cells, with_time=True):
    rows_ = defaultdict(list)
    for (rk, f, q), c in current_cells(cells).items():
        rows_[rk].append((f, q, c["value"], c["ts_ms"]) if with_time else (f, q, c["value"]))
    return [(rk, sorted(cs, key=lambda x: (x[0].encode(), x[1].encode()))) for rk, cs in sorted(rows_.items(), key=lambda kv: kv[0].encode())]


def keyed_rows_wide(cells):
    out = {}
    for (rk, f, q), c in current_cells(cells).items():
        if f != "cf":
            continue
        row = out.setdefault(rk, [None] * 7)
        if q in [f"LogC{i}" for i in range(7)]:
            row[int(q[4:])] = c["value"]
    return [(rk, *v) for rk, v in out.items()]


def latest_column_value(cells, family="cf", qualifier="LogC3"):
    cur = current_cells(cells)
    keys = {c["row_key"] for c in cells}
    return [(rk, cur[(rk, family, qualifier)]["value"] if (rk, family, qualifier) in cur else None) for rk in keys]


def stale_cell_versions(cells):
    versions = defaultdict(dict)
    for c in cells:
        versions[(c["row_key"], c["family"], c["qualifier"])][c["ts_ms"]] = c["value"]
    acc = defaultdict(lambda: [0, 0, 0])
    for (rk, _, _), vs in versions.items():
        top = max(vs)
        a = acc[rk]
        a[1] += 1
        for ts, v in vs.items():
            if ts < top:
                a[0] += 1
                a[2] += len(v.encode("utf-8"))
    return [(rk, *a) for rk, a in acc.items() if a[0] > 0]


def render_keyed_rows_summary(cells):
    out = []
    for rk, cs in scan_keyed_rows(cells):
        parts = [f"{rk}/{f}:{q}/{ts}/Put/vlen={len(v.encode('utf-8'))}/seqid=0" for f, q, v, ts in cs]
        out.append((rk, "keyvalues={" + ", ".join(parts) + "}"))
    return out


def keyed_json(cells):
    return {rk: {"row_key": rk, "cells": {f"{f}:{q}": v for f, q, v in cs}} for rk, cs in scan_keyed_rows(cells, with_time=False)}


def line_fields(log):
    out = []
    for r in log:
        f = fields(r["value"])
        for i, x in enumerate(f):
            out.append((r["path"], r["line_no"], i, x, len(f)))
    return out


def row_keys(log):
    return [(r["path"], r["line_no"], "row-" + "-".join(fields(r["value"]))) for r in log if len(fields(r["value"])) == 7]


def record_cells(log):
    out = []
    for r in log:
        f = fields(r["value"])
        if len(f) == 7:
            for i, x in enumerate(f):
                out.append((r["path"], r["line_no"], "row-" + "-".join(f), "cf", f"LogC{i}", x))
    return out


def log_records(log, padded: bool):
    out = []
    for r in log:
        f = fields(r["value"])
        if len(f) == 7:
            out.append(tuple(f))
        elif padded:
            out.append((None,) * 7)
    return out


def upsert_keyed_records(log):
    state = {}
    for r in sorted(log, key=lambda r: (r["path"].encode(), r["line_no"])):
        f = fields(r["value"])
        if len(f) == 7:
            state["row-" + "-".join(f)] = f
    return [(k, f"LogC{i}", v) for k, f in state.items() for i, v in enumerate(f)]


def backfill_keyed_from_files(cells, log):
    cur = {k: c["value"] for k, c in current_cells(cells).items()}
    for k, q, v in upsert_keyed_records(log):
        cur[(k, "cf", q)] = v
    return [(*k, v) for k, v in cur.items()]


def topic_upsert(recs, topics, key_of):
    best = {}
    for r, pos, line in topic_lines(recs, topics):
        f = fields(line)
        if len(f) != 7:
            continue
        k = key_of(f)
        v = (micros(r["timestamp"]), r["topic"], r["partition"], r["offset"], pos)
        if k not in best or v > best[k][0]:
            best[k] = (v, f)
    return [(k, f"LogC{i}", x) for k, (_, f) in best.items() for i, x in enumerate(f)]


def hourly_incremental_upsert(recs):
    app = [r for r in recs if r["topic"] == "logs.app"]
    per_hour = defaultdict(list)
    for r in app:
        per_hour[hour(r["timestamp"])]
    for r, pos, line in topic_lines(app):
        f = fields(line)
        if len(f) == 7:
            per_hour[hour(r["timestamp"])].append(((micros(r["timestamp"]), r["topic"], r["partition"], r["offset"], pos), "row-" + "-".join(f), f))
    state = {}
    out = []
    for h in sorted(per_hour):
        latest = {}
        for v, k, f in per_hour[h]:
            if k not in latest or v > latest[k][0]:
                latest[k] = (v, f)
        new = sum(1 for k in latest if k not in state)
        changed = sum(1 for k, (_, f) in latest.items() if k in state and state[k] != f)
        for k, (_, f) in latest.items():
            state[k] = f
        out.append((h, new, len(state), changed))
    return out


def warehouse_quality_counts(app):
    tuples = [tuple(r[c] for c in APP) for r in app]
    null_rows = sum(1 for t in tuples if all(v is None for v in t))
    distinct = len(set(tuples))
    null_cells = sum(sum(v is None for v in t) for t in tuples if not all(v is None for v in t))
    return [(len(tuples), null_rows, distinct, len(tuples) - distinct, null_cells)]


def delimited_export_round_trip(app):
    out = []
    for r in app:
        vals = ["" if r[c] is None else r[c] for c in APP]
        line = "[|]".join(vals)
        out.append((line, "\n" not in line and fields(line) == vals))
    return out


def render_table_rows(app):
    return [("[" + ",".join("null" if r[c] is None else r[c] for c in APP) + "]",) for r in app]


def preset11(recs, topics):
    out = []
    for _, _, line in topic_lines(recs, topics):
        f = fields(line)
        out.append(tuple(f) if len(f) == 11 else (None,) * 11)
    return out


def table_export_reingest(app):
    out = []
    for r in app:
        payload = "[|]".join("" if r[c] is None else r[c] for c in APP)
        for line in lines(payload):
            f = fields(line)
            out.append(tuple(f) if len(f) == 11 else (None,) * 11)
    return out


def approx_distinct_exact(recs):
    keys = defaultdict(set)
    for r in recs:
        keys[r["topic"]]
    for r, _, line in topic_lines(recs):
        f = fields(line)
        if len(f) == 7:
            keys[r["topic"]].add("row-" + "-".join(f))
    return {t: len(k) for t, k in keys.items()}


def payload_sizes(recs):
    sizes = defaultdict(list)
    for r in recs:
        if r["value"] is not None:
            sizes[r["topic"]].append(len(r["value"]))
    return {t: sorted(s) for t, s in sizes.items()}


def nearest_rank(sorted_sizes, q):
    return sorted_sizes[max(1, math.ceil(q * len(sorted_sizes))) - 1]


def stream_resume_groups(routes, specs, commits, recs):
    latest = {k[:3]: k[3] for k in latest_offset_commits(commits)}
    out = []
    for rt in routes:
        if rt["mode"] not in (0, 1, 2, 3):
            continue
        for r in recs:
            if r["topic"] not in rt["topics"]:
                continue
            c = latest.get((rt["group_id"], r["topic"], r["partition"]))
            if (c is not None and r["offset"] >= c) or (c is None and rt["start_earliest"]):
                out.append((rt["group_id"], r["topic"], r["partition"], r["offset"]))
    return out


def run_consumer_routes(routes, recs):
    actions = {0: "keyed", 1: "warehouse", 2: "files", 3: "console"}
    out = []
    for rt in routes:
        action = actions.get(rt["mode"], "none")
        target = rt["target"].strip() if rt["target"] is not None else None
        chosen = [r for r in recs if r["topic"] in rt["topics"]] if rt["start_earliest"] and action != "none" else []
        if action == "keyed":
            written = len({"row-" + "-".join(fields(l)) for _, _, l in topic_lines(chosen) if len(fields(l)) == 7})
        elif action == "warehouse":
            written = sum(1 for _ in topic_lines(chosen))
        elif action == "files":
            written = sum(1 for r in chosen if r["value"] is not None)
        else:
            written = len(chosen)
        out.append((rt["group_id"], action, target, len(chosen), written))
    return out


def json_rows(text_rows):
    return sorted(json.dumps(json.loads(t), sort_keys=True) for t in text_rows)


def keyed_family_usage(cells):
    versions = defaultdict(dict)
    for c in cells:
        versions[(c["row_key"], c["family"], c["qualifier"])][c["ts_ms"]] = len(c["value"].encode("utf-8"))
    acc = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (_, f, q), vs in versions.items():
        a = acc[(f, q)]
        top = max(vs)
        a[0] += 1
        a[1] += len(vs)
        a[2] += len(vs) - 1
        a[3] += vs[top]
        a[4] += sum(b for ts, b in vs.items() if ts < top)
    return [(*k, *a) for k, a in acc.items()]


def consumer_time_lag(routes, specs, commits, recs):
    parts = {s["topic"]: s["partitions"] for s in specs}
    latest = {k[:3]: k[3] for k in latest_offset_commits(commits)}
    d = distinct_records(recs)
    by_part = defaultdict(dict)
    for (t, p, o), r in d.items():
        by_part[(t, p)][o] = micros(r["timestamp"])
    out = []
    for rt in routes:
        if rt["mode"] not in (0, 1, 2, 3):
            continue
        for t in rt["topics"]:
            for p in range(parts[t]):
                c = latest.get((rt["group_id"], t, p))
                offs = by_part.get((t, p), {})
                newest = max(offs.values()) if offs else None
                if c is not None:
                    unread = [ts for o, ts in offs.items() if o >= c]
                else:
                    unread = list(offs.values()) if rt["start_earliest"] else []
                oldest = min(unread) if unread else None
                out.append((rt["group_id"], t, p, len(unread), oldest, newest, None if oldest is None else newest - oldest))
    return out


def key_activity(recs):
    acc = {}
    for (t, p, _), r in distinct_records(recs).items():
        k = (t, None if r["key"] is None else bytes(r["key"]))
        ts = micros(r["timestamp"])
        a = acc.setdefault(k, [0, set(), ts, ts])
        a[0] += 1
        a[1].add(p)
        a[2] = min(a[2], ts)
        a[3] = max(a[3], ts)
    return [(t, None if k is None else k.decode("utf-8", "replace"), a[0], len(a[1]), a[2], a[3]) for (t, k), a in acc.items()]


def commit_rewinds(commits):
    groups = defaultdict(set)
    for c in commits:
        groups[(c["group_id"], c["topic"], c["partition"])].add((micros(c["commit_ts"]), c["committed_offset"]))
    out = []
    for g, cs in groups.items():
        for ts, off in cs:
            earlier = [o for t, o in cs if t < ts]
            if earlier and off < max(earlier):
                out.append((*g, ts, off, max(earlier), max(earlier) - off))
    return out


def quarantine_replay(recs):
    out = []
    for r, pos, line in topic_lines(recs):
        if len(fields(line)) != 7:
            f = fields(line.replace("[|]", "$").replace("|", "$"))
            out.append((r["topic"], r["partition"], r["offset"], pos, len(f) == 7, *(f if len(f) == 7 else [None] * 7)))
    return out


def partitions(recs):
    out = defaultdict(dict)
    for (topic, part, offset), r in distinct_records(recs).items():
        out[topic, part][offset] = r
    return out


def topic_retention_cut(recs, cut_us):
    out = []
    for (topic, part), held in partitions(recs).items():
        start = next((o for o in sorted(held) if micros(held[o]["timestamp"]) >= cut_us), max(held) + 1)
        out.append((topic, part, sum(o < start for o in held), start))
    return out


def mirrored_positions(recs, commits):
    held, latest = partitions(recs), {}
    for c in commits:
        place = (c["group_id"], c["topic"], c["partition"])
        latest[place] = max(latest.get(place, (dt.datetime.min.replace(tzinfo=c["commit_ts"].tzinfo), -1)), (c["commit_ts"], c["committed_offset"]))
    return [(*place, pos, sum(o < pos for o in held.get(place[1:], ()))) for place, (_, pos) in latest.items()]


def keyed_change_feed(cells):
    versions = defaultdict(dict)
    for c in cells:
        versions[c["row_key"], c["family"], c["qualifier"]][c["ts_ms"]] = c["value"]
    out = []
    for cell, held in versions.items():
        before = None
        for i, ts in enumerate(sorted(held)):
            if i == 0 or held[ts] != before:
                out.append((*cell, ts, before, held[ts]))
            before = held[ts]
    return out


def log_time(text):
    if text is None or len(text) != 19 or not text.isascii():
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def warehouse_rewrite_by_day(app):
    distinct = {tuple(r[c] for c in APP) for r in app}
    return [(*r, t.date() if (t := log_time(r[0])) else None) for r in distinct if any(v is not None for v in r)]


def machine_error_windows(recs):
    acc = defaultdict(lambda: [0, 0])
    for _, _, line in topic_lines(distinct_records(recs).values(), {"logs.audit"}):
        f = fields(line)
        at = log_time(f[0]) if len(f) == 11 else None
        if at is not None:
            a = acc[f[4], at.replace(minute=at.minute // 10 * 10, second=0)]
            a[0] += 1
            a[1] += f[1].strip(" ").upper() in ("ERROR", "FATAL")
    return [(*k, *a) for k, a in acc.items()]


def consumers_to_shared_table(recs):
    twice = recs + [r for r in recs if r["topic"] == "logs.app"]
    return [r[4:] for r in null_padded_log_records([r for r in twice if r["topic"] in ("logs.app", "logs.web", "logs.batch")])]


def relay_stores_through_topic(log, cells, app):
    wide = defaultdict(dict)
    for (row, family, qualifier), c in current_cells(cells).items():
        if family == "cf" and qualifier in [f"LogC{i}" for i in range(7)]:
            wide[row][qualifier] = c
    sent = [("file", r["value"]) for r in log]
    sent += [("keyed", "[|]".join(w.get(f"LogC{i}", {"value": ""})["value"] for i in range(7))) for w in wide.values()]
    sent += [("table", "[|]".join(r[c] or "" for c in APP)) for r in app]
    parsed = [(key, fields(line)) for key, text in sent for line in lines(text)]
    return [(key, {7: "records", 11: "events"}.get(len(f), "quarantine"), f) for key, f in parsed]


def delivery_differences(recs, commits):
    app = [r for r in recs if r["topic"] == "logs.app"]
    committed = {(t, p): pos for g, t, p, pos, _ in mirrored_positions(recs, commits) if g == "grp-wh-app"}
    loaded = [r for r in app if r["offset"] < committed.get((r["topic"], r["partition"]), -1)]
    expected = Counter(r[4:] for r in valid_log_records(list(distinct_records(app).values())))
    found = Counter(r[4:] for r in valid_log_records(loaded))
    return [(*f, expected[f], found[f]) for f in expected.keys() | found.keys() if expected[f] != found[f]]


def consume_and_commit(routes, commits, recs):
    """Per group and present partition: distinct records from its position on, and where it stands then."""
    latest, offsets = {}, {}
    for c in commits:
        key = (c["group_id"], c["topic"], c["partition"])
        latest[key] = max(latest.get(key, (micros(c["commit_ts"]), c["committed_offset"])), (micros(c["commit_ts"]), c["committed_offset"]))
    for r in recs:
        offsets.setdefault((r["topic"], r["partition"]), set()).add(r["offset"])
    out = []
    for g in (r for r in routes if r["mode"] in (0, 1, 2, 3)):
        for (topic, part), there in offsets.items():
            if topic in g["topics"]:
                fresh = min(there) if g["start_earliest"] else max(there) + 1
                start = latest.get((g["group_id"], topic, part), (0, fresh))[1]
                read = [o for o in there if o >= start]
                out.append((g["group_id"], topic, part, len(read), max(read) + 1 if read else start))
    return out


def is_error(level):
    return level.strip(" ").upper() in ("ERROR", "FATAL")


def user_sessions(recs, gap=dt.timedelta(minutes=30)):
    seen = defaultdict(list)
    for r, _, line in topic_lines(distinct_records(recs).values(), {"logs.app", "logs.web"}):
        f = fields(line)
        if len(f) == 7 and f[4]:
            seen[f[4]].append((r["timestamp"], is_error(f[1])))
    out = []
    for user, lines_ in seen.items():
        lines_.sort()
        for i, (at, error) in enumerate(lines_):
            if i == 0 or at - lines_[i - 1][0] > gap:
                out.append([user, at, at, 0, 0])
            out[-1][2:] = [at, out[-1][3] + 1, out[-1][4] + error]
    return [tuple(s) for s in out]


def silent_machines(recs, gap=dt.timedelta(hours=1)):
    audit = [r for r in recs if r["topic"] == "logs.audit"]
    newest, seen = max((r["timestamp"] for r in audit), default=None), defaultdict(set)
    for r, _, line in topic_lines(audit):
        f = fields(line)
        if len(f) == 11:
            seen[f[4]].add(r["timestamp"])
    out = []
    for machine, times in seen.items():
        times = sorted(times)
        out += [(machine, a, b) for a, b in zip(times, times[1:]) if b - a > gap]
        if newest - times[-1] > gap:
            out.append((machine, times[-1], None))
    return out


def error_followups(recs, within=dt.timedelta(minutes=10)):
    errors = []
    for r, pos, line in topic_lines(distinct_records(recs).values(), {"logs.app", "logs.web"}):
        f = fields(line)
        if len(f) == 7 and is_error(f[1]):
            errors.append((r["topic"], r["partition"], r["offset"], pos, f[2], r["timestamp"]))
    web = defaultdict(list)
    for topic, *_, machine, at in errors:
        if topic == "logs.web":
            web[machine].append(at)
    return [
        (*place, machine, at, min((w for w in web[machine] if at <= w <= at + within), default=None))
        for topic, *place, machine, at in errors if topic == "logs.app"
    ]


def log_message_templates(app):
    messages = [re.findall(r"[^ \t\r\n]+", r["LogMessage"]) for r in app if r["LogMessage"] is not None]
    sizes, tokens = Counter(map(len, messages)), Counter((len(m), i, t) for m in messages for i, t in enumerate(m))
    templates = Counter(
        (" ".join(t if 20 * tokens[len(m), i, t] >= sizes[len(m)] else "<*>" for i, t in enumerate(m)), len(m)) for m in messages
    )
    return [(*template, n) for template, n in templates.items()]


def log_report_with_subtotals(app):
    groups = Counter()
    for r in app:
        at = log_time(r["LogDate"])
        place = (at.date() if at else None, r["LogMachineName"], r["LogLevel"])
        groups.update((depth, *place[:depth], *[None] * (3 - depth)) for depth in range(4))
    return [(*g, n) for g, n in groups.items()]


def outage_log_lines(remote, app):
    logged = defaultdict(list)
    for r in app:
        if (at := log_time(r["LogDate"])) and r["LogMachineName"] is not None:
            logged[r["LogMachineName"]].append((at, r["LogLevel"] is not None and is_error(r["LogLevel"])))
    out = []
    for r in remote:
        if r["c1"] is not None and (start := r["updated_at"]) is not None:
            start = start.replace(tzinfo=start.tzinfo or dt.timezone.utc)
            inside = [error for at, error in logged[r["c1"]] if start <= at < start + dt.timedelta(hours=4)]
            out.append((r["row_id"], r["c1"], len(inside), sum(inside)))
    return out


def active_users_over_hours(app):
    """Exact numbers."""
    users = defaultdict(set)
    for r in app:
        if r["LogUser"] is not None and (at := log_time(r["LogDate"])):
            users[at.replace(minute=0, second=0)].add(r["LogUser"])
    back = lambda h, n: len(set().union(*(users.get(h - dt.timedelta(hours=i), set()) for i in range(n))))
    return {h: (back(h, 1), back(h, 24), back(h, 168)) for h in users}


def operation_sequences(app):
    done, users = defaultdict(set), defaultdict(set)
    for r in app:
        if r["LogUser"] is not None and r["LogOperation"] is not None and (at := log_time(r["LogDate"])):
            done[r["LogUser"]].add((at, r["LogOperation"]))
    for user, rows_ in done.items():
        for at, a in rows_:
            for then, b in rows_:
                if at < then:
                    users[a, b, None].add(user)
                    for later, c in rows_:
                        if then < later:
                            users[a, b, c].add(user)
    return [(*ops, len(u)) for ops, u in users.items()]


def keyed_rollback(cells):
    versions = defaultdict(list)
    for c in cells:
        versions[c["row_key"], c["family"], c["qualifier"]].append((c["ts_ms"], c["value"]))
    out = []
    for cell, stored in versions.items():
        left = [v for v in stored if v[0] % 3_600_000 < 1_800_000]
        if max(stored) not in left:
            out.append((*cell, len(stored) - len(left), max(stored)[1], max(left)[1] if left else None))
    return out


def named(text, users):
    """Ids found with no ASCII letter or digit at either side."""
    return {u for u in users if u in text and re.search(rf"(?<![0-9A-Za-z]){u}(?![0-9A-Za-z])", text)}


def erase_users(recs, log, cells, app, users):
    removed = Counter()
    texts = [("topics", line) for r in recs if r["value"] is not None for line in bytes(r["value"]).decode("latin-1").split("\n")]
    texts += [("files", r["value"] or "") for r in log]
    texts += [("keyed", f"{c['row_key'] or ''} {c['value'] or ''}") for c in cells]
    texts += [("warehouse", " ".join(v or "" for v in r.values())) for r in app]
    candidates = set(users)
    for store, text in texts:
        # the ids to try are those whose digits stand in the text at all
        for user in named(text, candidates & {f"u{d}" for d in re.findall(r"u(\d{5})", text)}):
            removed[user, store] += 1
    return [(*k, n) for k, n in removed.items()]
