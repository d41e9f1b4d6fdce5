"""A small, direct Python model of the download and load jobs, used as the expected result.

It reads the tables with pandas and follows the job descriptions literally, one file and one
record at a time, with Python's own csv module, ``str.strip``, ``float`` and ``round``. It is
slow and only meant for the small test tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd

MISSING = object()

# Layout -> (date, description, mode, amount, debit, credit, flag, description_first)
LAYOUTS = {
    "L1": ("date", "memo", "split", None, "amount debit", "amount credit", None, False),
    "L2": ("date", "description", "flag", "amount", None, None, "type", False),
    "L3": ("date", "description", "signed", "amount", None, None, None, False),
    "L4": ("processed date", "description", "flag", "amount", None, None, "credit or debit", False),
    "L5": ("posting date", "description", "signed", "amount", None, None, None, True),
    "L6": ("date", "name", "signed", "amount", None, None, None, True),
    "L7": ("date", "description", "split", None, "debit", "credit", None, True),
    "L8": ("transaction date", "description", "signed", "amount", None, None, None, False),
}

NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse_date(text):
    t = text.strip()
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if m:
        mo, d, y = int(m.group(1)), int(m.group(2)), int(m.group(3))
    else:
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", t)
        if m:
            mo, d, yy = int(m.group(1)), int(m.group(2)), int(m.group(3))
            y = 1900 + yy if yy >= 69 else 2000 + yy
        else:
            m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", t)
            if not m:
                return None
            y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
    if y == 0:
        return None
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def parse_amount(text):
    t = text.replace("$", "").replace(",", "").strip()
    return float(t) if NUM.fullmatch(t) else None


def cents(x):
    if x is None or not math.isfinite(x):
        return None
    r = round(x, 2)
    if abs(r) >= 1e10:
        return None
    return Decimal(repr(r)).quantize(Decimal("0.01"))


def blank(text):
    return text.strip() == ""


class Model:
    def __init__(self, tables_dir):
        read = lambda n: pd.read_parquet(f"{tables_dir}/{n}.parquet")
        self.files = read("download_files")
        self.lines = read("download_lines")
        self.entries = read("ledger_entries")
        self.accounts = read("ledger_accounts")
        self.rules = read("tag_rules")
        self._scan()
        self._interpret()
        self._runs()

    # ---------------------------------------------------------------- scanning
    def _scan(self):
        self.manifest = {r.source_file: r for r in self.files.itertuples(index=False)}
        texts = {}
        for f, g in self.lines.sort_values(["source_file", "line_no"]).groupby("source_file"):
            text = "".join(x + "\n" for x in g.line)
            if text.startswith("﻿"):
                text = text[1:]
            texts[f] = text
        self.records = {}
        for f, m in self.manifest.items():
            if f in texts:
                self.records[f] = list(csv.reader(io.StringIO(texts[f], newline="")))
        self.delivered = set(self.records)
        self.headers = {}
        for f, recs in self.records.items():
            skip = self.manifest[f].skip_before_header
            if len(recs) > skip:
                self.headers[f] = {}
                for i, h in enumerate(recs[skip]):
                    self.headers[f][h.strip().lower()] = i

    def data_records(self, f):
        skip = self.manifest[f].skip_before_header
        for i, rec in enumerate(self.records[f]):
            if i > skip and any(c != "" for c in rec):
                yield i, rec

    # ---------------------------------------------------------------- records
    def _interpret(self):
        self.outcomes = {}  # (file, record_no) -> dict
        for f in self.delivered:
            layout = self.manifest[f].layout
            if layout not in LAYOUTS:
                continue
            hdr = self.headers.get(f)
            for i, rec in self.data_records(f):
                self.outcomes[(f, i)] = self._record(layout, hdr, rec)

    def _record(self, layout, hdr, rec):
        date_c, desc_c, mode, amt_c, deb_c, cred_c, flag_c, desc_first = LAYOUTS[layout]

        def get(name):
            if name is None or hdr is None or name not in hdr:
                return MISSING
            i = hdr[name]
            return rec[i] if i < len(rec) else MISSING

        out = {"reason": None, "row": None}
        d_text = get(date_c)
        out["date_text"] = None if d_text is MISSING else d_text
        if d_text is MISSING:
            out["reason"] = "missing_column"
            return out
        date = parse_date(d_text)
        out["date"] = date
        if date is None:
            out["reason"] = "bad_date"
            return out
        desc = get(desc_c)
        if mode == "split":
            d_raw, c_raw = get(deb_c), get(cred_c)
            present = d_raw is not MISSING and c_raw is not MISSING
            dv = 0.0 if present and blank(d_raw) else (parse_amount(d_raw) if present else None)
            cv = 0.0 if present and blank(c_raw) else (parse_amount(c_raw) if present else None)
            valid = present and dv is not None and cv is not None
            zero = valid and dv == 0 and cv == 0
            if desc_first and desc is MISSING:
                out["reason"] = "missing_column"
                return out
            if not present:
                out["reason"] = "missing_column"
                return out
            if not valid:
                out["reason"] = "bad_amount"
                return out
            if zero:
                return out
            signed = -abs(dv) if dv != 0 else abs(cv)
            if not desc_first and desc is MISSING:
                out["reason"] = "missing_column"
                return out
        else:
            if desc_first and desc is MISSING:
                out["reason"] = "missing_column"
                return out
            a_raw = get(amt_c)
            if a_raw is MISSING:
                out["reason"] = "missing_column"
                return out
            av = parse_amount(a_raw)
            if av is None:
                out["reason"] = "bad_amount"
                return out
            signed = av
            if mode == "flag":
                flag = get(flag_c)
                if flag is MISSING:
                    out["reason"] = "missing_column"
                    return out
                if flag.lower() == "debit":
                    signed = -abs(av)
            if not desc_first and desc is MISSING:
                out["reason"] = "missing_column"
                return out
        amount = cents(signed)
        if amount is None:
            out["reason"] = "amount_overflow"
            return out
        out["row"] = (date, amount, desc)
        return out

    # ---------------------------------------------------------------- runs
    def _runs(self):
        self.run_at = {}
        for r in self.files.itertuples(index=False):
            self.run_at[r.load_id] = r.loaded_at
        bad = Counter(self.manifest[f].load_id for (f, i), o in self.outcomes.items() if o["reason"])
        short = Counter(
            self.manifest[f].load_id
            for f in self.delivered
            if len(self.records[f]) <= self.manifest[f].skip_before_header
        )
        per_run_acct = Counter((self.manifest[f].load_id, self.manifest[f].account_id) for f in self.delivered)
        dup = Counter(run for (run, acct), n in per_run_acct.items() if n > 1)
        self.rejected = {}
        for run in self.run_at:
            if bad[run] or short[run] or dup[run]:
                self.rejected[run] = (self.run_at[run], bad[run], short[run], dup[run])
        self.accepted = sorted((r for r in self.run_at if r not in self.rejected), key=lambda r: (self.run_at[r], r))

    def batch_rows(self, accepted_only=True):
        out = []
        for (f, i), o in self.outcomes.items():
            m = self.manifest[f]
            if o["row"] is None or o["reason"]:
                continue
            if accepted_only and m.load_id in self.rejected:
                continue
            date, amount, desc = o["row"]
            out.append(
                dict(
                    load_id=m.load_id, source_file=f, record_no=i, account_id=m.account_id,
                    transaction_date=date, amount=amount, transaction_type=m.account_type, description=desc,
                )
            )
        return out

    # ---------------------------------------------------------------- load
    def load(self):
        key = lambda acct, date, amount, desc: (acct, date, Decimal(str(amount)).quantize(Decimal("0.01")), desc or "")
        stored = Counter()
        latest = {}
        for r in self.entries.itertuples(index=False):
            stored[key(r.account_id, r.transaction_date, r.amount, r.description)] += 1
            latest[r.account_id] = max(latest.get(r.account_id, r.transaction_date), r.transaction_date)
        by_run = defaultdict(list)
        for row in self.batch_rows():
            by_run[row["load_id"]].append(row)
        ledger = Counter(stored)
        added, overlap, lost, backdated = [], [], [], []
        for run in self.accepted:
            rows = by_run.get(run, [])
            before = Counter(ledger)
            groups = Counter(key(r["account_id"], r["transaction_date"], r["amount"], r["description"]) for r in rows)
            for k, n in groups.items():
                if before[k] >= 1 and n > before[k]:
                    lost.append(dict(load_id=run, account_id=k[0], transaction_date=k[1], amount=k[2], description=k[3],
                                     run_copies=n, ledger_copies=before[k]))
            prev_latest = dict(latest)
            per_acct = Counter(r["account_id"] for r in rows)
            add_acct = Counter()
            for r in rows:
                k = key(r["account_id"], r["transaction_date"], r["amount"], r["description"])
                if before[k] == 0:
                    added.append(r)
                    ledger[k] += 1
                    add_acct[r["account_id"]] += 1
                    pl = prev_latest.get(r["account_id"])
                    if pl is not None and r["transaction_date"] < pl:
                        backdated.append(dict(load_id=run, source_file=r["source_file"], record_no=r["record_no"],
                                              account_id=r["account_id"], transaction_date=r["transaction_date"],
                                              previous_latest=pl))
                    latest[r["account_id"]] = max(latest.get(r["account_id"], r["transaction_date"]), r["transaction_date"])
            for acct, n in per_acct.items():
                overlap.append(dict(load_id=run, account_id=acct, n_rows=n, n_added=add_acct[acct], n_blocked=n - add_acct[acct]))
        return dict(added=added, overlap=overlap, lost=lost, backdated=backdated)

    def new_accounts(self):
        stored = set(self.accounts.account_id)
        first = {}
        for run in self.accepted:
            for f in sorted(self.delivered):
                m = self.manifest[f]
                if m.load_id == run and m.account_id not in stored and m.account_id not in first:
                    first[m.account_id] = dict(account_id=m.account_id, institution=m.institution,
                                               account_name=m.account_name, account_type=m.account_type, source_file=f)
        return list(first.values())


def households(entries: pd.DataFrame, accounts: pd.DataFrame) -> list[dict]:
    """Connected components of transfer links, by brute-force pairing and union-find."""
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    rows = [
        r for r in entries.itertuples(index=False)
        if r.description is not None and r.amount != 0 and r.account_id is not None
        and ("TRANSFER" in r.description.upper() or "PAYMENT" in r.description.upper())
    ]
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r.transaction_date, abs(r.amount))].append(r)
    for group in by_key.values():
        for a in group:
            for b in group:
                if a.account_id != b.account_id and a.amount == -b.amount:
                    union(a.account_id, b.account_id)
    ids = set(int(x) for x in accounts.account_id.dropna()) | set(parent)
    comp = {i: find(i) for i in ids}
    size = Counter(comp.values())
    return [dict(account_id=i, group_id=comp[i], group_size=size[comp[i]]) for i in ids]
