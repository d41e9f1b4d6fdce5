"""Download and load jobs against the direct Python model (tests/model.py)."""

from collections import defaultdict

import pytest

from compare import diff, spark_rows
from conftest import data_dir
from model import LAYOUTS, Model, blank, cents, parse_amount
from tallyline.plans import jobs

LAYOUT_JOBS = {
    "L1": "normalize_split_memo",
    "L2": "normalize_type_flag",
    "L3": "normalize_signed",
    "L4": "normalize_processed_flag",
    "L5": "normalize_posting_date",
    "L6": "normalize_card_name",
    "L7": "normalize_split_card",
    "L8": "normalize_transaction_date",
}


def expected_rows(M: Model) -> dict:
    exp = {}
    exp["rejected_loads"] = [
        dict(load_id=r, loaded_at=v[0], bad_records=v[1], short_files=v[2], duplicate_accounts=v[3])
        for r, v in M.rejected.items()
    ]
    exp["bad_download_records"] = [
        dict(source_file=f, record_no=i, load_id=M.manifest[f].load_id, reason=o["reason"])
        for (f, i), o in M.outcomes.items()
        if o["reason"]
    ]
    exp["normalize_downloads"] = M.batch_rows()
    for layout, name in LAYOUT_JOBS.items():
        exp[name] = [r for r in M.batch_rows(False) if M.manifest[r["source_file"]].layout == layout]
    exp["scan_download_records"] = [
        dict(source_file=f, account_id=M.manifest[f].account_id, record_no=i, cells=rec)
        for f, recs in M.records.items()
        for i, rec in enumerate(recs)
    ]
    exp["data_records"] = [dict(source_file=f, record_no=i, cells=rec) for f in M.delivered for i, rec in M.data_records(f)]
    exp["resolve_headers"] = [
        dict(source_file=f, column_name=n, cell_index=i) for f, h in M.headers.items() for n, i in h.items()
    ]
    exp["clean_dates"] = [
        dict(source_file=f, record_no=i, date_text=o["date_text"], transaction_date=o.get("date"))
        for (f, i), o in M.outcomes.items()
    ]
    routes = defaultdict(lambda: [0, 0])
    for f in M.files.source_file:
        layout = M.manifest[f].layout
        routes[layout]
        if f in M.delivered:
            routes[layout][0] += 1
            routes[layout][1] += sum(1 for _ in M.data_records(f))
    exp["route_layouts"] = [dict(layout=k, n_files=v[0], n_data_records=v[1]) for k, v in routes.items()]
    rows = M.batch_rows()
    exp["run_counts"] = [
        dict(
            load_id=run,
            n_accounts=sum(1 for f in M.delivered if M.manifest[f].load_id == run),
            n_transactions=sum(1 for r in rows if r["load_id"] == run),
        )
        for run in M.accepted
    ]
    amounts, split, flags, header = [], [], [], []
    for (f, i), o in M.outcomes.items():
        spec = LAYOUTS[M.manifest[f].layout]
        hdr, rec = M.headers.get(f), M.records[f][i]

        def get(n):
            if n is None or hdr is None or n not in hdr:
                return None
            j = hdr[n]
            return rec[j] if j < len(rec) else None

        cols = [spec[4], spec[5]] if spec[2] == "split" else [spec[3]]
        for c in cols:
            t = get(c)
            if t is not None:
                v = parse_amount(t)
                amounts.append(dict(source_file=f, record_no=i, column_name=c, amount_text=t, amount_value=v,
                                    amount_cents=cents(v), blank=blank(t)))
        if spec[2] == "split":
            dr, cr = get(spec[4]), get(spec[5])
            if dr is not None and cr is not None:
                dv = 0.0 if blank(dr) else parse_amount(dr)
                cv = 0.0 if blank(cr) else parse_amount(cr)
                if dv is not None and cv is not None and (dv != 0 or cv != 0):
                    split.append(dict(source_file=f, record_no=i, amount=cents(-abs(dv) if dv != 0 else abs(cv))))
        if spec[2] == "flag":
            a, fl = get(spec[3]), get(spec[6])
            if a is not None and fl is not None and parse_amount(a) is not None:
                v = parse_amount(a)
                flags.append(dict(source_file=f, record_no=i, flag=fl, amount=cents(-abs(v) if fl.lower() == "debit" else v)))
    exp["clean_amounts"], exp["sign_from_split_columns"], exp["sign_from_indicator"] = amounts, split, flags
    for f in M.delivered:
        layout = M.manifest[f].layout
        if layout not in LAYOUTS:
            continue
        spec = LAYOUTS[layout]
        req = sorted({n for n in [spec[0], spec[1], spec[3], spec[4], spec[5], spec[6]] if n})
        h = M.headers.get(f)
        miss = req if h is None else [n for n in req if n not in h]
        if miss:
            header.append(dict(source_file=f, load_id=M.manifest[f].load_id, layout=layout, missing=miss))
    exp["header_layout_check"] = header
    loaded = M.load()
    exp["overlap_blocked_rows"] = loaded["overlap"]
    exp["lost_repeat_purchases"] = loaded["lost"]
    exp["backdated_additions"] = loaded["backdated"]
    exp["new_accounts"] = M.new_accounts()
    stored = {(r.account_id, r.transaction_date, r.amount, r.description or "") for r in M.entries.itertuples(index=False)}
    exp["new_transactions"] = [
        {k: v for k, v in r.items() if k != "load_id"}
        for r in rows
        if (r["account_id"], r["transaction_date"], r["amount"], r["description"] or "") not in stored
    ]
    return exp


_CACHE = {}


def _expected(scale):
    if scale not in _CACHE:
        _CACHE[scale] = expected_rows(Model(data_dir(scale)))
    return _CACHE[scale]


NAMES = sorted([
    "rejected_loads", "bad_download_records", "normalize_downloads", *LAYOUT_JOBS.values(),
    "scan_download_records", "data_records", "resolve_headers", "clean_dates", "route_layouts", "run_counts",
    "clean_amounts", "sign_from_split_columns", "sign_from_indicator", "header_layout_check",
    "overlap_blocked_rows", "lost_repeat_purchases", "backdated_additions", "new_accounts", "new_transactions",
])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_model(spark, scale, name):
    df = getattr(jobs, name)(spark, data_dir(scale))
    assert diff(spark_rows(df), _expected(scale)[name], df.columns) == ""
