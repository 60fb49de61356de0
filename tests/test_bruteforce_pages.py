"""The page jobs against plain-Python recomputations over the stored captures.

The per-page helper is shared, but every grouping, ordering, winner choice and join
below is recomputed with loops and dicts, so the Spark plans are checked
independently on real data.
"""

from collections import Counter, defaultdict

import pandas as pd
import pytest

from helpers import rows_of
from tablewright.functions.markup import scan_page
from tablewright.functions.text import MONTHS
from tablewright.plans import ranking


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def pages(tables):
    raw = pd.read_parquet(f"{tables}/snapshots.parquet")
    out = {}
    for row in raw.itertuples(index=False):
        if row.page_id in out:
            continue
        page = {
            "page_id": int(row.page_id), "source": row.source, "page_type": row.page_type,
            "snapshot_ts": row.snapshot_ts, "ingested_ts": row.ingested_ts, "status": int(row.status),
            "ok": int(row.status) == 200 and row.html is not None,
        }
        page.update(scan_page(row.html) if page["ok"] else {})
        out[row.page_id] = page
    return out, Counter(zip(raw.source, raw.page_type))


def width(p):
    return max((len(r) for r in p["container_rows"][1:]), default=0)


def valid_top20(p):
    return p["page_type"] == "top20" and p["ok"] and p["has_container"] and width(p) in (0, 3)


def block(p):
    rows = p["container_rows"]
    out = []
    for slot in range(1, 21):
        cells = rows[63 + slot] if 63 + slot < len(rows) else []
        out.append((slot, cells[1] if len(cells) > 1 else None, cells[2] if len(cells) > 2 else None))
    return out


def month_of(ts):
    return MONTHS[ts.month - 1]


def history(pages, key):
    best = {}
    for p in pages.values():
        if not valid_top20(p):
            continue
        k = (p["source"], key(p["snapshot_ts"]))
        if k not in best or (p["snapshot_ts"], p["page_id"]) > (best[k]["snapshot_ts"], best[k]["page_id"]):
            best[k] = p
    rows = Counter()
    for (source, k), p in best.items():
        for slot, model, sales in block(p):
            rows[(source, k, slot, model, sales, p["snapshot_ts"].to_pydatetime(), p["page_id"])] += 1
    return rows


def test_month_history(spark, tables, pages):
    assert rows_of(ranking.build_history(spark, tables)) == history(pages[0], month_of)


def test_year_month_history(spark, tables, pages):
    want = history(pages[0], lambda ts: f"{ts.year:04d}-{ts.month:02d}")
    assert rows_of(ranking.history_backfill_year_month(spark, tables)) == want


def test_change_log(spark, tables, pages):
    by_key = defaultdict(list)
    for p in pages[0].values():
        if valid_top20(p):
            by_key[(p["source"], month_of(p["snapshot_ts"]))].append(p)
    want = Counter()
    for (source, month), group in by_key.items():
        current = None
        for p in sorted(group, key=lambda q: (q["ingested_ts"], q["page_id"])):
            if current is None or (p["snapshot_ts"], p["page_id"]) > (current["snapshot_ts"], current["page_id"]):
                changed = 20 if current is None else sum(a != b for a, b in zip(block(p), block(current)))
                want[(p["page_id"], source, month, p["snapshot_ts"].to_pydatetime(), p["ingested_ts"].to_pydatetime(),
                      None if current is None else current["page_id"], changed)] += 1
                current = p
    assert rows_of(ranking.history_change_log(spark, tables)) == want


def test_rank_movements(spark, tables, pages):
    hist = history(pages[0], lambda ts: f"{ts.year:04d}-{ts.month:02d}")
    series = [(s, ym, slot, m) for (s, ym, slot, m, _, _, _) in hist if m is not None]
    best_slot = {}
    months_with_rows = set()
    for s, ym, slot, m in series:
        months_with_rows.add((s, ym))
        best_slot[(s, ym, m)] = min(slot, best_slot.get((s, ym, m), slot))

    def previous(ym):
        y, mo = map(int, ym.split("-"))
        return f"{y - 1:04d}-12" if mo == 1 else f"{y:04d}-{mo - 1:02d}"

    want = Counter()
    for s, ym, slot, m in series:
        prev_ym = previous(ym)
        prev_slot = best_slot.get((s, prev_ym, m))
        new_entry = None if (s, prev_ym) not in months_with_rows else prev_slot is None
        want[(s, ym, slot, m, prev_slot, None if prev_slot is None else prev_slot - slot, new_entry)] += 1
    assert rows_of(ranking.rank_movements(spark, tables)) == want


def test_sheet_states(spark, tables, pages):
    latest = {}
    for p in pages[0].values():
        if valid_top20(p) and (p["source"] not in latest or (p["snapshot_ts"], p["page_id"]) > (latest[p["source"]]["snapshot_ts"], latest[p["source"]]["page_id"])):
            latest[p["source"]] = p
    want = Counter()
    for source, p in latest.items():
        for pos, cells in enumerate(p["container_rows"]):
            if pos == 0:
                continue
            get = (lambda c: lambda i: c[i] if i < len(c) else None)(cells)
            want[(source, p["page_id"], p["snapshot_ts"].to_pydatetime(), pos, get(0), get(1), get(2))] += 1
    assert rows_of(ranking.top20_sheet_state(spark, tables)) == want


def test_quality_report_laws(spark, tables, pages):
    got = {(r.source, r.page_type): r for r in ranking.snapshot_quality_report(spark, tables).collect()}
    captures = Counter((p["source"], p["page_type"]) for p in pages[0].values())
    for key, r in got.items():
        assert r.rows == pages[1][key] and r.captures == captures[key]
        assert r.accepted + r.rejected == r.captures and r.failed_status + r.bad_layout == r.rejected
        assert r.failed_status == sum(1 for p in pages[0].values() if (p["source"], p["page_type"]) == key and not p["ok"])


def test_current_month_block(spark, tables, pages):
    want = Counter()
    for p in pages[0].values():
        if valid_top20(p):
            for slot, model, sales in block(p):
                want[(p["page_id"], slot, model, sales)] += 1
    assert rows_of(ranking.current_month_block(spark, tables)) == want


def has_third(p):
    return p["page_type"] == "today" and p["ok"] and p["n_tables"] >= 3


def today_long(p):
    headers, rows = p["third_headers"], p["third_rows"]
    body = rows[1:]
    if headers:
        if any(len(r) > len(headers) for r in body):
            return None
        names, width, pad = headers, len(headers), ""
    else:
        width = max((len(r) for r in body), default=0)
        names, pad = [str(i) for i in range(width)], None
    return [(pos, c, names[c], r[c] if c < len(r) else pad) for pos, r in enumerate(body, start=1) for c in range(width)]


def test_today_rows_and_sheet_state(spark, tables, pages):
    want_rows, latest = Counter(), {}
    for p in pages[0].values():
        if not has_third(p):
            continue
        cells = today_long(p)
        if cells is None:
            continue
        for cell in cells:
            want_rows[(p["page_id"], *cell)] += 1
        key = (p["snapshot_ts"], p["page_id"])
        if p["source"] not in latest or key > latest[p["source"]][0]:
            latest[p["source"]] = (key, p, cells)
    assert rows_of(ranking.extract_today_rows(spark, tables)) == want_rows
    want_state = Counter((s, p["page_id"], *cell) for s, (_, p, cells) in latest.items() for cell in cells)
    assert rows_of(ranking.today_sheet_state(spark, tables)) == want_state


def test_today_header_versions(spark, tables, pages):
    groups = defaultdict(list)
    for p in pages[0].values():
        if has_third(p):
            groups[(p["source"], tuple(p["third_headers"]))].append(p["snapshot_ts"].to_pydatetime())
    want = Counter((s, h, len(ts), min(ts), max(ts)) for (s, h), ts in groups.items())
    assert rows_of(ranking.today_header_versions(spark, tables)) == want


def test_approx_distinct_models_within_ten_percent(spark, tables, pages):
    exact = defaultdict(set)
    for p in pages[0].values():
        if valid_top20(p):
            for cells in p["container_rows"][1:]:
                if len(cells) > 1:
                    exact[p["source"]].add(cells[1])
    got = {r.source: r.models_estimate for r in ranking.approx_distinct_models(spark, tables).collect()}
    assert set(got) == set(exact)
    for source, models in exact.items():
        assert abs(got[source] - len(models)) <= 0.1 * len(models)


def test_month_report_and_short_months(spark, tables, pages):
    hist = history(pages[0], month_of)
    cells = defaultdict(dict)
    filled, winner = Counter(), {}
    for (source, month, slot, model, sales, _, page_id), _n in hist.items():
        cells[(source, slot)][f"{month}_Model"] = model
        cells[(source, slot)][f"{month}_Sales"] = sales
        filled[(source, month)] += model is not None
        winner[(source, month)] = page_id
    columns = [f"{m}_{part}" for m in MONTHS for part in ("Model", "Sales")]
    want = Counter((s, slot, *[row.get(c) for c in columns]) for (s, slot), row in cells.items())
    assert rows_of(ranking.month_report(spark, tables)) == want
    short = Counter((s, m, n, winner[(s, m)]) for (s, m), n in filled.items() if n < 20)
    for key in winner:
        short += Counter() if key in filled else Counter({(key[0], key[1], 0, winner[key]): 1})
    assert rows_of(ranking.history_short_months(spark, tables)) == short


def test_units_total(spark, tables, pages):
    import re

    def units(text):
        digits = re.sub(r"[,\s]", "", text or "", flags=re.UNICODE) if text is not None else None
        if digits is None or not re.fullmatch(r"[0-9]+", digits) or "\t" in text or "\n" in text:
            return None
        value = int(digits)
        return value if value < 2**63 else None

    hist = history(pages[0], lambda ts: f"{ts.year:04d}-{ts.month:02d}")
    groups = defaultdict(list)
    for (source, ym, slot, model, sales, _, _), _n in hist.items():
        if model is not None:
            groups[(ym, model)].append((source, slot, units(sales)))
    want = Counter()
    for (ym, model), rows in groups.items():
        known = [u for _, _, u in rows if u is not None]
        want[(ym, model, sum(known) if known else None, len({s for s, _, _ in rows}), min(sl for _, sl, _ in rows))] += 1
    assert rows_of(ranking.model_month_units_total(spark, tables)) == want


def test_container_rows_and_daily_headers(spark, tables, pages):
    rows, headers = Counter(), Counter()
    for p in pages[0].values():
        if p["page_type"] == "top20" and p["ok"] and p["has_container"]:
            for pos, cells in enumerate(p["container_rows"]):
                rows[(p["page_id"], pos, tuple(cells))] += 1
        if has_third(p):
            for pos, name in enumerate(p["third_headers"]):
                headers[(p["page_id"], p["source"], pos, name)] += 1
    assert rows_of(ranking.extract_container_rows(spark, tables)) == rows
    assert rows_of(ranking.today_headers(spark, tables)) == headers
