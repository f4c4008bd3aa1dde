"""The price history job against a plain sequential Python model of the same rules.

The model reads the landed lines with pandas, parses each line with the json
module and applies records one by one in arrival order, as a single-machine
loader would. Both must give the same versions, ids, hashes and links.
"""

import datetime as dt
import hashlib
import json
import os
import re

import pandas as pd
import pytest

from agrilake.plans import prices

DATE_FORMATS = ["%d %b %Y", "%d-%b-%Y", "%Y-%m-%d", "%d/%m/%Y"]
TEXT = ["state_name", "district_name", "market_name", "variety", "grade", "commodity_name"]
MEASURES = ["arrivals", "min_price", "max_price", "modal_price"]


def _text(v):
    if v is None:
        return None
    s = v if isinstance(v, str) else json.dumps(v)
    s = s.strip()
    return s or None


def _measure(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    s = str(v).replace(",", "").strip()
    return float(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None


def _date(v):
    if not isinstance(v, str):
        return None
    for f in DATE_FORMATS:
        try:
            return dt.datetime.strptime(v.strip(), f).date()
        except ValueError:
            pass
    return None


def model_history(lines: pd.DataFrame):
    files = []
    for (path, landed), g in lines.groupby(["file_path", "landed_at"]):
        g = g.sort_values("line_no")
        content = "".join(line + "\n" for line in g["line"])
        fid = hashlib.sha256(path.encode() + b"\x00" + content.encode()).hexdigest()
        files.append((landed, path, fid, g))
    files.sort(key=lambda f: (f[0], f[1]))
    latest, out, seen_ids = {}, {}, set()
    for landed, path, fid, g in files:
        if fid in seen_ids:
            continue
        seen_ids.add(fid)
        srn, keys_in_file = 0, set()
        for line in g["line"]:
            t = line.strip()
            try:
                obj = json.loads(t)
            except ValueError:
                continue
            if not isinstance(obj, dict):
                continue
            srn += 1
            rec = {k: _text(obj.get(k)) for k in TEXT}
            day = _date(obj.get("reported_date"))
            if day is None or rec["market_name"] is None or rec["commodity_name"] is None:
                continue
            ms = {m: (_measure(obj[m]) if m in obj else None) for m in MEASURES}
            key = tuple(rec[k] or "" for k in ["state_name", "district_name", "market_name", "commodity_name", "variety", "grade"]) + (day.isoformat(),)
            rid_text = "|".join([fid, *key])
            if key in keys_in_file:
                rid_text += f"|{srn}"
            keys_in_file.add(key)
            rid = hashlib.sha256(rid_text.encode()).hexdigest()[:32]
            h = hashlib.sha256(json.dumps(ms, sort_keys=True).encode()).hexdigest()[:32]
            cur = latest.get(key)
            if cur is not None and cur["hash"] == h:
                continue
            row = {"row_id": rid, "hash": h, "version": 1 if cur is None else cur["version"] + 1, "next": None, "modal": ms["modal_price"]}
            if cur is not None:
                cur["next"] = rid
            latest[key] = row
            out[rid] = row
    return {k: (v["version"], v["next"], v["hash"], v["modal"]) for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_sequential_model(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.exists(os.path.join(root, "price_lines.parquet")):
        pytest.skip(f"no price lines in {root}")
    lines = pd.read_parquet(os.path.join(root, "price_lines.parquet"))
    expect = model_history(lines)
    got_rows = prices.version_price_rows(spark, root).collect()
    got = {r.row_id: (r.version, r.superseded_by, r.record_hash, r.modal_price) for r in got_rows}
    assert len(got_rows) == len(got), "row ids are unique"
    assert got == expect
    latest = [r for r in got_rows if r.is_latest]
    assert len(latest) == sum(1 for v in expect.values() if v[1] is None)


def test_versions_sort_rows_once_and_no_record_map_is_shuffled(spark, capsys):
    record = '{"state_name": "A", "market_name": "M", "commodity_name": "C", "reported_date": "2024-06-01"}'
    landed = dt.datetime(2024, 6, 2)
    lines = spark.createDataFrame([("f", 1, record, landed)], "file_path string, line_no int, line string, landed_at timestamp_ntz")
    files = spark.createDataFrame([("f", landed, "id")], "file_path string, landed_at timestamp_ntz, file_id string")
    typed = prices.typed_records(lines, files)
    spark.conf.set("spark.sql.debug.maxToStringFields", 500)
    typed.explain("formatted")
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*?)\]", capsys.readouterr().out)
    assert shuffled and not any("fields#" in x for x in shuffled)
    rows = spark.createDataFrame(typed.collect(), typed.schema)
    prices.version_rows(prices.identified(rows), prices.PRICE_KEY, prices.ARRIVAL_ORDER).explain()
    assert len(re.findall(r"\bSort \[", capsys.readouterr().out)) == 1
