"""Withdrawal, audit, price effects, master records, erasure and the return forecast, over the odd tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from dimvault.functions.dates import OPEN_END
from dimvault.plans import dimensions, effects, history, identity, masters, retail, return_forecast, withdrawal
from dimvault.sources.staging import read_declared
from tests.plain_retail import loaded, retail_story, rows, staged_tables

WITHDRAWN = dt.date(2025, 3, 24)


def test_withdrawn_batch_leaves_the_warehouse_as_if_never_staged(fresh, odd):
    staged = staged_tables(fresh, odd)
    versions, _ = retail_story(staged)
    without, after = retail_story({t: [r for r in found if r["load_date"] != WITHDRAWN] for t, found in staged.items()})
    new_sk, key_of = {}, {}
    for table, key, sk in (("customers", "customer_id", "customer_sk"), ("stores", "store_id", "store_sk")):
        kept, top = {(v[key], v["start_date"]): v[sk] for v in versions[table]}, max(v[sk] for v in versions[table])
        key_of[table] = {v[sk]: v[key] for v in versions[table]}
        for v in sorted(without[table], key=lambda v: (v["start_date"], v[key])):
            new_sk[table, v[sk]] = kept.get((v[key], v["start_date"])) or (top := top + 1)
    want = Counter()
    for f in retail.retail(fresh, odd).facts().collect():
        sale = dict(f.asDict(), customer_id=key_of["customers"][f["customer_sk"]], store_id=key_of["stores"][f["store_sk"]])
        if f["load_date"] != WITHDRAWN and (found := loaded(sale, after[f["load_date"]])):
            c, s, total = found
            want[f["sale_id"], new_sk["customers", c], f["product_id"], new_sk["stores", s], f["sale_date"], f["quantity"], total] += 1
    got = withdrawal.retail_batch_withdrawal(fresh, odd)
    assert Counter(map(tuple, got.collect())) == want
    same = withdrawal.retail_batch_withdrawal(fresh, odd, dt.date(2001, 1, 1))
    assert Counter(map(tuple, same.collect())) == Counter(map(tuple, retail.retail_fact_load(fresh, odd).collect()))


def test_revenue_audit_explains_every_difference(fresh, odd):
    day, rw = dt.date(2025, 3, 31), retail.retail(fresh, odd)
    accepted = fresh.read.parquet(*[c.outputs["accepted"] for c in rw.wh.history("products") if c.load_date]).collect()
    then, now = {}, {}
    for r in sorted(accepted, key=lambda r: r["load_date"]):
        now[r["product_id"]] = r["category"]
        if r["load_date"] <= day:
            then[r["product_id"]] = r["category"]
    want = defaultdict(lambda: [0, 0, 0, 0])
    for f in rw.facts().collect():
        month, total, product = f["sale_date"] and f["sale_date"].replace(day=1), f["total_amount"] or 0, f["product_id"]
        if f["load_date"] <= day:
            want[month, then[product]][0] += total
            want[month, then[product]][2] -= total
            want[month, now[product]][2] += total
        else:
            want[month, now[product]][1] += total
        want[month, now[product]][3] += total
    got = {(r["month"], r["category"]): [r[c] for c in r.asDict() if c not in ("month", "category")]
           for r in effects.published_revenue_audit(fresh, odd).collect()}
    assert got == dict(want) and any(r[2] for r in got.values())
    assert all(r[0] + r[1] + r[2] == r[3] for r in got.values())


def test_demand_before_and_after_price_changes(fresh, odd):
    sales = [r for r in rows(fresh, odd, "stg_sales")]
    last = max(r["load_date"] for r in sales) - dt.timedelta(days=1)
    sold, everything = defaultdict(int), defaultdict(int)
    for r in sales:
        if r["sale_date"]:
            sold[r["product_id"], r["sale_date"]] += r["quantity"] or 0
            everything[r["sale_date"]] += r["quantity"] or 0
    periods = defaultdict(list)
    for p in sorted(history.product_price_history(fresh, odd).collect(), key=lambda p: p["valid_from"]):
        days = [p["valid_from"] + dt.timedelta(days=i) for i in range((min(p["valid_to"], last) - p["valid_from"]).days + 1)]
        mine, whole = sum(sold[p["product_id"], d] for d in days), sum(everything[d] for d in days)
        periods[p["product_id"]].append((p, mine / len(days) if days else None, mine / whole if days and whole else None))
    want = {(k, new[0]["valid_from"]): (old[0]["price"], new[0]["price"], old[1], new[1], old[2], new[2])
            for k, found in periods.items() for old, new in zip(found, found[1:])}
    got = {(r["product_id"], r["changed_on"]): tuple(r)[2:] for r in effects.price_change_demand_effect(fresh, odd).collect()}
    assert got.keys() == want.keys() and want
    assert all(a == b or a == pytest.approx(b) for k in want for a, b in zip(got[k], want[k]))


def test_master_records_hold_every_sale_once(fresh, odd):
    rw = retail.retail(fresh, odd)
    master = {r["customer_id"]: r["cluster_id"] for r in identity.customer_identity_clusters(fresh, odd).collect()}
    versions, sales, revenue, current = {}, Counter(), {}, defaultdict(list)
    for v in rw.customers().collect():
        versions[v["customer_sk"]] = master[v["customer_id"]]
        if v["end_date"] == OPEN_END:
            current[master[v["customer_id"]]].append(v)
    for f in rw.facts().collect():
        key = versions[f["customer_sk"]]
        sales[key] += 1
        if f["total_amount"] is not None:
            revenue[key] = revenue.get(key, 0) + f["total_amount"]

    def value(found, c):
        some = sorted((v for v in found if (v[c] or "").strip(" ")), key=lambda v: (-v["start_date"].toordinal(), v["customer_id"]))
        return some[0][c] if some else None
    want = {(m, *(value(found, c) for c in ("full_name", "city", "email")), len(found), sales[m], revenue.get(m)) for m, found in current.items()}
    got = masters.customer_master_merge(fresh, odd).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert sum(r["sales"] for r in got) == rw.facts().count() and any(r["merged_keys"] > 1 for r in got)


def test_erased_persons_leave_no_address(fresh, odd):
    before = {r["customer_sk"]: r.asDict() for r in dimensions.scd2_customer_load(fresh, odd).collect()}
    clusters = {r["customer_id"]: r["cluster_id"] for r in identity.customer_identity_clusters(fresh, odd).collect()}
    asked = (*masters.ASKED, next(k for k, c in clusters.items() if k != c), 10**15)
    erased = {k for k, c in clusters.items() if c in {clusters.get(a) for a in asked}}
    address = lambda r: (r["email"] or "").strip().lower()
    gone = {address(r) for t in ("stg_customers", "dim_customers_seed") for r in rows(fresh, odd, t) if r["customer_id"] in erased} - {""}
    after = masters.customer_erasure(fresh, odd, asked).collect()
    assert len(after) == len(before) and gone and not any(address(r) in gone for r in after)
    for r in after:
        old = before[r["customer_sk"]]
        hidden = old["customer_id"] in erased or old["customer_id"] is None and address(old) in gone
        assert r.asDict() == (dict(old, full_name=None, email=None) if hidden else old)


def test_return_forecast_beats_treating_all_alike(fresh, sf01):
    got = {r["customer_id"]: r["return_probability"] for r in return_forecast.customer_return_forecast(fresh, sf01).collect()}
    sales = rows(fresh, sf01, "stg_sales")
    newest = max(r["load_date"] for r in sales)
    week = [newest - dt.timedelta(days=i) for i in range(1, 8)]
    known = {r["customer_id"] for r in sales if r["load_date"] < newest and r["sale_date"] and r["sale_date"] < min(week)} - {None}
    came = {r["customer_id"] for r in sales if r["sale_date"] in week}
    assert got.keys() == known and all(0 <= p <= 1 for p in got.values())
    share = len(known & came) / len(known)
    error = sum((p - (k in came)) ** 2 for k, p in got.items()) / len(known)
    assert error <= share * (1 - share)


def test_withdrawal_lists_lost_sales_by_business_key(fresh, odd):
    rw, wh = retail.retail(fresh, odd), dimensions.warehouse(fresh, "withdrawal_test", odd)
    outputs = withdrawal.withdraw_batch(rw, read_declared(fresh, odd, "stg_customers"), read_declared(fresh, odd, "stg_stores"), wh, WITHDRAWN)
    lost = fresh.read.parquet(outputs["dropped"])
    known = rw.facts().join(rw.customers().select("customer_sk", "customer_id"), "customer_sk").join(
        rw.stores().select("store_sk", "store_id"), "store_sk")
    same = lost.join(known, ["sale_id", "customer_id", "product_id", "store_id"])
    kept = fresh.read.parquet(outputs["facts"]).count()
    assert same.count() == lost.count() > 0
    assert kept + lost.count() == rw.facts().where(f"load_date <> date'{WITHDRAWN}'").count()
