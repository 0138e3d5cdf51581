"""Values of the logs, listings, snapshots and reports, by plain rules over the odd tables."""

import datetime as dt
from collections import Counter, defaultdict

from dimvault.functions.dates import OPEN_END
from dimvault.operators.spec import CUSTOMER_SCD1, CUSTOMER_SCD2, PRODUCT_SCD1, RETAIL_STORE
from dimvault.plans import dimensions, history, retail, staging
from tests import brute_force
from tests.plain_retail import amount, rows


def test_product_actions_per_batch_and_the_listing(fresh, odd):
    staged, seed = rows(fresh, odd, "stg_products"), rows(fresh, odd, "dim_products_seed")
    want = Counter()
    for d in sorted({r["load_date"] for r in staged}):
        after = brute_force.type1(PRODUCT_SCD1, seed, [r for r in staged if r["load_date"] <= d], lambda d: d, "created_at", "modified_at")
        want.update((d, r["product_id"], "INSERT" if r["created_at"] == d else "UPDATE") for r in after if r["modified_at"] == d)
    assert Counter(map(tuple, dimensions.scd1_product_action_log(fresh, odd).collect())) == want
    summary = Counter((d, action) for d, _, action in want)
    assert {(r["load_date"], r["action_taken"]): r["rows_affected"] for r in dimensions.scd1_product_action_summary(fresh, odd).collect()} == summary
    listing = dimensions.product_dimension_listing(fresh, odd).collect()
    assert [r["product_id"] for r in listing] == sorted(r["product_id"] for r in after)
    assert [r["position"] for r in listing] == list(range(1, len(after) + 1))


def test_customers_without_history_and_first_load(fresh, odd):
    staged = rows(fresh, odd, "stg_customers")
    want = brute_force.type1(CUSTOMER_SCD1, [], staged, lambda d: d, "created_on", "modified_on")
    got = dimensions.scd1_customer_load(fresh, odd)
    assert Counter(map(tuple, got.collect())) == Counter(tuple(r[c] for c in got.columns) for r in want)
    first = [r for r in staged if r["load_date"] == min(r["load_date"] for r in staged)]
    got = dimensions.scd2_customer_initial_load(fresh, odd)
    assert Counter(map(tuple, got.collect())) == Counter(tuple(r[c] for c in got.columns) for r in brute_force.type2(CUSTOMER_SCD2, [], first))


def test_versions_are_numbered_from_the_oldest(fresh, odd):
    for versions, key, sk in ((history.customer_version_history(fresh, odd), "customer_id", "customer_sk"),
                              (history.store_version_history(fresh, odd), "store_id", "store_sk")):
        per_key = defaultdict(list)
        for r in versions.collect():
            per_key[r[key]].append(r)
        for found in per_key.values():
            assert [r["version_no"] for r in found] == list(range(1, len(found) + 1))
            assert found == sorted(found, key=lambda r: (r["start_date"] or dt.date.min, r[sk]))
        assert max(map(len, per_key.values())) > 1


def test_stores_absent_from_a_snapshot_close(fresh, odd):
    staged, current, closed, sk = rows(fresh, odd, "stg_stores"), {}, [], 0
    for d in sorted({r["load_date"] for r in staged}):
        present = {r["store_id"] for r in staged if r["load_date"] == d}
        accepted = brute_force.prepared(staged, RETAIL_STORE, d)
        changed = {k for k, r in accepted.items() if k in current and not brute_force.equal(RETAIL_STORE, current[k], r)}
        for k in changed | (current.keys() - present):
            closed.append(dict(current.pop(k), end_date=d, is_current=False))
        for k in sorted(accepted.keys() - current.keys()):
            sk += 1
            current[k] = {"store_sk": sk, **accepted[k], "start_date": d, "end_date": OPEN_END, "is_current": True}
    got = dimensions.store_snapshot_close_missing(fresh, odd)
    assert Counter(map(tuple, got.collect())) == Counter(tuple(r[c] for c in got.columns) for r in [*closed, *current.values()])


def test_staging_area_holds_the_batch_last_asked_for(fresh, odd):
    sales = rows(fresh, odd, "stg_sales")
    dates = sorted({r["load_date"] for r in sales})
    for d in (dates[2], dates[0], dates[2]):
        got = staging.staged_batch_for_date(fresh, odd, d)
        assert Counter(map(tuple, got.collect())) == Counter(tuple(r[c] for c in got.columns) for r in sales if r["load_date"] == d)
        assert got.inputFiles() == staging.staging_area(fresh, odd).inputFiles()


def valid_version(versions, day, end_exclusive=False):
    """The version valid on a day; else the latest one started, else the earliest, one without a start last of all."""
    started = [v for v in versions if v[0] and v[0] <= day]
    valid = [v for v in started if v[1] and day <= v[1] and (day < v[1] or not end_exclusive or v[1] == OPEN_END)]
    best = lambda found: max(found, key=lambda v: (v[0], v[2]))
    return best(valid or started) if started else min(versions, key=lambda v: (v[0] or OPEN_END, v[2]))


def test_facts_as_of_the_sale_date_and_star_report(fresh, odd):
    versions = {}
    for name, frame, value in (("customer", dimensions.scd2_customer_load(fresh, odd), "customer_sk"),
                               ("product", dimensions.scd2_product_load(fresh, odd), "price"),
                               ("store", retail.retail_store_load(fresh, odd), "store_sk")):
        found = versions[name] = defaultdict(list)
        for r in frame.collect():
            found[r[f"{name}_id"]].append((r["start_date"], r["end_date"], r[f"{name}_sk"], r[value]))
    want = Counter()
    for s in rows(fresh, odd, "stg_sales"):
        found = [versions[n].get(s[f"{n}_id"]) if s[f"{n}_id"] is not None else None for n in versions]
        if all(found) and s["sale_date"]:
            c, p, st = (valid_version(v, s["sale_date"], n == "store") for n, v in zip(versions, found))
            want[s["load_date"], c[2], p[2], st[2], s["sale_date"], s["quantity"], amount(s["quantity"], p[3])] += 1
    assert Counter(map(tuple, history.asof_fact_load(fresh, odd).collect())) == want

    rw = retail.retail(fresh, odd)
    names = [{r[k]: r[n] for r in frame.collect()} for frame, k, n in (
        (rw.customers(), "customer_sk", "full_name"), (rw.products(), "product_id", "product_name"), (rw.stores(), "store_sk", "store_name"))]
    star = {(f["sale_id"], names[0][f["customer_sk"]], names[1][f["product_id"]], names[2][f["store_sk"]], f["quantity"], f["total_amount"])
            for f in rw.facts().collect()}
    assert set(map(tuple, retail.sales_star_report(fresh, odd).collect())) == star


def test_warehouse_report_counts_what_each_batch_did(fresh, odd):
    report = {(r["load_date"], r["table_name"]): tuple(r)[2:] for r in retail.retail_warehouse_load(fresh, odd).collect()}
    rw = retail.retail(fresh, odd)
    for table, frame in (("customers", rw.customers()), ("stores", rw.stores())):
        opened, closed = Counter(), Counter()
        for v in frame.collect():
            opened[v["start_date"]] += 1
            closed[v["end_date"]] += not v["is_current"]
        assert all(found[:2] == (opened[d], closed[d]) for (d, t), found in report.items() if t == table)
    facts, dropped = (Counter(r["load_date"] for r in frame.collect()) for frame in (rw.facts(), rw.dropped()))
    assert all(found == (facts[d], 0, dropped[d]) for (d, t), found in report.items() if t == "facts")
    assert len(report) == 4 * len(facts)
