"""Corrections, repair, recovery and restatement against plain statements of their rules, over the odd tables."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from dimvault.functions.dates import OPEN_END
from dimvault.operators.spec import CUSTOMER_SCD2, PRODUCT_SCD1, PRODUCT_SCD2
from dimvault.plans import corrections, dimensions, late_sales
from tests import brute_force
from tests.plain_retail import amount, loaded, retail_story, rows, staged_tables


def midnight(d):
    return (d - dt.date(1970, 1, 1)).days * 86_400_000_000


def split_late(staged, spec):
    """(rows on time, batches after late rows replaced the others of their key)."""
    dates = sorted({r["load_date"] for r in staged})
    following = dict(zip(dates, dates[1:]))
    late = [r["load_date"] in following and r["loaded_at"] >= midnight(following[r["load_date"]]) for r in staged]
    groups = defaultdict(lambda: ([], []))
    for r, is_late in zip(staged, late):
        groups[r["load_date"], r[spec.key]][is_late].append(r)
    corrected = []
    for on_time, came_late in groups.values():
        agreed = len({tuple(r[a] for a in spec.attrs) for r in came_late}) == 1
        corrected += came_late if agreed else on_time
    return [r for r, is_late in zip(staged, late) if not is_late], corrected


def as_set(found, columns):
    return Counter(tuple(r[c] for c in columns) for r in found)


def test_late_customer_rows_correct_the_history(fresh, odd):
    spec, staged, seed = CUSTOMER_SCD2, rows(fresh, odd, "stg_customers"), rows(fresh, odd, "dim_customers_seed")
    on_time, corrected = split_late(staged, spec)
    assert len(on_time) < len(staged)
    seeded = max(r["customer_sk"] for r in seed)
    first = {(r["customer_id"], r["start_date"]): r["customer_sk"] for r in brute_force.type2(spec, seed, on_time) if r["customer_sk"] > seeded}
    want, top = brute_force.type2(spec, seed, corrected), max(first.values())
    for r in sorted((r for r in want if r["customer_sk"] > seeded), key=lambda r: (r["start_date"], r["customer_id"])):
        r["customer_sk"] = first.get((r["customer_id"], r["start_date"])) or (top := top + 1)
    got = corrections.customer_late_row_correction(fresh, odd)
    assert as_set([r.asDict() for r in got.collect()], got.columns) == as_set(want, got.columns)
    wh = dimensions.warehouse(fresh, "customer_corrections", odd)
    replaced = {r["old_sk"]: r["new_sk"] for r in corrections.replaced_customer_keys(wh).collect()}
    kept = {r["customer_sk"]: r for r in want}
    assert replaced.keys() == set(first.values()) - kept.keys()
    commits = len(wh.commits())
    corrections.customer_late_row_correction(fresh, odd)
    assert len(dimensions.warehouse(fresh, "customer_corrections", odd).commits()) == commits


def test_late_product_rows_never_hide_newer_values(fresh, odd):
    spec, staged, seed = PRODUCT_SCD1, rows(fresh, odd, "stg_products"), rows(fresh, odd, "dim_products_seed")
    on_time, corrected = split_late(staged, spec)
    stamps = ("created_at", "modified_at")
    first = {r["product_id"]: r["product_sk"] for r in brute_force.type1(spec, seed, on_time, midnight, *stamps)}
    want, top = brute_force.type1(spec, seed, corrected, midnight, *stamps), max(first.values())
    for r in sorted(want, key=lambda r: r["product_id"]):
        r["product_sk"] = first.get(r["product_id"]) or (top := top + 1)
    got = corrections.product_late_row_correction(fresh, odd).withColumns({c: F.unix_micros(c) for c in stamps})
    assert as_set([r.asDict() for r in got.collect()], got.columns) == as_set(want, got.columns)


def test_repaired_history_has_one_valid_version_a_day(fresh, odd):
    got = corrections.customer_history_repair(fresh, odd)
    found = [r.asDict() for r in got.collect()]
    seed = {r["customer_sk"]: r for r in rows(fresh, odd, "dim_customers_seed")}
    assert len(found) == sum(r["customer_id"] is not None and r["start_date"] is not None for r in seed.values())
    per_key = defaultdict(list)
    for r in found:
        old = seed[r["customer_sk"]]
        assert all(r[c] == old[c] for c in ("customer_id", "full_name", "city", "email", "start_date"))
        assert r["repaired"] == ((r["end_date"], r["is_current"]) != (old["end_date"], old["is_current"]))
        per_key[r["customer_id"]].append(r)
    for versions in per_key.values():
        versions.sort(key=lambda r: (r["start_date"], r["customer_sk"]))
        assert [r["is_current"] for r in versions] == [False] * (len(versions) - 1) + [True]
        assert versions[-1]["end_date"] == OPEN_END
        assert all(a["end_date"] == b["start_date"] - dt.timedelta(days=1) for a, b in zip(versions, versions[1:]))
    assert any(r["repaired"] for r in found)
    again = corrections.repaired_history(got.drop("repaired"), CUSTOMER_SCD2)
    assert again.where("repaired").count() == 0 and again.count() == len(found)


def test_dropped_sales_are_recovered_once(fresh, odd):
    staged = staged_tables(fresh, odd)
    _, after = retail_story(staged)
    want, waiting = Counter(), 0
    for sale in staged["sales"]:
        later = [d for d in sorted(after) if d >= sale["load_date"] and loaded(sale, after[d])]
        waiting += not later
        if later and later[0] > sale["load_date"]:
            c, s, total = loaded(sale, after[later[0]])
            want[sale["load_date"], later[0], c, sale["product_id"], s, sale["sale_date"], sale["quantity"], total] += 1
    assert want
    for _ in range(2):
        got = late_sales.retail_dropped_sales_recovery(fresh, odd)
        assert Counter(map(tuple, got.collect())) == want
    rw = late_sales.run_retail(fresh, odd)
    assert late_sales.waiting_sales(rw).count() == waiting
    assert rw.facts().count() + got.count() + waiting == len(staged["sales"])


def test_late_sales_beside_their_restatement(fresh, odd):
    staged = staged_tables(fresh, odd)
    versions, after = retail_story(staged)
    versions = versions | {"products": brute_force.type2(PRODUCT_SCD2, [], staged["products"])}
    by_key = defaultdict(list)
    for table, key, value in (("customers", "customer_id", "customer_sk"), ("stores", "store_id", "store_sk"), ("products", "product_id", "price")):
        for v in sorted(versions[table], key=lambda v: v["start_date"]):
            by_key[table, v[key]].append((v["start_date"], v[value]))

    def valid(table, key, day):
        found = by_key.get((table, key), [])
        return next((value for start, value in reversed(found) if start <= day), found[0][1] if found else None)
    want = Counter()
    for sale in staged["sales"]:
        if sale["sale_date"] and (sale["load_date"] - sale["sale_date"]).days >= 8:
            c, s, total = loaded(sale, after[sale["load_date"]]) or (None, None, None)
            day, ids = sale["sale_date"], (sale["customer_id"], sale["product_id"], sale["store_id"])
            want[(sale["load_date"], *ids, day, sale["quantity"], c, valid("customers", ids[0], day), s, valid("stores", ids[2], day),
                  total, amount(sale["quantity"], valid("products", ids[1], day)))] += 1
    got = late_sales.fact_late_sales_restatement(fresh, odd)
    assert want and Counter(map(tuple, got.collect())) == want
