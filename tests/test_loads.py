"""Type 1 and Type 2 loads against the brute-force statements of their rules."""

import datetime as dt
import decimal

import pytest

from dimvault.functions.dates import batch_timestamp
from dimvault.operators.scd1 import Audit
from dimvault.operators.spec import CUSTOMER_SCD2, PRODUCT_SCD1, PRODUCT_SCD2, RETAIL_CUSTOMER
from dimvault.plans.publish import StopRequested, Warehouse
from dimvault.plans.runner import run_type1, run_type2, type2_versions, versions_schema
from dimvault.plans.dimensions import PRODUCT_DIM_SCHEMA
from dimvault.session import shared_folder
from dimvault.sources.staging import DECLARED
from pyspark.sql import functions as F
from tests import brute_force

D1, D2, D3, D4 = (dt.date(2025, 3, 3) + dt.timedelta(days=7 * i) for i in range(4))
TS = dt.datetime(2025, 3, 3, 1, tzinfo=dt.timezone.utc)


def customers_rows():
    # Invented customers; each row exercises one comparison or batch rule.
    rows = [
        (D1, 1, "Ann Lee", "Oslo", "ann@example.com"),
        (D1, 2, "Bo Kim", None, "bo@example.com"),
        (D1, 3, "Cy Dunn", "Rome", "cy@example.com"),
        (D1, 3, "Cy Dunn", "Rome", "cy@example.com"),      # identical repeat: collapsed
        (D1, 4, "Di Fox", "Lima", "di@example.com"),
        (D1, 4, "Di Fox", "Kiev", "di@example.com"),       # conflicting rows: key set aside
        (D1, None, "No Key", "Nowhere", None),              # NULL key: set aside
        (D1, 5, "Ed Roe", "Bern", "ed@example.com"),
        (D2, 1, "ANN LEE ", "oslo", "ann@example.com"),     # case and trailing space: unchanged
        (D2, 2, "Bo Kim", "", "bo@example.com"),            # NULL to '': unchanged
        (D2, 3, " Cy Dunn", "Rome", "cy@example.com"),      # leading space: changed
        (D2, 4, "Di Fox", "Kiev", "di@example.com"),        # first accepted row of key 4
        (D2, 5, "Ed Roe", None, "ed@example.com"),          # value to NULL: changed
        (D2, 7, "Gil Park", "Ulm", "gil@example.com"),      # seeded with two current rows, one equal
        (D3, 1, "Ann Lee", "Bergen", "ann@example.com"),
        (D3, 5, "Ed Roe", "Bern", "ed@example.com"),        # back to the first value: a new version
        (D4, 1, "Ann Lee", "Oslo", "ann@example.com"),
        (D4, 6, "Fay Wu", "Åre", "fay@example.com"),
    ]
    return [dict(zip(["load_date", "customer_id", "full_name", "city", "email"], r), loaded_at=TS) for r in rows]


def seed_rows():
    # Invented seed, with the defect of two current versions for key 7.
    base = dict(full_name="Gil Park", email="gil@example.com", end_date=dt.date(9999, 12, 31), is_current=True)
    return [
        dict(customer_sk=10, customer_id=7, city="Ulm", start_date=dt.date(2024, 1, 1), **base),
        dict(customer_sk=11, customer_id=7, city="Bonn", start_date=dt.date(2024, 6, 1), **base),
        dict(customer_sk=12, customer_id=8, full_name="Hal Ng", city="Graz", email=None,
             start_date=dt.date(2023, 1, 1), end_date=dt.date(2023, 5, 1), is_current=None),
    ]


def as_rows(records, columns):
    return sorted((tuple(r[c] for c in columns) for r in records), key=repr)


def staged_df(spark, rows, table):
    schema = DECLARED[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.mark.parametrize("spec", [CUSTOMER_SCD2, RETAIL_CUSTOMER], ids=["previous_day", "same_day"])
@pytest.mark.parametrize("seeded", [False, True])
def test_type2_matches_rules(fresh, spec, seeded):
    rows = customers_rows()
    seed = seed_rows() if seeded else []
    cols = versions_schema(spec).fieldNames()
    wh = Warehouse(fresh, shared_folder(fresh) + "/t2")
    seed_df = fresh.createDataFrame([tuple(r[c] for c in cols) for r in seed], versions_schema(spec)) if seeded else None
    run_type2(wh, "customers", spec, staged_df(fresh, rows, "stg_customers"), seed=seed_df)
    got = as_rows([r.asDict() for r in type2_versions(wh, "customers", spec).collect()], cols)
    want = as_rows(brute_force.type2(spec, seed, rows), cols)
    assert got == want


def test_type2_rerun_and_restart_change_nothing(fresh):
    rows = customers_rows()
    staged = staged_df(fresh, rows, "stg_customers")
    cols = versions_schema(CUSTOMER_SCD2).fieldNames()
    whole = Warehouse(fresh, shared_folder(fresh) + "/whole")
    run_type2(whole, "customers", CUSTOMER_SCD2, staged)
    expected = as_rows([r.asDict() for r in type2_versions(whole, "customers", CUSTOMER_SCD2).collect()], cols)
    parts = Warehouse(fresh, shared_folder(fresh) + "/parts")
    with pytest.raises(StopRequested):
        run_type2(parts, "customers", CUSTOMER_SCD2, staged, stop=lambda t, d: d == D2)
    run_type2(Warehouse(fresh, parts.root), "customers", CUSTOMER_SCD2, staged)
    run_type2(Warehouse(fresh, parts.root), "customers", CUSTOMER_SCD2, staged)
    again = Warehouse(fresh, parts.root)
    got = as_rows([r.asDict() for r in type2_versions(again, "customers", CUSTOMER_SCD2).collect()], cols)
    assert got == expected
    current = type2_versions(again, "customers", CUSTOMER_SCD2).where("is_current").groupBy("customer_id").count()
    assert current.where("count > 1").count() == 0


def test_type2_refuses_load_date_before_current_start(fresh):
    seed = [dict(customer_sk=1, customer_id=1, full_name="A", city="X", email=None,
                 start_date=dt.date(2025, 6, 1), end_date=dt.date(9999, 12, 31), is_current=True)]
    cols = versions_schema(CUSTOMER_SCD2).fieldNames()
    seed_df = fresh.createDataFrame([tuple(r[c] for c in cols) for r in seed], versions_schema(CUSTOMER_SCD2))
    rows = [dict(load_date=D1, customer_id=1, full_name="B", city="X", email=None, loaded_at=TS)]
    wh = Warehouse(fresh, shared_folder(fresh) + "/early")
    with pytest.raises(ValueError, match="earlier than the start of a current version"):
        run_type2(wh, "customers", CUSTOMER_SCD2, staged_df(fresh, rows, "stg_customers"), seed=seed_df)
    assert Warehouse(fresh, wh.root).find("customers", D1) is None


def test_current_versions_of_other_keys_may_start_later(fresh):
    seed = [(1, 1, "A", "X", None, dt.date(2025, 6, 1), dt.date(9999, 12, 31), True)]
    rows = [dict(load_date=D1, customer_id=2, full_name="B", city="X", email=None, loaded_at=TS)]
    wh = Warehouse(fresh, shared_folder(fresh) + "/other-key")
    run_type2(wh, "customers", CUSTOMER_SCD2, staged_df(fresh, rows, "stg_customers"),
              seed=fresh.createDataFrame(seed, versions_schema(CUSTOMER_SCD2)))
    assert type2_versions(wh, "customers", CUSTOMER_SCD2).count() == 2


def test_late_and_grown_batches_give_the_result_of_the_staged_order(fresh):
    rows = customers_rows()
    cols = versions_schema(CUSTOMER_SCD2).fieldNames()
    wh = Warehouse(fresh, shared_folder(fresh) + "/late")
    without_one = [r for r in rows if (r["load_date"], r["customer_id"]) != (D3, 5)]
    for dates, staged in [((D1, D3), without_one), ((D1, D2, D3), without_one), ((D1, D2, D3, D4), rows)]:
        now = [r for r in staged if r["load_date"] in dates]
        run_type2(wh, "customers", CUSTOMER_SCD2, staged_df(fresh, now, "stg_customers"))
        got = as_rows([r.asDict() for r in type2_versions(wh, "customers", CUSTOMER_SCD2).collect()], cols)
        assert got == as_rows(brute_force.type2(CUSTOMER_SCD2, [], now), cols)
    late = [r for r in rows if r["load_date"] in (D1, D4)] + [dict(rows[0], load_date=D1, customer_id=99)]
    with pytest.raises(ValueError, match="no longer staged"):
        run_type2(wh, "customers", CUSTOMER_SCD2, staged_df(fresh, late, "stg_customers"))


def test_corrected_batch_of_the_same_size_is_applied_again(fresh):
    cols = versions_schema(CUSTOMER_SCD2).fieldNames()
    wh = Warehouse(fresh, shared_folder(fresh) + "/corrected")
    rows = [r for r in customers_rows() if r["load_date"] in (D1, D2)]
    corrected = [dict(r, city="Turin") if (r["load_date"], r["customer_id"]) == (D1, 1) else r for r in rows]
    for staged in (rows, corrected):
        run_type2(wh, "customers", CUSTOMER_SCD2, staged_df(fresh, staged, "stg_customers"))
        got = as_rows([r.asDict() for r in type2_versions(wh, "customers", CUSTOMER_SCD2).collect()], cols)
        assert got == as_rows(brute_force.type2(CUSTOMER_SCD2, [], staged), cols)
    commits = len(wh.commits())
    run_type2(wh, "customers", CUSTOMER_SCD2, staged_df(fresh, corrected[::-1], "stg_customers"))
    assert len(wh.commits()) == commits  # the order of rows is no change


def product_rows():
    p = decimal.Decimal
    # Invented products covering NULL and zero prices and case-only restatements.
    rows = [
        (D1, 100, "Lamp", "Home", "Lumo", p("10.00"), "Acme"),
        (D1, 101, "Desk", "Office", "Oak", None, "Acme"),
        (D1, 102, "Pen", "Office", "Ink", p("1.50"), "Bic"),
        (D2, 100, "LAMP", "home ", "Lumo", p("10.00"), "Acme"),  # unchanged
        (D2, 101, "Desk", "Office", "Oak", p("0.00"), "Acme"),   # NULL to 0.00: zero rule equal, exact rule not
        (D2, 102, "Pen", "Office", "Ink", p("1.75"), "Bic"),
        (D2, 103, "Cup", None, None, p("3.00"), None),
        (D3, 101, "Desk", "Office", "Oak", None, "Acme"),
        (D3, 103, "Cup", "Kitchen", None, p("3.00"), None),
        (D3, 103, "Cup", "Kitchen", None, p("3.10"), None),      # conflicting: set aside
    ]
    cols = ["load_date", "product_id", "product_name", "category", "brand", "price", "supplier"]
    return [dict(zip(cols, r), loaded_at=TS) for r in rows]


def test_type2_products_null_price_differs_from_zero(fresh):
    rows = product_rows()
    cols = versions_schema(PRODUCT_SCD2).fieldNames()
    wh = Warehouse(fresh, shared_folder(fresh) + "/p2")
    run_type2(wh, "products", PRODUCT_SCD2, staged_df(fresh, rows, "stg_products"))
    got = as_rows([r.asDict() for r in type2_versions(wh, "products", PRODUCT_SCD2).collect()], cols)
    assert got == as_rows(brute_force.type2(PRODUCT_SCD2, [], rows), cols)
    desk = [g for g in got if g[1] == 101]
    assert len(desk) == 3


def test_type1_products_match_rules(fresh):
    rows = product_rows()
    seed = [dict(product_sk=7, product_id=100, product_name="Lamp", category="Home", price=decimal.Decimal("10.00"),
                 supplier="Acme", created_at=TS - dt.timedelta(days=400), modified_at=TS - dt.timedelta(days=40))]
    cols = PRODUCT_DIM_SCHEMA.fieldNames()
    base = fresh.createDataFrame([tuple(r[c] for c in cols) for r in seed], PRODUCT_DIM_SCHEMA)
    wh = Warehouse(fresh, shared_folder(fresh) + "/p1")
    run_type1(wh, "products", PRODUCT_SCD1, PRODUCT_DIM_SCHEMA, staged_df(fresh, rows, "stg_products"), base=base,
              stamp=batch_timestamp, audit=Audit("created_at", "modified_at"), validate=True)
    got = as_rows([r.asDict() for r in wh.read_latest("products", "current", PRODUCT_DIM_SCHEMA).collect()], cols)

    def stamp(d):
        return dt.datetime.combine(d, dt.time(), dt.timezone.utc).replace(tzinfo=None)
    want = brute_force.type1(PRODUCT_SCD1, seed, rows, stamp, "created_at", "modified_at")
    for r in want:
        for c in ("created_at", "modified_at"):
            if r[c].tzinfo is not None:
                r[c] = r[c].astimezone(dt.timezone.utc).replace(tzinfo=None)
    got = [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in g) for g in got]
    assert sorted(got, key=repr) == as_rows(want, cols)
