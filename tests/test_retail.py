"""The retail warehouse: sale counts reconcile, keys resolve, the star reports agree with the facts."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from dimvault.plans import retail
from dimvault.plans.publish import StopRequested, Warehouse
from dimvault.plans.warehouse import RetailInputs, StopAfter, run_retail, run_retail_inputs
from dimvault.session import shared_folder
from dimvault.sources.staging import DECLARED


def test_staged_sales_equal_loaded_plus_dropped(fresh, odd):
    recon = retail.sales_reconciliation(fresh, odd).collect()
    assert recon
    assert all(r["staged_rows"] == r["loaded_rows"] + r["dropped_rows"] for r in recon)
    facts = retail.retail_fact_load(fresh, odd)
    n = facts.count()
    assert sorted(r[0] for r in facts.select("sale_id").collect()) == list(range(1, n + 1))


def test_restart_between_dimensions_and_facts_appends_once(fresh, sf001):
    plain = sorted(tuple(r) for r in retail.retail_fact_load(fresh, sf001).collect())
    restarted = sorted(tuple(r) for r in retail.retail_warehouse_restart(fresh, sf001).collect())
    assert plain == restarted


def test_batches_before_and_after_a_stop_are_loaded_together(fresh, sf001):
    root = shared_folder(fresh) + "/stopped"
    inputs = RetailInputs.from_folder(fresh, sf001)
    with pytest.raises(StopRequested):
        run_retail_inputs(fresh, inputs, root, StopAfter("stores", 3))
    dates = sorted(r[0] for r in inputs.sales.select("load_date").distinct().collect())
    stopped = Warehouse(fresh, root)
    assert [list(c.batches) for c in stopped.history("stores")] == [[], dates[:2], dates[2:3]]
    assert [list(c.batches) for c in stopped.history("facts")] == [[], dates[:2]]
    resumed = run_retail_inputs(fresh, inputs, root).wh
    assert [list(c.batches) for c in resumed.history("facts")] == [[], dates[:2], dates[2:]]


def _df(spark, table, rows):
    schema = DECLARED[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_facts_keep_the_version_and_price_of_their_batch(fresh):
    """A garden shop, made up for this test; between its two batches a customer moves and a product is renamed."""
    may, june = dt.date(2031, 5, 5), dt.date(2031, 6, 2)
    seen = dt.datetime(2031, 5, 5, 6, tzinfo=dt.timezone.utc)

    def rows(table, columns, *values):
        return _df(fresh, table, [dict(zip(columns.split(), v), loaded_at=seen) for v in values])

    customers = rows("stg_customers", "load_date customer_id full_name city",
                     (may, 41, "Ines Okafor", "Bergen"), (may, 58, "Bo Lind", "Porto"), (june, 58, "Bo Lind", "Lima"))
    price = decimal.Decimal
    products = rows("stg_products", "load_date product_id product_name price",
                    (may, 7, "Watering can", price("12.40")), (may, 8, "Seed tray", price("3.15")),
                    (june, 8, "Sprout tray", price("3.60")))
    stores = rows("stg_stores", "load_date store_id store_name city", (may, 3, "Harbour shed", "Bergen"))
    sales = rows("stg_sales", "load_date customer_id product_id store_id sale_date quantity",
                 (may, 41, 8, 3, may, 4), (may, 58, 7, 3, may, 5), (may, 58, 99, 3, may, 1), (june, 58, 8, 3, june, 10))
    loaded = run_retail_inputs(fresh, RetailInputs(customers, products, stores, sales), shared_folder(fresh) + "/garden")
    versions = loaded.customers().select("customer_sk", "city")
    facts = loaded.facts().join(versions, "customer_sk").orderBy("quantity").collect()
    assert [(r["quantity"], r["city"], str(r["total_amount"])) for r in facts] == [
        (4, "Bergen", "12.60"), (5, "Porto", "62.00"), (10, "Lima", "36.00")]
    assert [r["reason"] for r in loaded.dropped().collect()] == ["product"]
    assert loaded.customers().count() == 3


def test_overflowing_amount_fails_and_publishes_nothing(fresh):
    d1 = dt.date(2025, 8, 25)
    ts = dt.datetime(2025, 8, 25, 1, tzinfo=dt.timezone.utc)
    inputs = RetailInputs(
        _df(fresh, "stg_customers", [dict(load_date=d1, customer_id=1, full_name="A", loaded_at=ts)]),
        _df(fresh, "stg_products", [dict(load_date=d1, product_id=1, product_name="Big",
                                         price=decimal.Decimal("99999999.99"), loaded_at=ts)]),
        _df(fresh, "stg_stores", [dict(load_date=d1, store_id=1, store_name="S")]),
        _df(fresh, "stg_sales", [dict(load_date=d1, customer_id=1, product_id=1, store_id=1, sale_date=d1,
                                      quantity=2, loaded_at=ts)]))
    root = shared_folder(fresh) + "/overflow"
    with pytest.raises(Exception):
        run_retail_inputs(fresh, inputs, root)
    assert Warehouse(fresh, root).find("facts", d1) is None
