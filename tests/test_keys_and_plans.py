"""Surrogate keys are dense and repeatable; plans stay in the JVM and avoid pairwise joins."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from dimvault.operators import keys
from dimvault.operators.facts import with_row_of
from dimvault.operators.keys import assign_sequence
from dimvault.operators.replay import changes, replay_type2
from dimvault.operators.spec import RETAIL_CUSTOMER
from dimvault.plans import retail
from dimvault.session import shared_folder


def test_sequence_is_dense_and_ordered(fresh):
    shared_folder(fresh)
    df = fresh.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("g"))
    out = assign_sequence(df, ["g", "k"], 40, "sk").collect()
    ranked = sorted(out, key=lambda r: (r["g"], r["k"]))
    assert [r["sk"] for r in ranked] == list(range(41, 41 + 5000))


def test_sequence_does_not_depend_on_partitioning(fresh):
    shared_folder(fresh)
    df = fresh.range(0, 3000).select((F.col("id") * 31 % 3001).alias("k"))
    a = {r["k"]: r["sk"] for r in assign_sequence(df.repartition(7), ["k"], 0, "sk").collect()}
    b = {r["k"]: r["sk"] for r in assign_sequence(df.repartition(2), ["k"], 0, "sk").collect()}
    assert a == b


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_have_no_python_or_pairwise_joins(fresh, sf001):
    for job in (retail.sales_star_report, retail.customer_purchase_summary, retail.daily_store_sales):
        plan = _plan(job(fresh, sf001))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_staging_scan_is_pruned_and_filtered(fresh, sf001):
    from dimvault.sources.staging import read_declared
    df = read_declared(fresh, sf001, "stg_sales").where(F.col("load_date") == "2025-03-03").select("customer_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(load_date), EqualTo(load_date" in plan
    assert "ReadSchema: struct<load_date:date,customer_id:bigint>" in plan


def test_lookups_beyond_the_broadcast_limit_never_sort_the_sales(fresh):
    versions = fresh.sql("select id customer_id, id + 100 customer_sk, date'2025-01-01' start_date, date'9999-12-31' end_date from range(50)")
    sales = fresh.sql("select if(id < 900, 7, id % 60) customer_id, date'2025-03-03' load_date from range(1000)")
    fresh.conf.set("dimvault.broadcastBytes", "0")
    try:
        found = with_row_of(sales, versions, "customer_id", "load_date", "customer_sk")
        plan = found._jdf.queryExecution().executedPlan().toString()
        rows = found.collect()
    finally:
        fresh.conf.unset("dimvault.broadcastBytes")
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert len(rows) == 1000
    assert all(r["customer_sk"] == (r["customer_id"] + 100 if r["customer_id"] < 50 else None) for r in rows)


def test_star_report_never_sorts_the_sales(fresh, monkeypatch):
    tables = {
        "facts": "select id sale_id, if(id < 90, 7, id) customer_sk, id % 5 product_id, id % 3 store_sk, 1 quantity, 2.50 total_amount from range(100)",
        "customers": "select id customer_sk, concat('c', id) full_name from range(95)",
        "products": "select id product_id, concat('p', id) product_name from range(4)",
        "stores": "select id store_sk, concat('s', id) store_name from range(3)",
    }
    warehouse = SimpleNamespace(**{name: lambda rows=rows: fresh.sql(rows) for name, rows in tables.items()})
    monkeypatch.setattr(retail, "retail", lambda spark, folder: warehouse)
    fresh.conf.set("dimvault.broadcastBytes", "0")
    try:
        report = retail.sales_star_report(fresh, "")
        plan, rows = _plan(report), report.collect()
    finally:
        fresh.conf.unset("dimvault.broadcastBytes")
    assert plan.count("ShuffledHashJoin") == 3 and "SortMergeJoin" not in plan
    assert sorted((r["sale_id"], r["full_name"], r["product_name"], r["store_name"]) for r in rows) == [
        (i, "c7" if i < 90 else f"c{i}" if i < 95 else None, f"p{i % 5}" if i % 5 < 4 else None, f"s{i % 3}") for i in range(100)]


def test_more_rows_are_sorted_by_more_tasks(fresh, monkeypatch):
    monkeypatch.setattr(keys, "SORTED_ROWS", 100)
    shared_folder(fresh)
    df = fresh.range(2000).selectExpr("id % 3 g", "(id * 7919) % 2000 k")
    numbered = assign_sequence(df, ["g", "k"], 5, "sk", rows=2000)
    assert numbered.rdd.getNumPartitions() == 20
    out = sorted((r["g"], r["k"], r["sk"]) for r in numbered.collect())
    assert [sk for _, _, sk in out] == list(range(6, 2006))


def test_type2_outcomes_share_one_join_with_the_staged_rows(fresh):
    shared_folder(fresh)
    current = fresh.sql("""select id customer_sk, id customer_id, 'Ann' full_name, 'Oslo' city, 'a@example.com' email,
                           date'2025-01-01' start_date, date'9999-12-31' end_date, true is_current from range(1, 5)""")
    staged = fresh.sql("""select date'2025-03-03' load_date, id customer_id, 'Ann' full_name, if(id = 2, 'Rome', 'Oslo') city,
                          'a@example.com' email from range(2, 7)""")
    step = replay_type2(current, changes(staged, RETAIL_CUSTOMER), RETAIL_CUSTOMER, 4)
    for table in (step.current, step.closed):  # the join that is left adds the offsets of new surrogate keys
        assert _plan(table).count("Join") == 1
    assert sorted((r["customer_sk"], r["customer_id"], r["city"]) for r in step.current.collect()) == [
        (1, 1, "Oslo"), (3, 3, "Oslo"), (4, 4, "Oslo"), (5, 2, "Rome"), (6, 5, "Oslo"), (7, 6, "Oslo")]
    assert [(r["customer_sk"], str(r["end_date"])) for r in step.closed.collect()] == [(2, "2025-03-03")]
