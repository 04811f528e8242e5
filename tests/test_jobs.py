"""Jobs write their outputs, and the end-to-end refresh resumes after a stop."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwise import catalog, schemas
from shelfwise.operators import quality
from shelfwise.plans import catalog as plans_catalog
from shelfwise.plans import jobs
from shelfwise.sources import tables


def _raw(spark, folder):
    return {n: tables.load(spark, folder, n) for n in schemas.SOURCE_SCHEMAS}


def test_end_to_end_resumes_after_stop(spark, data_root, scratch, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    raw = _raw(spark, folder)
    real = jobs.supplier_analytics_run

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(jobs, "supplier_analytics_run", stopped)
    with pytest.raises(RuntimeError):
        jobs.end_to_end_refresh(spark, raw, scratch)
    finished = sorted(os.listdir(os.path.join(scratch, "_stages")))
    assert finished == sorted(["audit", "clean", "load", "business_reports", "exploratory_report", "forecast",
                               "replenishment_plan"])
    model_time = os.path.getmtime(os.path.join(scratch, "forecast", "model"))
    monkeypatch.setattr(jobs, "supplier_analytics_run", real)
    result = jobs.end_to_end_refresh(spark, raw, scratch)
    assert os.path.getmtime(os.path.join(scratch, "forecast", "model")) == model_time
    expected = catalog.decide(spark, folder)
    key = ["store_id", "product_id", "closing_stock", "reorder_point"]
    assert sorted(map(tuple, result.select(*key).collect())) == sorted(map(tuple, expected.select(*key).collect()))
    again = jobs.end_to_end_refresh(spark, raw, scratch)
    assert again.count() == result.count()


def test_business_report_export_writes_reports(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    got = {r.report: r.rows for r in jobs.business_report_export(spark, _raw(spark, folder), scratch).collect()}
    assert got["store_stockout_rates"] == catalog.store_stockout_rates(spark, folder).count()
    assert got["high_revenue_low_margin"] == catalog.high_revenue_low_margin(spark, folder).count()
    first = open(next(os.path.join(scratch, "supplier_ranking", f) for f in os.listdir(
        os.path.join(scratch, "supplier_ranking")) if f.endswith(".csv"))).readline().strip()
    assert first.split(",")[:2] == ["supplier_id", "supplier_name"]


def test_write_table_round_trip(spark, scratch):
    # made-up promotion rows with awkward text for the round trip
    rows = [("PR1", "P1", None, None, None, 'Say "hi", world', None, ""), ("PR2", None, None, None, None, "Crème brûlée", None, None)]
    df = spark.createDataFrame(rows, schemas.FACT_PROMOTIONS)
    tables.write_table(df, scratch, "csv")
    tables.write_table(df, scratch, "csv")
    back = tables.read_table(spark, scratch, "fact_promotions", fmt="csv")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_keeps_text_and_matches_columns_by_name(spark, scratch):
    # made-up rows with blanks, line breaks and quotes at awkward places
    rows = [("007", "  two blanks ", "line\nbreak", None, None), ("8", 'a "quoted", text', "", 3, None)]
    df = spark.createDataFrame(rows, schemas.DIM_SUPPLIER)
    tables.write_table(df.select(*reversed(df.columns)), scratch, "csv")
    back = tables.read_table(spark, scratch, "dim_supplier", fmt="csv")
    assert back.columns == df.columns and sorted(map(tuple, back.collect())) == sorted(rows)


def test_csv_sales_without_arrival_time_load_and_bad_values_fail(spark, data_root, scratch):
    sales = tables.load(spark, os.path.join(data_root, "sf0.001"), "fact_sales").limit(50)
    tables.write_table(sales.drop("loaded_at"), f"{scratch}/ok", "csv")
    back = tables.read_table(spark, f"{scratch}/ok", "fact_sales", fmt="csv")
    assert back.columns == sales.columns and back.where("loaded_at IS NULL").count() == 50
    tables.write_table(sales.withColumn("quantity", F.lit("many")), f"{scratch}/bad", "csv")
    with pytest.raises(Exception, match="many|MALFORMED"):
        tables.read_table(spark, f"{scratch}/bad", "fact_sales", fmt="csv").collect()
    tables.write_table(sales.drop("quantity"), f"{scratch}/short", "csv")
    with pytest.raises(ValueError, match="quantity"):
        tables.read_table(spark, f"{scratch}/short", "fact_sales", fmt="csv")


def test_read_table_fails_on_undeclared_types(spark, scratch):
    path = os.path.join(scratch, "bad.parquet")
    fields = ", ".join(f"{f.name} string" for f in schemas.DIM_SUPPLIER.fields)
    spark.createDataFrame([("S", "x", "y", "not a number", "0")], fields).write.parquet(path)
    with pytest.raises(ValueError, match="base_lead_time_days"):
        tables.read_table(spark, path, "dim_supplier")


def test_star_schema_load_counts(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {r.table_name: r for r in plans_catalog.star_schema_load(spark, folder).collect()}
    assert got["fact_sales"].rows_loaded == 57_022 and got["fact_inventory"].rows_loaded == 107_635
    for name, row in got.items():
        assert row.rows_read == tables.load(spark, folder, name).count() == row.rows_loaded + row.rows_rejected
        assert spark.table(name).count() == row.rows_loaded
    assert spark.table("fact_sales").select("transaction_id").distinct().count() == 57_022


def test_registered_names(spark, data_root):
    names = [r["name"] for r in plans_catalog.register_star(spark, os.path.join(data_root, "sf0.001")).collect()]
    assert len(names) == len(set(names)) == 11 and "scenarios" not in names
    assert spark.sql("SELECT count(*) FROM fact_sales").first()[0] > 0


def test_faults_hit_their_shares_and_clean_away(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    clean = quality.analysis_sales(tables.load(spark, folder, "fact_sales"))
    dirty = quality.inject_faults(clean).persist()
    n = clean.count()
    hit = dirty.agg(F.sum("copy_no"), *[F.count_if(F.expr(fault)) for fault in ("selling_price <= 0", "quantity < 0", "discount_pct IS NULL")]).first()
    for found, rate in zip(hit, (0.004, 0.0015, 0.001, 0.003)):
        assert found == pytest.approx(rate * n, rel=0.1)
    columns = [f.name for f in schemas.FACT_SALES.fields]
    assert quality.clean_sales(dirty).select(columns).exceptAll(clean.select(columns)).isEmpty()
    dirty.unpersist()


def test_refresh_query_resumes_and_starts_anew(spark, data_root, scratch, monkeypatch):
    calls = []

    def refresh(session, raw, out):
        calls.append(out)
        if len(calls) == 1:
            raise RuntimeError("stopped for the test")
        return session.range(1)

    monkeypatch.setattr(jobs, "end_to_end_refresh", refresh)
    folder = os.path.join(scratch, "tables")
    os.symlink(os.path.join(data_root, "sf0.001"), folder)
    with pytest.raises(RuntimeError):
        plans_catalog.end_to_end_refresh(spark, folder)
    plans_catalog.end_to_end_refresh(spark, folder)
    plans_catalog.end_to_end_refresh(spark, folder)
    assert calls[0] == calls[1] != calls[2]
