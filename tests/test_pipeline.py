"""Lake pipelines: round trips, reruns, incremental loads and the plans Spark picks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from borderlake.operators import cleaning, modeling
from borderlake.plans import pipeline, tables
from borderlake.schemas import I94_FACT, IMMIGRANTS, LAKE_TABLES
from borderlake.sources import lake


def _sources(spark, src):
    return pipeline.RawInputs(tables.admissions(spark, src), tables.airport_codes(spark, src),
                              tables.city_demographics(spark, src))


def _rows(df):
    return sorted(map(str, df.collect()))


def test_build_lake_checks_and_rerun(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/lake"
    checks = pipeline.build_lake(spark, _sources(spark, small_dir), root)
    assert checks.count() == 12
    assert {r.check_name for r in checks.collect()} == {"key_not_null", "no_duplicate_rows"}
    first = {s.name: _rows(lake.read_table(spark, root, s)) for s in LAKE_TABLES}
    pipeline.build_lake(spark, _sources(spark, small_dir), root)
    second = {s.name: _rows(lake.read_table(spark, root, s)) for s in LAKE_TABLES}
    assert first == second
    assert os.path.isdir(f"{root}/_profiles/admissions.parquet")


def test_months_loaded_in_any_order_equal_full_build(spark, small_dir, scratch_dir):
    full, inc = f"{scratch_dir}/full", f"{scratch_dir}/inc"
    sources = _sources(spark, small_dir)
    pipeline.write_tables(sources, full)
    months = sorted({(int(r[0]), int(r[1])) for r in sources.admissions.select("i94yr", "i94mon").distinct().collect()})
    order = months[::2] + months[1::2]
    for y, m in order:
        pipeline.load_month(spark, sources, inc, y, m)
    y, m = order[0]
    report = pipeline.load_month(spark, sources, inc, y, m).collect()
    assert [r.table_name for r in report] == ["i94_fact"]
    for spec in LAKE_TABLES:
        assert _rows(lake.read_table(spark, full, spec)) == _rows(lake.read_table(spark, inc, spec)), spec.name


def test_partition_values_keep_text_and_empty_tables_keep_columns(spark, scratch_dir):
    df = spark.createDataFrame([(1, "060"), (2, None), (3, "60")], "cicid bigint, port_of_entry string")
    full = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c)
                       for c, t in zip(I94_FACT.columns, [f.dataType for f in I94_FACT.schema.fields])])
    path = f"{scratch_dir}/fact"
    lake.write_partitioned(full, path, "port_of_entry")
    back = lake.read_partitioned(spark, path, I94_FACT)
    assert sorted((r.cicid, r.port_of_entry) for r in back.collect()) == [(1, "060"), (2, None), (3, "60")]
    empty = f"{scratch_dir}/empty"
    lake.write_partitioned(full.where("false"), empty, "year")
    got = lake.read_partitioned(spark, empty, I94_FACT)
    assert got.count() == 0 and got.columns == I94_FACT.columns


def test_second_write_replaces_first(spark, small_dir, scratch_dir):
    dim = tables.immigrants(spark, small_dir)
    path = f"{scratch_dir}/imm"
    lake.write_partitioned(dim.limit(10), path, "birth_country")
    lake.write_partitioned(dim, path, "birth_country")
    back = lake.read_partitioned(spark, path, IMMIGRANTS)
    assert _rows(back) == _rows(dim)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_stays_in_the_jvm_and_pushes_null_tests(spark, small_dir):
    fact = modeling.build_fact_i94(cleaning.clean_immigration(tables.admissions(spark, small_dir)))
    plan = _plan(fact)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(cicid)" in plan


def test_lake_scan_prunes_years(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/lake"
    lake.write_table(tables.fact(spark, small_dir), root, I94_FACT)
    month = lake.read_month(spark, root, 2016, 4)
    plan = _plan(month)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert month.where((F.col("year") != 2016) | (F.col("i94_month") != 4)).count() == 0


def test_missing_profile_reads_input_once(spark, small_dir):
    from borderlake.operators import profiling

    plan = _plan(profiling.missing_profile(tables.admissions(spark, small_dir)))
    assert plan.count("FileScan parquet") == 1


def test_fact_traveller_join_shuffles_each_side_once(spark, small_dir):
    from borderlake.operators import star

    st = tables.Star(spark, small_dir)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    try:
        for k in saved:
            spark.conf.set(k, "-1")
        plan = _plan(star.join_immigrants(st.fact, st.immigrants))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("hashpartitioning(cicid") == 2
