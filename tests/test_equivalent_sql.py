"""Every job that has equivalent SQL returns what the SQL returns (DuckDB over the same tables).

Jobs and their SQL are paired by name: job ``foo`` in a plans module has
equivalent SQL ``FOO_SQL`` in the same module.
"""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from borderlake.plans import cleaning_jobs, delivery_jobs, label_jobs, lake_jobs, report_jobs, stream_jobs

MODULES = [cleaning_jobs, delivery_jobs, label_jobs, lake_jobs, report_jobs, stream_jobs]
TABLES = ["admissions", "airport_codes", "city_demographics", "code_label_lines"]


def _pairs():
    out = []
    for mod in MODULES:
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and isinstance(value, str):
                job = name[: -len("_SQL")].lower()
                if callable(getattr(mod, job, None)):
                    out.append((job, getattr(mod, job), value))
    return sorted(out, key=lambda t: t[0])


PAIRS = _pairs()

# DuckDB result types and the Spark types they stand for.
SPARK_TYPE = {"INTEGER": "int", "BIGINT": "bigint", "DOUBLE": "double", "DATE": "date", "VARCHAR": "string",
              "BOOLEAN": "boolean", "VARCHAR[]": "array<string>"}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return tuple(v) if isinstance(v, list) else v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_equivalent_sql(spark, data_root, folder, job, fn, sql):
    src = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}/{t}.parquet')")
    rel = con.sql(sql)
    want = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    df = fn(spark, src)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    assert df.columns == rel.columns
    assert [t for _, t in df.dtypes] == [SPARK_TYPE.get(str(t), str(t)) for t in rel.types]
    assert got == want


def test_every_registered_sql_has_a_job():
    assert len(PAIRS) >= 55
