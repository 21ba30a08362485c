"""Each exact report against its reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from vintner.plans import catalog, lifecycle
from vintner.plans.reference_sql import reference_sql, reference_sql_names

TABLES = ["lab_csv_lines", "lab_samples", "scoring_batches", "experiments", "runs", "run_tags",
          "run_metrics", "run_params", "model_versions", "release_files", "registry_states"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return (v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _folders(root):
    out = [f"{root}/sf0.01"]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd") if not os.path.isdir(f"{root}/odd") else f"{root}/odd"
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def engines(data_root):
    out = []
    for folder in _folders(data_root):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        out.append((folder, con))
    return out


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 3)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, want):
    """Equal as multisets of rows, floats compared with a tight tolerance."""
    if len(got) != len(want):
        return False
    if Counter(got) == Counter(want):
        return True
    return all(_close(g, w) for g, w in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)))


def _raw(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_raw(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _raw(x)) for k, x in v.items()))
    return _norm(v)


@pytest.mark.parametrize("name", reference_sql_names())
def test_report_matches_reference_sql(spark, engines, name):
    for folder, con in engines:
        query = getattr(catalog, name, None) or getattr(lifecycle, name)
        got = [tuple(_raw(x) for x in r) for r in query(spark, folder).collect()]
        want = [tuple(_raw(x) for x in r) for r in con.execute(reference_sql(name)).fetchall()]
        assert same_rows(got, want), f"{name} differs on {folder}: {got[:2]} vs {want[:2]}"
