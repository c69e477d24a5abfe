"""Sketch-based queries against exact answers, within their stated error."""

from __future__ import annotations

import os

import pytest

from kestrel.plans import access_log
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_distinct_clients_within_error(spark, which):
    base = os.path.join(data_root(), which)
    exact = {r[0].replace(tzinfo=None) if r[0].tzinfo else r[0]: r[1]
             for r in duck_for(base).sql(access_log.EXACT_CLIENTS_PER_HOUR_SQL).fetchall()}
    got = {r["hour_start"]: r["clients_estimate"]
           for r in access_log.approx_distinct_clients_per_hour(spark, base).collect()}
    assert set(got) == set(exact)
    errors = sorted(abs(got[h] - exact[h]) / exact[h] for h in exact)
    assert errors[-1] <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_bytes_quantiles_within_rank_error(spark, which):
    base = os.path.join(data_root(), which)
    sql = f"SELECT status, bytes FROM ({access_log.PARSE_ACCESS_LOG_SQL}) p WHERE bytes IS NOT NULL"
    values = {}
    for status, b in duck_for(base).sql(sql).fetchall():
        values.setdefault(status, []).append(b)
    got = {r["status"]: (r["p50"], r["p95"]) for r in access_log.approx_bytes_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for status, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, est in zip((0.5, 0.95), got[status]):
            below = sum(v < est for v in vals)
            at_most = sum(v <= est for v in vals)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1
