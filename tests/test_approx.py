"""Approximate aggregates stay within their stated error of exact DuckDB answers."""

import duckdb

from starmart import jobs


def within(got, exact, small_exact=50):
    keys = set(exact)
    assert set(got) == keys
    close = 0
    for k in keys:
        e, g = exact[k], got[k]
        if e < small_exact:
            assert abs(g - e) <= 1, (k, g, e)
        assert abs(g - e) <= 0.3 * e + 1, (k, g, e)
        close += abs(g - e) <= 0.1 * e
    assert close >= 0.95 * len(keys)


def test_distinct_reviewers_per_business(spark, sf_dir):
    exact = dict(duckdb.sql(f"SELECT business_id, count(DISTINCT user_id) FROM '{sf_dir}/reviews.parquet' "
                            "GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in jobs.approx_distinct_reviewers_per_business(spark, sf_dir).collect()}
    within(got, exact)


def test_monthly_active_reviewers(spark, sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = dict(con.sql(
        f"SELECT CAST(date_trunc('month', timezone('UTC', date)) AS DATE), count(DISTINCT user_id) "
        f"FROM '{sf_dir}/reviews.parquet' WHERE date IS NOT NULL GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in jobs.approx_monthly_active_reviewers(spark, sf_dir).collect()}
    within(got, exact)


def _rank_ok(values, q, v):
    values = sorted(values)
    n = len(values)
    lo = max(0, int(q * n - 0.01 * n) - 1)
    hi = min(n - 1, int(q * n + 0.01 * n) + 1)
    return values[lo] <= v <= values[hi]


def test_review_length_percentiles(spark, sf_dir):
    rows = duckdb.sql(f"SELECT stars, len(regexp_extract_all(text, '\\S+')) FROM '{sf_dir}/reviews.parquet' "
                      "WHERE text IS NOT NULL").fetchall()
    groups = {}
    for s, n in rows:
        groups.setdefault(s, []).append(n)
    got = {r.stars: r for r in jobs.approx_review_length_percentiles(spark, sf_dir).collect()}
    assert set(got) == set(groups)
    for s, values in groups.items():
        r = got[s]
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, q, v)


def test_stars_quantiles_by_city(spark, sf_dir):
    rows = duckdb.sql(
        f"SELECT lower(regexp_replace(b.city, '^\\s+|\\s+$', '', 'g')), r.stars "
        f"FROM '{sf_dir}/reviews.parquet' r JOIN (SELECT DISTINCT business_id, city FROM "
        f"'{sf_dir}/businesses.parquet') b ON r.business_id = b.business_id WHERE r.stars IS NOT NULL").fetchall()
    groups = {}
    for c, s in rows:
        groups.setdefault(c, []).append(s)
    got = {r.city_key: r for r in jobs.approx_stars_quantiles_by_city(spark, sf_dir).collect()}
    assert set(got) == set(groups)
    for c, values in groups.items():
        r = got[c]
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(values, q, v)
