"""The warehouse's own checks: keys, elite marts, segments and the learned sentiment model."""

import numpy as np
import pytest

from starmart import jobs
from starmart.plans import quality, sentiment_model
from starmart.sources.tables import read_source


def test_key_report_accepts_the_warehouse_and_rejects_a_broken_key(spark, small_dir):
    report = {(r.table_name, r.column_name): r for r in jobs.warehouse_key_report(spark, small_dir).collect()}
    assert set(report) == {(t, c) for t, c, _ in quality.MART_REFERENCES}
    assert all(r.unmatched_rows == r.repeated_keys == 0 for (_, c), r in report.items() if c in quality.OWN_KEYS)
    facts = spark.createDataFrame([(1, "u", 1, 1, "b", 1)], (
        "since_id long, user_id string, quarter_id long, zone_id long, business_id string, category_id int"))
    tables = dict.fromkeys({t for pair in quality.MART_REFERENCES for t in (pair[0], pair[2])}, facts)
    assert {r.ref_rows for r in quality.checked_key_report(tables).collect()} == {1}
    with pytest.raises(ValueError, match="zone_id"):
        quality.checked_key_report({**tables, "dim_zone": facts.union(facts)})


def test_segments_hold_members_near_their_own_centre(spark, small_dir):
    rows = jobs.segment_members(spark, small_dir).toPandas()
    points = np.column_stack([np.log(rows.reviews), rows.avg_stars])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centres = np.stack([points[rows.segment == k].mean(axis=0) for k in range(1, 5)])
    distances = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) + 1 == rows.segment) >= 0.99
    assert distances[np.arange(len(rows)), rows.segment - 1].sum() <= 0.45 * (points ** 2).sum()


def test_sentiment_model_on_held_out_reviews(spark, sf_dir):
    _, report = sentiment_model.train(read_source(spark, sf_dir, "reviews"))
    assert report.accuracy >= 0.80 and report.roc_auc >= 0.85
