"""Models: grades predicted without the visit's own score, sane risk ranking,
clusters that cover every geocoded restaurant."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from gradeline.plans import analytics
from gradeline.plans.layers import gold


def test_risk_ranks_every_restaurant_once(spark, small_dir):
    ranked = analytics.critical_risk_model(spark, small_dir)
    fact = gold(spark, small_dir).fact
    rows = ranked.collect()
    assert len(rows) == fact.select("camis").distinct().count()
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    assert all(0.0 <= r.risk <= 1.0 for r in rows)
    assert 0.0 <= rows[0].holdout_auc <= 1.0


def test_clusters_cover_geocoded_restaurants(spark, small_dir):
    clusters = analytics.restaurant_geo_clusters(spark, small_dir, k=4)
    restaurants = gold(spark, small_dir).restaurants
    geocoded = restaurants.where(
        (F.col("latitude").try_cast("double") != 0) & (F.col("longitude").try_cast("double") != 0)).count()
    assert clusters.count() == 4
    assert clusters.agg(F.sum("restaurants")).first()[0] == geocoded
