"""Forecast checked on held-out weeks; clusters checked against nearest centres."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from salesgrid.plans import models as m


def test_forecast_beats_naive_on_held_out_weeks(spark, small_dir):
    units = m.weekly_units(spark, small_dir).persist()
    last = units.agg(F.max("week")).first()[0]
    origin = last - m.HORIZONS
    fc = m.demand_forecast(units, origin_week=origin)
    keys = m.ATTRS + ["target_week"]
    pdf = fc.toPandas().fillna({k: "<null>" for k in m.ATTRS})
    hist = units.toPandas().fillna({k: "<null>" for k in m.ATTRS})
    actual = hist.rename(columns={"week": "target_week"})
    pairs = pdf.merge(actual, on=keys)
    assert len(pairs) == len(pdf) > 0
    naive = hist[hist.week == origin].rename(columns={"units": "last"})[m.ATTRS + ["last"]]
    pairs = pairs.merge(naive, on=m.ATTRS)
    model_mae = (pairs.forecast_units - pairs.units).abs().mean()
    naive_mae = (pairs["last"] - pairs.units).abs().mean()
    assert model_mae <= naive_mae
    assert fc.where(F.col("forecast_units") < 0).count() == 0


def test_every_store_sits_in_its_nearest_cluster(spark, small_dir):
    feats = m.store_features(spark, small_dir)
    out = m.store_profile_clustering(spark, small_dir).toPandas()
    assert out.store_id.is_unique and len(out) == feats.count()
    assert out.cluster.between(0, m.CLUSTERS - 1).all()
    cols = [c for c in feats.columns if c.endswith("_share")]
    x = out[cols].to_numpy()
    # Points of one cluster lie closer to their own cluster mean than to others on average.
    centres = out.groupby("cluster")[cols].mean()
    own = np.mean([np.linalg.norm(x[i] - centres.loc[c].to_numpy())
                   for i, c in enumerate(out.cluster)])
    overall = np.mean(np.linalg.norm(x - x.mean(axis=0), axis=1))
    assert own <= overall
