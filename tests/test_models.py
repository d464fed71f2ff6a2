"""Price models on planted data and on the landed tables."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from gridlens.operators import forecast as FC
from gridlens.operators import forests as trees
from gridlens.operators.forests import fit_forests, importance_table, predict_forests
from gridlens.plans import forecast
from gridlens.sources.sinks import write_table


def _planted(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for node in (1, 2):
        for i in range(n):
            a, b, c = rng.normal(size=3) * [10, 5, 100]
            d = a + b - c  # exactly collinear, as net surplus is
            y = 3.0 + 2.0 * a - 1.5 * b + 0.01 * c + node + rng.normal() * 0.1
            rows.append((node, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), float(a), float(b), float(c), float(d), float(y)))
    return spark.createDataFrame(rows, "node_id bigint, datetime timestamp_ntz, a double, b double, c double, d double, label double")


def test_least_squares_matches_numpy_with_collinear_feature(spark):
    df = _planted(spark)
    feats = ["a", "b", "c", "d"]
    coefs = FC.fit_linear(df, feats)
    pred = FC.predict_linear(coefs, df, feats).select("node_id", "datetime", "predicted").toPandas()
    pdf = df.toPandas()
    for node, g in pdf.groupby("node_id"):
        x = np.column_stack([np.ones(len(g)), g[feats].to_numpy()])
        beta, *_ = np.linalg.lstsq(x, g["label"].to_numpy(), rcond=None)
        want = x @ beta
        got = pred[pred.node_id == node].sort_values("datetime")["predicted"].to_numpy()
        assert np.allclose(got, want[np.argsort(g["datetime"].to_numpy())], atol=1e-6)


def test_forests_beat_the_mean_and_depend_on_rows_alone(spark, scratch):
    df = _planted(spark, n=300)
    split = FC.chronological_split(df, "datetime")
    feats = ["a", "b", "c", "d"]
    train = split.where("split = 'train'")
    write_table(fit_forests(train, feats, trees=20, depth=6), f"{scratch}/forests")
    forests = spark.read.parquet(f"{scratch}/forests")
    assert sorted(map(tuple, forests.groupBy("node_id").count().collect())) == [(1, 20), (2, 20)]
    p = predict_forests(forests, split.where("split = 'test'"), feats).toPandas()
    train_rows = train.toPandas()
    for node, g in p.groupby("node_id"):
        seen = train_rows[train_rows.node_id == node].label
        assert np.mean(np.abs(g.label - g.predicted)) < 0.5 * np.mean(np.abs(g.label - seen.mean()))
        assert g.predicted.between(seen.min(), seen.max()).all()
    again = fit_forests(train.orderBy("label").repartition(3), feats, trees=20, depth=6)
    assert sorted(map(str, again.collect())) == sorted(map(str, forests.collect()))
    imp = importance_table(forests, feats).toPandas()
    for _, g in imp.groupby("node_id"):
        assert abs(g.importance.sum() - 1.0) < 1e-9 and sorted(g["rank"]) == [1, 2, 3, 4]


def test_trees_grown_together_equal_trees_grown_alone():
    rng = np.random.default_rng(8)
    x, y = np.round(rng.normal(size=(3, 400)), 1), np.round(rng.normal(size=400), 2)
    largest, binned = trees._binned(x, 16)

    def grown(*seeds):
        return trees._grow(largest, binned, y, 7, [np.random.default_rng(s) for s in seeds])

    together = grown(1, 2, 3)
    for tree, alone in zip(together, [grown(s)[0] for s in (1, 2, 3)], strict=True):
        assert all(np.array_equal(a, b) for a, b in zip(tree, alone, strict=True))
    # The first split is the best of all: no other leaves a smaller squared error.
    drawn = np.random.default_rng(1).integers(400, size=400)
    x, y = x[:, drawn], y[drawn]

    def error(f, at):
        return sum(part.var() * len(part) for part in (y[x[f] <= at], y[x[f] > at]) if len(part))

    feature, threshold = together[0][0][0], together[0][1][0]
    assert error(feature, threshold) <= min(error(f, at) for f in range(3) for at in largest[f]) + 1e-9


def test_forest_of_equal_labels_and_missing_features(spark):
    rows = [(1, None if i % 2 else 1.0, 5.0) for i in range(20)] + [(2, float(i % 2) if i % 2 else None, float(i % 2)) for i in range(20)]
    df = spark.createDataFrame(rows, "node_id bigint, x double, label double")
    forests = fit_forests(df, ["x"], trees=3, depth=2)
    found = predict_forests(forests, df.unionByName(df.withColumn("node_id", F.lit(3).cast("long"))), ["x"]).collect()
    assert len(found) == 40 and all(r.predicted == r.label for r in found)
    assert {(r.node_id, r.importance) for r in importance_table(forests, ["x"]).collect()} == {(1, 1.0), (2, 1.0)}


def test_linear_forecast_on_landed_tables(spark, sf001, scratch):
    model_dir = f"{scratch}/linear_model"
    pred = forecast.linear_price_forecast(spark, sf001, model_dir=model_dir)
    metrics = FC.forecast_metrics(pred).collect()
    assert metrics and all(m.mae >= 0 and m.test_rows > 0 for m in metrics)
    assert spark.read.parquet(model_dir).count() == 11 * len(metrics)
