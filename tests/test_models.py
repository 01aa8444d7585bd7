"""Models beat the mean on held-out ratings."""

from __future__ import annotations

from pyspark.sql import functions as F
from marquee.plans.models import DEFAULT_CUTOFF, predict_rating
from marquee.sources.tables import load_tables

from compare import duckdb_rows


def _rmse(df, pred):
    return df.agg(F.sqrt(F.avg((F.col(pred) - F.col("rating")) ** 2))).first()[0]


def test_predict_rating_beats_training_mean(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = predict_rating(*load_tables(spark, path))
    _, rows = duckdb_rows(path, f"""
        WITH j AS (SELECT r.* FROM ratings r JOIN users u USING (user_id) JOIN movies m USING (movie_id)
                   WHERE rating BETWEEN 1 AND 5),
        tr AS (SELECT avg(rating) AS mu FROM j WHERE ts_epoch < {DEFAULT_CUTOFF})
        SELECT sqrt(avg((rating - mu) ^ 2)), count(*) FROM j, tr WHERE ts_epoch >= {DEFAULT_CUTOFF}""")
    mean_rmse, n_test = rows[0]
    assert got.count() == n_test
    assert got.where("predicted < 1 OR predicted > 5").count() == 0
    assert _rmse(got, "predicted") <= 0.95 * mean_rmse
