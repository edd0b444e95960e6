"""Saving, loading, replacing and deleting models by name."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors


@pytest.fixture(scope="module")
def fitted(spark):
    rows = spark.createDataFrame([(Vectors.dense(x, x % 3), float(x > 5)) for x in range(12)], ["features", "label"])
    return rows, LogisticRegression(maxIter=5).fit(rows), LogisticRegression(maxIter=1, regParam=1.0).fit(rows)


def test_loaded_models_score_as_before_and_serve_alone(spark, data_dir, tmp_path):
    from driftscope.plans import training_jobs
    root, path = data_dir + "/sf0.001", str(tmp_path)
    listed = training_jobs.saved_model_registry(spark, root, path).collect()
    assert len(listed) > 4 and all(r.test_score == r.reloaded_test_score for r in listed)
    assert [r.registered_at for r in listed] == sorted((r.registered_at for r in listed), reverse=True)
    trained, served = (sorted(training_jobs.batch_scoring(spark, root, model_store=store).collect(), key=lambda r: r.prediction_id)
                       for store in (None, path))
    assert served and served == trained and all(r.score is not None for r in served)
