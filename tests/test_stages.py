"""Pipelines of feature stages score as the plain functions do, before and after they are saved."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from cratedigger.operators import features
from cratedigger.operators.stages import GroupImputer, GroupScaler, SmallValues
from cratedigger.plans import preparation
from cratedigger.sources.landed import Landed
from tests.oracle import assert_same

GROUP = ["radar_name"]


@pytest.mark.parametrize("strategy", features.IMPUTE_STRATEGIES)
def test_saved_pipeline_scores_the_same(spark, odd, tmp_path, strategy):
    columns = features.MODEL_FEATURES
    table = features.select_features(spark, odd).cache()
    stages = [GroupImputer(groupCols=GROUP, inputCols=columns, strategy=strategy), GroupScaler(groupCols=GROUP, inputCols=columns),
              SmallValues(inputCols=columns, threshold=0.5)]
    Pipeline(stages=stages).write().save(f"{tmp_path}/plan")
    model = Pipeline.load(f"{tmp_path}/plan").fit(table)
    model.write().save(f"{tmp_path}/model")
    filled = features.imputed(table, GROUP, columns, strategy)
    expected = features.squashed(features.standardized(filled, GROUP, columns), columns, 0.5)
    # Sums of doubles may differ in their last digits with the order of rows.
    found = {(r.radar_name, r.track_id): r for r in PipelineModel.load(f"{tmp_path}/model").transform(table).collect()}
    wanted = expected.collect()
    assert len(found) == len(wanted) > 0 and expected.columns == table.columns
    for row in wanted:
        assert [row[c] for c in columns] == pytest.approx([found[row.radar_name, row.track_id][c] for c in columns], abs=1e-9)


def test_stages_give_the_standard_features(spark, odd):
    table = features.select_features(spark, odd).cache()
    model = Pipeline(stages=[GroupScaler(groupCols=GROUP, inputCols=features.MODEL_FEATURES), SmallValues(inputCols=features.MODEL_FEATURES)]).fit(table)
    assert_same(model.transform(table), odd, features.MEAN_SQUASH_SQL)


def test_saved_preparation_gives_the_standard_features_of_the_rows_it_learnt(spark, sf001, tmp_path):
    landed = Landed(spark, sf001)
    preparation.learn_preparation(landed, f"{tmp_path}/preparation")
    learnt = features.select_features(spark, sf001).select("radar_name", "track_id")
    unknown = learnt.limit(3).selectExpr("'a radar without good targets' AS radar_name", "track_id")
    found = preparation.prepared(learnt.unionByName(unknown), landed, f"{tmp_path}/preparation").collect()
    expected = {(r.radar_name, r.track_id): r[2:] for r in features.mean_squash(spark, sf001).collect()}
    assert len(found) == len(expected) > 0
    for row in found:
        assert row[2:] == pytest.approx(expected[row.radar_name, row.track_id], abs=1e-8)
