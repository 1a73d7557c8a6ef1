from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from geomart.plans import modeling
from geomart.plans.cleaning import cleaned_model


def test_low_score_model_beats_the_bar_on_held_out_reviews(spark, mid_dir):
    scored = modeling.review_score_model(spark, mid_dir)
    reviews = cleaned_model(spark, mid_dir).tables["order_reviews"]
    test = reviews.where(modeling.held_out(F.col("review_id")))
    assert scored.count() == test.count()
    assert scored.where((F.col("p_low") < 0) | (F.col("p_low") > 1)).count() == 0
    labelled = scored.join(test.select("review_id", (F.col("review_score") <= 2).cast("double").alias("label")),
                           "review_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="label",
                                        metricName="areaUnderROC").evaluate(labelled)
    assert auc >= 0.62


def test_features_use_no_review_content(spark, small_dir):
    feats = modeling.review_features(cleaned_model(spark, small_dir).tables)
    assert set(feats.columns) == {"review_id", "label", *modeling.FEATURES}
