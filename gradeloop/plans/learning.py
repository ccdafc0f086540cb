"""Jobs that train, evaluate and apply classifiers. Models are saved to `out_dir/model`."""

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession

from gradeloop.dataset import Dataset
from gradeloop.functions.sql import (
    with_columns,
    is_in,
    literal,
    alias_expressions,
    create_empty_df,
)
from gradeloop.operators import learning
from gradeloop.settings import CLASSES, SCORE_THRESHOLD
from gradeloop.sources.tables import CORPUS_ROWS
from gradeloop.workspace import materialize, resolve_output_folder, write_report, save


def predict_pass(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = SCORE_THRESHOLD,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a classifier to predict which questions will pass, so quota can be spent on those.

    Each question is labelled by its latest evaluation. A hash-based split holds out 25% of the
    questions as the test set, which is returned with the predicted pass probability.
    """
    out = resolve_output_folder(spark, out_dir, "predict_pass")
    labeled_df = materialize(
        Dataset(spark, data_dir)
        .evaluations()
        .groupBy("question")
        .agg(*alias_expressions(passed=f"max_by(score, id) >= {literal(threshold)}"))
    )
    is_test = "md5(question) < '4'"
    train_df = labeled_df.filter(f"NOT {is_test}")
    test_df = labeled_df.filter(is_test)
    if train_df.isEmpty():
        return with_columns(test_df, probability="0.5D")

    model = learning.train_pass_model(train_df)
    model.save(f"{out}/model")
    predictions_df = save(learning.predict_pass(test_df, model), f"{out}/predictions")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    roc_auc = evaluator.evaluate(
        with_columns(predictions_df, label="CAST(passed AS DOUBLE)")
    )
    write_report(spark, out, held_out_area_under_roc=roc_auc)
    return predictions_df


def classify_questions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Train a subject classifier so that quality can be reported for unlabelled questions.

    Rows whose id is divisible by 5 are held out as the test set. Returns predicted classes for
    the test set and for rows without a valid class.
    """
    out = resolve_output_folder(spark, out_dir, "classify_questions")
    corpus_df = CORPUS_ROWS.read(spark, data_dir, spread=True).selectExpr(
        "row_id",
        f"IF({is_in('class_id', CLASSES)}, class_id, NULL) AS class_id",
        "coalesce(title, '') || ' ' || coalesce(body, '') AS question",
    )
    is_training = "class_id IS NOT NULL AND row_id % 5 != 0"
    if corpus_df.filter(is_training).isEmpty():
        return create_empty_df(
            spark, "row_id bigint, class_id int, predicted_class int"
        )

    model = learning.train_class_model(corpus_df.filter(is_training))
    model.save(f"{out}/model")
    classified_df = learning.predict_class(
        corpus_df.filter(f"NOT ({is_training})"), model
    )
    predictions_df = save(classified_df.drop("question"), f"{out}/predictions")
    accuracy = predictions_df.selectExpr(
        "avg(CAST(predicted_class = class_id AS DOUBLE))"
    ).first()[0]
    write_report(spark, out, held_out_accuracy=accuracy)
    return predictions_df


def label_questions(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: str | None = None,
    pass_model: str | None = None,
    class_model: str | None = None,
) -> DataFrame:
    """Apply the models saved by `predict_pass` and `classify_questions` to a question file.

    Reads the file under `csv` if given, otherwise the dataset's. Pairs with a null question are
    dropped.
    """
    if not (pass_model or class_model):
        raise ValueError("name the folder of at least one saved model")
    pairs_df = (
        Dataset(spark, data_dir).question_file(csv).filter("question IS NOT NULL")
    )
    if pass_model:
        pairs_df = learning.predict_pass(pairs_df, PipelineModel.load(pass_model))
    if class_model:
        pairs_df = learning.predict_class(pairs_df, PipelineModel.load(class_model))
    return pairs_df
