"""Classifiers over question text, as Spark ML pipelines that can be saved and loaded."""

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from gradeloop.functions.sql import with_columns
from gradeloop.functions.text import TOKEN_PATTERN
from gradeloop.scaling.partitions import limit_partitions

# Feature hashing bounds the model size without dropping any tokens.
NUM_FEATURES = 1 << 16


def _build_feature_stages() -> list[Transformer]:
    return [
        RegexTokenizer(
            inputCol="question", outputCol="tokens", pattern=TOKEN_PATTERN, gaps=False
        ),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
    ]


def train_pass_model(examples: DataFrame) -> PipelineModel:
    """Train a logistic regression that predicts `passed` from `question`."""
    # Without standardization, regularization shrinks rare tokens the most, and they are the noisiest.
    regression = LogisticRegression(
        family="binomial",
        regParam=0.01,
        standardization=False,
        maxIter=30,
        probabilityCol="odds",
    )
    training_df = examples.selectExpr("question", "CAST(passed AS DOUBLE) AS label")
    return Pipeline(stages=[*_build_feature_stages(), regression]).fit(training_df)


def predict_pass(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted `probability` that the answer to each row's `question` passes.

    Rounding to six decimals hides the noise from floating-point summation order in training.
    """
    predictions = with_columns(model.transform(df), odds=vector_to_array("odds"))
    return predictions.selectExpr(*df.columns, "round(odds[1], 6) AS probability")


def train_class_model(examples: DataFrame) -> PipelineModel:
    """Train a classifier that predicts the subject `class_id` from `question`.

    Complement naive Bayes (Rennie et al., 2003) trains in one pass and handles class imbalance.
    """
    indexer = StringIndexer(
        inputCol="class_id", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(examples)
    stages = [
        *_build_feature_stages(),
        NaiveBayes(modelType="complement"),
        IndexToString(
            inputCol="prediction", outputCol="class_name", labels=indexer_model.labels
        ),
    ]
    return Pipeline(stages=stages).fit(
        indexer_model.transform(limit_partitions(examples))
    )


def predict_class(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `predicted_class` for each row's `question`."""
    predictions = model.transform(df)
    return predictions.selectExpr(
        *df.columns, "CAST(class_name AS INT) AS predicted_class"
    )
