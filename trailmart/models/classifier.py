"""Logistic regression on numeric and categorical feature columns."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trailmart.runtime import materialize

_NUM_HASH_FEATURES = 2**12


def train_classifier(
    examples: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    model_path: str,
    penalty: float,
) -> None:
    """Train a classifier on the boolean `label_column` and save it to `model_path`.

    Categorical features are hashed, so their cardinality can be high or unknown. `penalty` is the
    L2 strength, divided by the example count: it stabilizes small samples and barely affects large ones.
    """
    labelled = examples.select(
        *feature_columns, col(label_column).cast("double").alias("label")
    )
    # Add one example per class with null features so the fit is defined for any input, even empty.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    training_data = materialize(
        labelled.unionByName(pseudo_examples, allowMissingColumns=True)
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=feature_columns, outputCol="features"
    )
    regression = LogisticRegression(
        regParam=penalty / training_data.count(),
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    PipelineModel([hasher, regression.fit(hasher.transform(training_data))]).save(
        model_path
    )


def with_score(df: DataFrame, model_path: str) -> DataFrame:
    """Add `score`, the positive-class probability predicted by the model at `model_path`."""
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("score")
    )
