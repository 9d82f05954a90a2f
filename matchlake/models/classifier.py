"""Logistic regression on examples with a ``label``, numeric features (``numbers``) and categorical ``tokens``.

Out-of-vocabulary tokens are ignored, so new champions and roles can always be scored.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_append, array_repeat, col, lit

# Training stops on convergence. MLlib also requires iteration and vocabulary limits, which are effectively disabled.
TOLERANCE = 1e-6
UNBOUNDED = 2**31 - 1


def _vectorize_examples(examples: DataFrame) -> DataFrame:
    """Convert ``numbers`` to a vector, appending a constant 0 because MLlib requires at least one feature."""
    return examples.withColumn("numbers", array_to_vector(array_append("numbers", 0.0)))


def fit(
    examples: DataFrame,
    path: str,
    classes: int,
    numbers: int,
    penalty: float,
    standardize: bool = True,
) -> None:
    """Fit a model on labels from 0 to ``classes - 1`` and save it to the new directory ``path``.

    ``numbers`` is the number of numeric features. ``penalty`` is the L2 penalty for the whole training
    set, so its effect shrinks as the set grows. One placeholder example per class, with near-zero
    weight, keeps the model defined when a class is missing or the training set is empty.
    """
    placeholders = examples.sparkSession.range(classes, numPartitions=1).select(
        col("id").alias("label"),
        array_repeat(lit(0.0), numbers).alias("numbers"),
        array().cast("array<string>").alias("tokens"),
        lit(1e-6).alias("weight"),
    )
    training = examples.select(
        col("label").cast("bigint"), "numbers", "tokens", lit(1.0).alias("weight")
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=penalty / (examples.count() + 1),
        standardization=standardize,
        tol=TOLERANCE,
        maxIter=UNBOUNDED,
    )
    stages = [
        CountVectorizer(
            inputCol="tokens", outputCol="token_counts", vocabSize=UNBOUNDED
        ),
        VectorSizeHint(inputCol="numbers", size=numbers + 1),
        VectorAssembler(inputCols=["numbers", "token_counts"], outputCol="features"),
        regression,
    ]
    Pipeline(stages=stages).fit(
        _vectorize_examples(training.unionByName(placeholders))
    ).save(path)


def score(examples: DataFrame, path: str) -> DataFrame:
    """Score examples with the saved model, adding ``prediction`` and a per-class ``probability`` array."""
    scored = PipelineModel.load(path).transform(_vectorize_examples(examples))
    return scored.withColumn("probability", vector_to_array(col("probability")))
