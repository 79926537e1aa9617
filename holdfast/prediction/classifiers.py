"""Tree ensemble churn classifiers, built as MLlib pipelines with null imputation and categorical encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.prediction.examples import (
    CATEGORICAL_FEATURES,
    EXAMPLE_KEY,
    NUMERIC_FEATURES,
)
from holdfast.prediction.training import SEED, training_set

# Fallback prediction when there is no training data.
DEFAULT_CHURN_PROBABILITY = 0.0

# The numeric sentinel is below all normal values, so a single tree split can isolate missing values.
_MISSING_NUMBER = -1
_MISSING_CATEGORY = "(missing)"

# Declare both classes so each gets a probability even if the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def boosted_trees() -> GBTClassifier:
    return GBTClassifier(
        maxIter=20, maxDepth=3, stepSize=0.3, minInstancesPerNode=20, seed=SEED
    )


def random_forest() -> RandomForestClassifier:
    # Most features are rare one-hot indicators, so the default sqrt subset would seldom include a numeric feature.
    forest = RandomForestClassifier(
        numTrees=50, maxDepth=7, minInstancesPerNode=20, seed=SEED
    )
    return forest.setFeatureSubsetStrategy("onethird")


def fit(
    classifier: Estimator,
    examples: DataFrame,
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> PipelineModel | None:
    """Fit a pipeline on all examples, or return None if there are none. The input is scanned several times.

    Every categorical value, however rare, is one-hot encoded into a sparse vector. Values not seen during
    training are encoded as all zeros.
    """
    row_count = examples.count()
    if not row_count:
        return None
    examples = _impute_nulls(examples)
    encoder = _build_feature_pipeline(numeric_cols, categorical_cols).fit(examples)
    # Treat one-hot features as continuous: the splits are the same, and MLlib then accepts any number of examples.
    encoded = (
        encoder.transform(examples)
        .withMetadata("label", _BINARY_LABEL_METADATA)
        .withMetadata("features", {})
    )
    # Tree training stores a bin for every feature of every example, even when the vectors are sparse.
    feature_count = len(numeric_cols) + sum(map(len, encoder.stages[0].labelsArray))
    model = classifier.fit(
        training_set(
            encoded, EXAMPLE_KEY, ["label", "features"], row_count, feature_count
        )
    )
    return PipelineModel([*encoder.stages, model])


def with_churn_probability(
    model: PipelineModel | None, examples: DataFrame
) -> DataFrame:
    if model is None:
        return examples.withColumn(
            "churn_probability", F.lit(DEFAULT_CHURN_PROBABILITY)
        )
    scored = model.transform(_impute_nulls(examples))
    return scored.withColumn("churn_probability", vector_to_array("probability")[1])


def get_feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return the importance of each input column, summing over the one-hot features of categorical columns."""
    indexer, _, assembler, ensemble = model.stages
    labels_by_column = dict(
        zip(indexer.getInputCols(), indexer.labelsArray, strict=True)
    )
    numeric_cols = assembler.getInputCols()[: -len(labels_by_column)]
    source_cols = [
        *numeric_cols,
        *(name for name, labels in labels_by_column.items() for _ in labels),
    ]
    importances = dict.fromkeys(source_cols, 0.0)
    for name, importance in zip(
        source_cols, ensemble.featureImportances.toArray().tolist(), strict=True
    ):
        importances[name] += importance
    return importances


def _build_feature_pipeline(
    numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> Pipeline:
    index_cols = [f"{name}_rank" for name in categorical_cols]
    one_hot_cols = [f"{name}_indicators" for name in categorical_cols]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=list(categorical_cols),
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
            ),
        ]
    )


def _impute_nulls(examples: DataFrame) -> DataFrame:
    """Fill nulls with sentinels. Prefix categories to avoid sentinel collisions and empty names, which MLlib rejects."""
    prefixed = {
        name: F.concat(F.lit("="), name)
        for name in CATEGORICAL_FEATURES
        if name in examples.columns
    }
    return (
        examples.withColumns(prefixed).fillna(_MISSING_NUMBER).fillna(_MISSING_CATEGORY)
    )
