"""Train a binary classifier on historical data and score new rows."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergauge.functions.rates import total
from ordergauge.sources.scratch import workspace

# By default, models train on rows before this date and score the rest.
TRAINING_CUTOFF = date(2018, 6, 1)


def with_probability(
    estimator: LogisticRegression,
    train_df: DataFrame,
    scoring_df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Fit on the labelled rows of ``train_df`` and add the probability of label 1 to ``scoring_df``.

    If either class is missing from the training data, the model cannot be fitted and every row
    gets the Laplace-smoothed positive rate instead.
    """
    label_col = estimator.getLabelCol()
    # Fitting makes multiple passes over the data, so materialize the features first.
    with workspace(train_df.sparkSession) as materialize_temp:
        labelled_df = materialize_temp(
            train_df.select(label_col, estimator.getFeaturesCol()).dropna(
                subset=label_col
            )
        )
        num_examples, num_positives = labelled_df.agg(
            F.count("*"), total(label_col)
        ).first()
        if num_positives in (0, num_examples):
            return scoring_df.withColumn(
                output_col, F.lit((num_positives + 1) / (num_examples + 2))
            )
        predictions = estimator.fit(labelled_df).transform(scoring_df)
    return predictions.select(
        *scoring_df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )
