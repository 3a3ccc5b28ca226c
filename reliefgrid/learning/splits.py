"""Time-based train/test split that holds out the most recent labels for evaluation."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

DEFAULT_TEST_FROM = date(2025, 7, 1)


def data_split(labelled_at: Column, test_from: date) -> Column:
    """Assign ``TRAIN`` or ``TEST`` by label timestamp, or ``UNLABELLED`` if it is null."""
    return (
        F.when(labelled_at.isNull(), UNLABELLED)
        .when(labelled_at.cast("date") < F.lit(test_from), TRAIN)
        .otherwise(TEST)
    )
