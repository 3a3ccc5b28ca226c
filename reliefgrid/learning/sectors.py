"""Predict sectors for activity names that are missing from the mapping table."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reliefgrid.functions.measures import lacks_taxonomy
from reliefgrid.functions.reuse import evaluate_once
from reliefgrid.functions.text import strip_lower, char_ngrams
from reliefgrid.operators.matching import ActivityMatcher
from reliefgrid.plans.mapping_audits import compute_name_usage
from reliefgrid.workspace import materialize

_NGRAM_SIZES = (3, 4)


def _extract_ngrams(name: Column) -> Column:
    """Extract character n-grams from a name, as features that are robust to typos."""
    padded = F.concat(F.lit("  "), name, F.lit(" "))
    return F.concat(*[char_ngrams(padded, n) for n in _NGRAM_SIZES])


def _confidence(log_odds: Column) -> Column:
    """Return the top sector's softmax probability, temperature-scaled because n-grams overlap."""
    max_score = F.array_max(log_odds)
    temperature = sum(_NGRAM_SIZES)
    return 1 / F.aggregate(
        log_odds, F.lit(0.0), lambda acc, x: acc + F.exp((x - max_score) / temperature)
    )


def _select_training_examples(mapping: DataFrame) -> DataFrame:
    is_complete = ~lacks_taxonomy(F.col("sector"), F.col("activity"))
    return mapping.filter(F.col("raw_item_name").isNotNull() & is_complete)


def predict_sectors(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Predict the sector of each unmapped name using naive Bayes trained on the mapped names."""
    item_name = strip_lower("raw_item_name").alias("item_name")
    unmapped = (
        compute_name_usage(facts)
        .groupBy(item_name)
        .agg(F.sum("facts").alias("facts"))
        .join(mapping.select(item_name), "item_name", "anti")
    )
    train_df = _select_training_examples(mapping).select(
        "sector", _extract_ngrams(item_name).alias("fragments")
    )
    if train_df.isEmpty():
        sector = F.lit(None).cast("string")
        confidence = F.lit(None).cast("double")
    else:
        stages = [
            StringIndexer(
                inputCol="sector", outputCol="label", stringOrderType="alphabetAsc"
            ),
            CountVectorizer(inputCol="fragments", outputCol="features", binary=True),
            NaiveBayes(smoothing=0.1),
        ]
        model = Pipeline(stages=stages).fit(train_df)
        unmapped = model.transform(
            unmapped.withColumn("fragments", _extract_ngrams(F.col("item_name")))
        )
        sector = F.get(F.lit(model.stages[0].labels), F.col("prediction").cast("int"))
        confidence = F.round(
            evaluate_once(vector_to_array(F.col("rawPrediction")), _confidence), 6
        )
    output_cols = {"predicted_sector": sector, "confidence": confidence}
    return materialize(
        unmapped.withColumns(output_cols).select("item_name", "facts", *output_cols)
    )


def evaluate_agreement(predictions: DataFrame, mapping: DataFrame) -> Row:
    """Return the ``share`` of fuzzy-matched ``names`` whose predicted and mapped sectors agree."""
    names = predictions.withColumnRenamed("item_name", "raw_item_name")
    sectors_match = F.col("predicted_sector") == F.col("sector")
    return (
        ActivityMatcher(mapping)
        .match(names)
        .join(_select_training_examples(mapping).select("map_ord", "sector"), "map_ord")
        .agg(
            F.count("*").alias("names"), F.avg(sectors_match.cast("int")).alias("share")
        )
        .first()
    )
