"""Predicting brewery type from the brewery name (Spark ML)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer,
                                StringIndexer)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlake.functions.columns import BREWERY_TYPES, unicode_trim


def labelled(rows: DataFrame) -> DataFrame:
    """Add ``label_type``: brewery_type trimmed and lower-cased when it is
    one of the ten known types, else NULL (unlabelled)."""
    t = F.lower(unicode_trim(F.col("brewery_type")))
    return rows.withColumn("label_type", F.when(t.isin(*BREWERY_TYPES), t))


def holdout_flag(seed: int = 17, parts: int = 5) -> F.Column:
    """A fixed pseudo-random fifth of ids, chosen by hashing the id, so the
    split is the same on every run and every executor."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(parts)) == 0


def name_type_pipeline() -> Pipeline:
    """Word unigrams and bigrams of the name, hashed, into multinomial naive
    Bayes; the model is a few sums per feature and class, trained in one
    distributed pass."""
    clean = SQLTransformer(statement="SELECT *, coalesce(lower(name), '') AS _name FROM __THIS__")
    words = RegexTokenizer(inputCol="_name", outputCol="_words", pattern=r"[^\p{L}\p{N}]+",
                           minTokenLength=1)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    join = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="features", numFeatures=1 << 18)
    index = StringIndexer(inputCol="label_type", outputCol="label", handleInvalid="skip",
                          stringOrderType="alphabetAsc")
    nb = NaiveBayes(modelType="multinomial", smoothing=0.5)
    return Pipeline(stages=[clean, words, pairs, join, tf, index, nb])


def predict_types(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(id, predicted_type) for every row, labelled or not: the feature
    stages and the classifier, without the label indexer."""
    index, nb = model.stages[-2], model.stages[-1]
    feats = rows
    for stage in model.stages[:-2]:
        feats = stage.transform(feats)
    to_type = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=index.labels)
    return to_type.transform(nb.transform(feats)).select("id", "predicted_type")


def accuracy(model: PipelineModel, rows: DataFrame) -> tuple[float, float]:
    """(accuracy, majority-class accuracy) on labelled ``rows``."""
    pred = predict_types(model, rows.select("id", "name")).join(rows.select("id", "label_type"), "id")
    stats = pred.agg(F.avg((F.col("predicted_type") == F.col("label_type")).cast("double")).alias("acc"),
                     F.count(F.lit(1)).alias("n")).first()
    top = rows.groupBy("label_type").count().orderBy(F.col("count").desc()).first()
    majority = (top["count"] / stats["n"]) if stats["n"] else 0.0
    return float(stats["acc"] or 0.0), float(majority)
