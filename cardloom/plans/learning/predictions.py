"""Predicting a card's colours, rarity and popularity from its other fields.

Each model is trained on the names outside the holdout set, saved, then reloaded to score all names.
If there is no training data, every card gets the same default prediction.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_position,
    coalesce,
    col,
    concat_ws,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    ln,
    nullif,
    when,
)

from cardloom.functions.lists import parse_list
from cardloom.functions.numbers import plain_int
from cardloom.functions.text import words
from cardloom.plans.learning.features import (
    FEATURE_FIELDS,
    build_card_tokens,
    get_latest_per_name,
    fit_and_reload,
    hash_tokens,
    is_held_out,
    build_tagged_tokens,
)
from cardloom.sources.tables import read_table
from cardloom.workspace import materialize, new_scratch_path

COLORS = ("W", "U", "B", "R", "G")
RARITIES = ("common", "uncommon", "rare", "mythic")

# The largest rank that fits in nine digits.
MAX_RANK = 999_999_999


def _build_examples(cards: DataFrame, *columns: Column | str) -> DataFrame:
    held_out = is_held_out(col("name")).alias("held_out")
    return materialize(cards.select("name", held_out, *columns), "examples")


def _filter_training_examples(examples: DataFrame) -> DataFrame:
    return examples.filter(~col("held_out") & col("label").isNotNull())


def learn_colors(records: DataFrame, model_path: str) -> DataFrame:
    """Predict the ``probability`` of each colour for each name, using only the rules text.

    Words are prefixed with the candidate colour, so one logistic regression covers all five.
    """
    color = col("color")
    cards = get_latest_per_name(records, ["colors", "text"]).select(
        "name",
        parse_list(col("colors")).alias("colors"),
        words(col("text")).alias("words"),
    )
    candidate_color = explode(lit(list(COLORS)))
    examples = _build_examples(cards, "colors", "words").withColumn(
        "color", candidate_color
    )
    examples = examples.withColumns(
        {
            "label": coalesce(array_contains("colors", color), lit(False)),
            "tokens": array_append(build_tagged_tokens(color, col("words")), color),
        }
    )
    examples = hash_tokens(examples, 2**16).withColumn(
        "target", col("label").cast("double")
    )
    estimator = LogisticRegression(
        labelCol="target", regParam=0.005, elasticNetParam=0.8, maxIter=20
    )
    if model := fit_and_reload(
        estimator, _filter_training_examples(examples), model_path
    ):
        scored = model.transform(examples)
        probability = vector_to_array("probability")[1]
    else:
        scored, probability = examples, lit(0.0)
    return scored.select(
        "name", color, "held_out", "label", probability.alias("probability")
    )


def learn_rarity(records: DataFrame, model_path: str) -> DataFrame:
    """Predict each name's rarity from its other fields."""
    rarities = lit(list(RARITIES))
    rarity = col("rarity")
    cards = get_latest_per_name(records, ["rarity", *FEATURE_FIELDS])
    label = when(rarity.isin(*RARITIES), rarity).alias("label")
    examples = hash_tokens(
        _build_examples(cards, label, build_card_tokens().alias("tokens")), 2**14
    )
    target = array_position(rarities, col("label")) - 1.0
    train_df = _filter_training_examples(examples).withColumn("target", target)
    estimator = LogisticRegression(
        labelCol="target",
        family="multinomial",
        regParam=0.03,
        elasticNetParam=0.8,
        maxIter=20,
    )
    model = fit_and_reload(estimator, train_df, model_path)
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", lit(0))
    )
    predicted = get(rarities, col("prediction").cast("int")).alias("predicted")
    return scored.select("name", "held_out", "label", predicted)


def learn_rank(records: DataFrame, model_path: str) -> DataFrame:
    """Return an ``estimate`` of each name's popularity rank, using linear regression on log rank."""
    cards = get_latest_per_name(records, ["edhrecRank", "rarity", *FEATURE_FIELDS])
    label = nullif(plain_int(col("edhrecRank")), lit(0)).alias("label")
    tokens = array_append(build_card_tokens(), concat_ws("=", lit("rarity"), "rarity"))
    examples = hash_tokens(_build_examples(cards, label, tokens.alias("tokens")), 2**14)
    train_df = _filter_training_examples(examples).withColumn("target", ln("label"))
    estimator = LinearRegression(
        labelCol="target", regParam=0.02, elasticNetParam=0.8, maxIter=20
    )
    model = fit_and_reload(estimator, train_df, model_path)
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", lit(0.0))
    )
    estimate = least(greatest(exp("prediction"), lit(1.0)), lit(float(MAX_RANK)))
    return scored.select("name", "held_out", "label", estimate.alias("estimate"))


def predict_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict colours from the rules text, to impute or validate the colours field."""
    return learn_colors(
        read_table(spark, data_dir, "raw_cards"), new_scratch_path(spark, "model")
    )


def predict_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict rarity from the other fields, to impute missing values and spot suspicious ones."""
    return learn_rarity(
        read_table(spark, data_dir, "raw_cards"), new_scratch_path(spark, "model")
    )


def estimate_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a popularity rank for every name, so that unranked cards can be sorted too."""
    return learn_rank(
        read_table(spark, data_dir, "raw_cards"), new_scratch_path(spark, "model")
    )
