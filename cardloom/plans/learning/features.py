"""Feature engineering and training helpers shared by the card models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    md5,
    regexp_count,
    sequence,
    transform,
)

from cardloom.functions.lists import parse_list
from cardloom.functions.numbers import lenient_integer
from cardloom.functions.text import words
from cardloom.operators.ranking import latest

HOLDOUT_HASH_DIGITS = ("0", "1", "2", "3")


def get_latest_per_name(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the given fields of the most recently ingested record for each name."""
    named_records = records.filter(col("name").isNotNull()).select(
        "row_id", "name", *fields
    )
    return latest(named_records, ["name"]).drop("row_id")


def is_held_out(key: Column) -> Column:
    """Return whether the key is in the deterministic 25% holdout set reserved for evaluation."""
    return md5(key).substr(1, 1).isin(*HOLDOUT_HASH_DIGITS)


def build_tagged_tokens(tag: str | Column, items: Column) -> Column:
    """Convert items to ``tag=item`` tokens. A null list gives an empty array."""
    tokens = transform(items, lambda item: concat(lit(tag), lit("="), item))
    return coalesce(tokens, array())


def build_list_tokens(*fields: str) -> Column:
    return concat(
        *(build_tagged_tokens(name, parse_list(col(name))) for name in fields)
    )


def build_threshold_tokens(tag: str, value: Column, max_threshold: int) -> Column:
    """Encode an ordinal value as one token per threshold in 1..``max_threshold`` that it reaches."""
    thresholds = F.filter(
        sequence(lit(1), lit(max_threshold)), lambda threshold: threshold <= value
    )
    return build_tagged_tokens(tag, thresholds.cast("array<string>"))


FEATURE_FIELDS = ("text", "convertedManaCost", "keywords", "supertypes", "types")


def build_card_tokens() -> Column:
    """Build feature tokens from a card's text length, mana cost, types, keywords and rules text."""
    text = col("text")
    return concat(
        build_threshold_tokens("lines", regexp_count(text, lit("\n")) + 1, 8),
        build_threshold_tokens("sentences", regexp_count(text, lit(r"\.")), 8),
        build_threshold_tokens("cost", lenient_integer(col("convertedManaCost")), 10),
        build_list_tokens("keywords", "supertypes", "types"),
        build_tagged_tokens("word", words(text)),
    )


def hash_tokens(df: DataFrame, num_features: int) -> DataFrame:
    """Hash ``tokens`` into ``features``. No vocabulary is needed, regardless of catalog size."""
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(df)


def fit_and_reload(
    estimator: Estimator, train_df: DataFrame, path: str
) -> Model | None:
    """Fit a model, save it to a new ``path`` and reload it. Return None if ``train_df`` is empty."""
    if train_df.isEmpty():
        return None
    model = estimator.fit(train_df)
    model.save(path)
    return type(model).load(path)
