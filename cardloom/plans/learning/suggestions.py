"""Learning to rank autocomplete suggestions from click data.

Sessions are hashed into three deterministic splits. One provides name popularity, one trains the
model that weighs popularity against match features, and one is held out to evaluate the ranking
against an alphabetical baseline.

Training is pairwise: each clicked name is compared with negatives sampled from the other matches.
A query's matches are pruned to the top k in the tasks that find them, so they are never fully
materialized.
"""

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    greatest,
    inline,
    length,
    lit,
    ln,
    log1p,
    lower,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from cardloom.functions.dates import MICROS_PER_SECOND, epoch_micros
from cardloom.operators.joins import as_of_join, salted_join
from cardloom.operators.ranking import top_k
from cardloom.operators.substrings import substring_join
from cardloom.plans.learning.features import fit_and_reload
from cardloom.plans.search.requests import (
    LOOKUP_ROUTES,
    filter_by_routes,
    deduplicate_requests,
    get_distinct_terms,
)
from cardloom.plans.search.suggestions import MAX_SUGGESTIONS
from cardloom.sinks.editions import publish
from cardloom.sources.tables import read_table
from cardloom.workspace import materialize, new_scratch_path

# Attribution window: the maximum time between a keystroke and a click attributed to it.
CLICK_WINDOW_SECONDS = 120
# Number of matching names sampled per query as negatives for the clicked names.
NEGATIVE_SAMPLES = 16


def _assign_split(session_id: Column) -> Column:
    bucket = pmod(xxhash64(session_id), 4)
    return (
        when(bucket == 0, "held_out")
        .when(bucket == 1, "training")
        .otherwise("popularity")
    )


def extract_name_clicks(log: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the requests that count as clicks: successful card lookups and full-name searches."""
    lower_name = lower("name")
    card_keys = cards.select(
        *LOOKUP_ROUTES, lower_name.alias("name"), lower_name.alias("haystack")
    )
    unpivoted = card_keys.unpivot("haystack", [*LOOKUP_ROUTES, "name"], "route", "key")
    name_lookup = unpivoted.groupBy("route", "key").agg(
        F.min("haystack").alias("haystack")
    )
    term = col("term")
    requests = filter_by_routes(log, *LOOKUP_ROUTES, "name").filter(
        col("session_id").isNotNull()
    )
    keyed = requests.withColumn(
        "key", when(col("route") == "name", lower(term)).otherwise(term)
    )
    clicks = salted_join(
        keyed, name_lookup.filter(col("haystack").isNotNull()), ["route", "key"]
    )
    return deduplicate_requests(clicks, "session_id", "requested_at", "haystack")


def choices(log: DataFrame, clicks: DataFrame) -> DataFrame:
    """Count attributed clicks per split, query (``needle``) and clicked name (``haystack``)."""
    requests = filter_by_routes(log, "autocomplete").filter(
        col("session_id").isNotNull()
    )
    normalized = requests.withColumn("needle", lower("term"))
    keystrokes = deduplicate_requests(
        normalized, "session_id", "requested_at", "needle"
    )
    negated_ts = -epoch_micros(col("requested_at"))
    next_click = struct(negated_ts.alias("at"), "haystack")
    joined = as_of_join(
        keystrokes, clicks, "session_id", negated_ts, negated_ts, next_click
    )
    is_in_window = (
        negated_ts - col("answer.at") <= CLICK_WINDOW_SECONDS * MICROS_PER_SECOND
    )
    return (
        joined.filter(is_in_window & col("answer.haystack").contains(col("needle")))
        .groupBy(
            _assign_split(col("session_id")).alias("part"), "needle", "answer.haystack"
        )
        .agg(count("*").alias("chosen"))
    )


def _compute_name_stats(cards: DataFrame, clicks: DataFrame) -> DataFrame:
    """Aggregate ``name``, ``cards``, best ``rank`` and ``visits`` per lowercase name (``haystack``)."""
    visits = (
        clicks.filter(_assign_split(col("session_id")) == "popularity")
        .groupBy("haystack")
        .agg(count_distinct("session_id").alias("visits"))
    )
    return (
        cards.groupBy(lower("name").alias("haystack"))
        .agg(
            F.min("name").alias("name"),
            count("*").alias("cards"),
            F.min("edhrecRank").alias("rank"),
        )
        .join(visits, "haystack", "left")
    )


def _build_features() -> list[Column]:
    """Build the ranking features: name prefix match, word prefix match, name length and popularity."""
    query, name = col("needle"), col("haystack")
    return [
        name.startswith(query).cast("double"),
        name.contains(concat(lit(" "), query)).cast("double"),
        log1p(length(name)),
        log1p(coalesce("visits", lit(0))),
        ln("cards"),
        log1p(greatest("rank", lit(0))),
        col("rank").isNull().cast("double"),
    ]


def _build_pairwise_examples(
    click_counts: DataFrame, samples: DataFrame, name_stats: DataFrame
) -> DataFrame:
    """Build pairwise feature differences: clicked minus negative as label 1, the reverse as label 0."""
    features = array(*_build_features())
    positives = salted_join(click_counts, name_stats, ["haystack"]).select(
        "needle", "haystack", col("chosen").alias("weight"), features.alias("winner")
    )
    negatives = samples.select(
        "needle", col("haystack").alias("rival"), features.alias("loser")
    )

    def build_example(left_col: str, right_col: str, label: float) -> Column:
        difference = zip_with(left_col, right_col, lambda x, y: x - y)
        return struct(difference.alias("lead"), lit(label).alias("label"))

    examples = array(
        build_example("winner", "loser", 1.0), build_example("loser", "winner", 0.0)
    )
    return (
        salted_join(positives, negatives, ["needle"])
        .filter(col("haystack") != col("rival"))
        .select("weight", inline(examples))
        .select("weight", "label", array_to_vector(col("lead")).alias("features"))
    )


def _compute_mrr(rankings: dict[str, DataFrame], click_counts: DataFrame) -> DataFrame:
    """Compute each ranking's mean reciprocal rank (MRR). Clicked names that are not shown score 0."""
    metrics = []
    for ranking_name, suggestions in rankings.items():
        ranked_clicks = click_counts.join(suggestions, ["needle", "haystack"], "left")
        reciprocal_rank_sum = F.sum(coalesce(col("chosen") / col("position"), lit(0.0)))
        metrics.append(
            ranked_clicks.agg(
                lit(ranking_name).alias("ordering"),
                F.sum("chosen").alias("keystrokes"),
                try_divide(reciprocal_rank_sum, F.sum("chosen")).alias(
                    "mean_reciprocal_rank"
                ),
            )
        )
    return reduce(DataFrame.union, metrics)


def rank_suggestions(
    log: DataFrame,
    cards: DataFrame,
    root: str,
    k: int = MAX_SUGGESTIONS,
    num_negatives: int = NEGATIVE_SAMPLES,
) -> DataFrame:
    """For each query, return the ``k`` matching names most likely to be clicked.

    Every matching name is scored; the difference between two scores is the log-odds that one is
    clicked rather than the other. Training pairs each clicked name with at most ``num_negatives``
    others. The model is saved to ``root/model``, and ``root/evaluation`` compares it with an
    alphabetical baseline on the held-out sessions. Without usable sessions, the ranking falls back
    to alphabetical order.
    """
    terms = get_distinct_terms(log, "autocomplete")
    split = col("part")
    position = col("position")
    clicks = materialize(extract_name_clicks(log, cards), "opened")
    click_counts = materialize(choices(log, clicks), "choices")
    name_stats = materialize(_compute_name_stats(cards, clicks), "names")

    # One substring join provides both the training negatives and the alphabetical holdout baseline.
    matches = substring_join(
        name_stats, click_counts.filter(split != "popularity").select("part", "needle")
    )
    sample_key = when(split == "training", xxhash64("needle", "haystack"))
    candidates = top_k(
        matches, ["part", "needle"], [sample_key, "name"], max(k, num_negatives)
    )
    candidates = materialize(candidates, "shortlists")
    negatives = candidates.filter((split == "training") & (position <= num_negatives))
    train_df = materialize(
        _build_pairwise_examples(
            click_counts.filter(split == "training"), negatives, name_stats
        ),
        "training",
    )

    estimator = LogisticRegression(
        weightCol="weight", fitIntercept=False, maxIter=25, tol=1e-5
    )
    model = fit_and_reload(estimator, train_df, f"{root}/model")
    weights = model.coefficients.toArray().tolist() if model else []
    score = sum(
        (feature * weight for feature, weight in zip(_build_features(), weights)),
        lit(0.0),
    )
    scored = substring_join(name_stats, terms.select("needle")).select(
        "needle", "haystack", "name", score.alias("score")
    )
    suggestions = materialize(
        top_k(scored, ["needle"], [desc("score"), "name"], k), "suggestions"
    )

    baseline = candidates.filter((split == "held_out") & (position <= k))
    rankings = {"learned": suggestions, "alphabetical": baseline}
    publish(
        _compute_mrr(rankings, click_counts.filter(split == "held_out")),
        f"{root}/evaluation",
    )
    return suggestions.join(terms, "needle").select("term", "position", "name", "score")


def learned_suggestion_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten suggestions for each query, ranked by a model trained on the request log."""
    log, cards = (
        read_table(spark, data_dir, name) for name in ("api_requests", "served_cards")
    )
    return rank_suggestions(log, cards, new_scratch_path(spark, "ranking"))
