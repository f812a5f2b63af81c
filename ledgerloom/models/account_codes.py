"""Predict a shared account code for any label.

Features (the ``clue`` column) are extracted from a label and its statement type, ranging from the
full normalized label to single characters. The model is a table of weighted votes per feature and
code, so training is an aggregation and scoring is a join. Each feature only votes for its few most
frequent codes, so the join scales with the number of labels, not the number of codes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnull,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.feed.cleaning import accepted_rows
from ledgerloom.functions.accounts import is_shared_code, wording_of
from ledgerloom.functions.periods import statement_kind
from ledgerloom.functions.text import PLACEHOLDER, character_pairs, has_text
from ledgerloom.jobs import job
from ledgerloom.operators.keys import join_on, select_for_join, with_group_aggregates
from ledgerloom.sources.parquet import materialize, write_parquet
from ledgerloom.sources.tables import Tables, open_tables

# Maximum votes per feature type, reached when a feature occurs with only one code. Votes are
# integers, so their sum, and hence the prediction, does not depend on Spark's summation order.
FEATURE_WEIGHTS = {
    "wording in kind": 10**10,
    "wording": 10**7,
    "pair in kind": 10**6,
    "pair": 10**5,
    "character in kind": 10**5,
}

# A feature only votes for codes that account for at least this share of its items.
MIN_SHARE = 1 / 16

_LABEL_KEY = ["statement_type", "account_name"]


def _fallback_features() -> list[Column]:
    """Return the fallback features in priority order: statement kind, then a global constant."""
    kind = statement_kind(col("statement_type"))
    return [xxhash64(lit("kind"), kind), xxhash64(lit("any label"))]


def _extract_features(labels: DataFrame) -> DataFrame:
    normalized_label = col("wording")
    kind = col("kind")

    def hash_features(feature_type: str, texts: Column, *context: Column) -> Column:
        weight = lit(FEATURE_WEIGHTS[feature_type]).cast("bigint").alias("weight")
        salt = [lit(feature_type), *context]
        return transform(
            texts, lambda text: struct(xxhash64(text, *salt).alias("clue"), weight)
        )

    bigrams = character_pairs(normalized_label)
    features = concat(
        hash_features("wording in kind", array(normalized_label), kind),
        hash_features("wording", array(normalized_label)),
        hash_features("pair in kind", bigrams, kind),
        hash_features("pair", bigrams),
        hash_features(
            "character in kind", array_distinct(split(normalized_label, "")), kind
        ),
    )
    preprocessed = labels.withColumns(
        {
            "wording": wording_of(col("account_name")),
            "kind": statement_kind(col("statement_type")),
        }
    )
    return preprocessed.select(*labels.columns, inline(features))


def train_code_model(tables: Tables) -> DataFrame:
    """Train the model (``clue``, ``account_code``, ``votes``) on stored items with a shared code.

    A feature's vote for a code is weighted by the square of that code's share of its items, so
    discriminative features outweigh generic ones. Rows with null votes hold the most frequent code
    per statement kind and overall, as fallbacks for labels with no matching feature.
    """
    report_types = select_for_join(
        tables["report_type"], "report_type", statement_type="name"
    ).dropna()
    reports = select_for_join(tables["report"], "report", "report_type")
    items = tables["report_item"].filter(
        is_shared_code(col("account_code")) & (col("account_name") != PLACEHOLDER)
    )
    items_with_type = items.join(reports, "report").join(report_types, "report_type")
    examples = materialize(items_with_type.groupBy(*_LABEL_KEY, "account_code").count())
    support = _extract_features(examples).groupBy("clue", "weight", "account_code")
    support = materialize(support.agg(F.sum("count").alias("items")))
    share = col("items") / col("total")
    frequent_codes = with_group_aggregates(
        support, ["clue"], total=F.sum("items")
    ).filter(share >= MIN_SHARE)
    votes = ceil(col("weight") * F.pow(share, 2)).alias("votes")

    fallback_examples = examples.withColumn(
        "clue", explode(array(*_fallback_features()))
    )
    fallbacks = _select_top_codes(
        fallback_examples.withColumnRenamed("count", "votes"), ["clue"]
    )
    model = frequent_codes.select("clue", "account_code", votes)
    return model.unionByName(fallbacks, allowMissingColumns=True)


def compute_votes(labels: DataFrame, model: DataFrame) -> DataFrame:
    """Join distinct labels' features to their votes: at most 1 / ``MIN_SHARE`` rows per feature."""
    return join_on(_extract_features(labels), model.dropna(subset="votes"), ["clue"])


def predict_codes(labels: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``predicted_code`` for each distinct ``statement_type`` and ``account_name``.

    Every label gets a code, unless the model is empty. Ties go to the lowest code.
    """
    labels = materialize(labels.select(*_LABEL_KEY).distinct())
    predictions = join_on(
        labels,
        _select_top_codes(compute_votes(labels, model), _LABEL_KEY),
        _LABEL_KEY,
        "left",
    )
    # Safe to collect: one fallback for each of the few statement kinds, plus a global one.
    fallbacks = model.filter(isnull("votes")).collect()
    fallback_codes = [
        when(feature == row.clue, row.account_code)
        for feature in _fallback_features()
        for row in fallbacks
    ]
    return predictions.select(
        *_LABEL_KEY, coalesce("account_code", *fallback_codes).alias("predicted_code")
    )


def _select_top_codes(votes: DataFrame, keys: list[str]) -> DataFrame:
    vote_totals = votes.groupBy(*keys, "account_code").agg(
        F.sum("votes").alias("votes")
    )
    sort_key = struct(-col("votes"), "account_code")
    return vote_totals.groupBy(*keys).agg(
        F.min(sort_key)["account_code"].alias("account_code")
    )


@job
def predict_account_codes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train on stored labels, save the model, and predict shared codes for new labels."""
    tables = open_tables(spark, data_dir)
    saved_model = write_parquet(train_code_model(tables), target)
    rows_with_label = tables["filing_rows"].filter(has_text(col("account_name")))
    return predict_codes(accepted_rows(rows_with_label), saved_model)
