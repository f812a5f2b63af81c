"""Harmonize company-specific accounts into a single chart of accounts.

An account is described by its *wording* (the label without numbering, whitespace and notes), its
*place* (statement kind and parent account) and its size (its typical share of the parent amount).
Accounts with the same wording and place form a *concept*. Concepts are merged if other companies
file them under the same shared code, or if they have the same place, similar wording and similar
size. This keeps "other" under current assets separate from "other" under equity.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    log10,
    md5,
    struct,
    to_json,
    when,
)

from ledgerloom.feed.outlines import get_outline_lines, with_parent
from ledgerloom.functions.accounts import is_shared_code, wording_of
from ledgerloom.functions.numbers import safe_ratio
from ledgerloom.functions.periods import statement_kind
from ledgerloom.jobs import job
from ledgerloom.operators.components import with_connected_component
from ledgerloom.operators.keys import join_on, last_per_key, with_group_aggregates
from ledgerloom.operators.similarity import find_similar_text_pairs
from ledgerloom.sources.parquet import materialize
from ledgerloom.sources.tables import read_filing_rows

MIN_SIMILARITY = 0.7

# Maximum difference in share of parent, in orders of magnitude, for merging similar labels.
MAX_SIZE_GAP = 1.0

_CONCEPT_KEY = ["kind", "parent", "wording"]
_ACCOUNT_KEY = ["stock_code", "account_code", "kind"]


def build_chart_of_accounts(filing_rows: DataFrame) -> DataFrame:
    """Map each ticker, company-specific account code and statement kind to one chart entry.

    ``chart_account`` identifies the entry, and equals ``shared_code`` where one exists.
    ``chart_label`` is its most used account's label, and ``tickers`` is its distinct ticker count.
    """
    usage = _account_usage_stats(filing_rows)
    accounts = materialize(_company_specific_accounts(usage))
    grouped = with_connected_component(
        accounts, "chart_account", "concept", _similar_concepts(accounts)
    )
    chart = with_group_aggregates(
        grouped,
        ["chart_account"],
        chart_label=F.max(struct("lines", "account_name"))["account_name"],
        tickers=count_distinct("stock_code"),
    )
    return chart.select(
        "stock_code",
        "account_code",
        col("kind").alias("statement_kind"),
        "account_name",
        col("parent").alias("parent_account"),
        F.round(F.pow(10, "size"), 6).alias("share_of_parent"),
        "chart_account",
        "chart_label",
        "shared_code",
        "tickers",
    )


def _account_usage_stats(filing_rows: DataFrame) -> DataFrame:
    """Compute the line count and mean log10 share of parent per account, label and parent."""
    code = col("account_code")
    account_columns = ("account_code", "account_name", "amount")
    lines = with_parent(
        get_outline_lines(
            filing_rows, "stock_code", "statement_type", *account_columns
        ),
        *account_columns
    )
    log_share = log10(safe_ratio(F.abs("amount"), F.abs("parent.amount")))
    parent_code = when(
        is_shared_code(col("parent.account_code")), col("parent.account_code")
    )
    stats = (
        lines.filter(code.isNotNull())
        .groupBy(
            when(~is_shared_code(code), col("stock_code")).alias("stock_code"),
            code,
            coalesce(statement_kind(col("statement_type")), lit("other")).alias("kind"),
            "account_name",
            parent_code.alias("parent_code"),
            when(parent_code.isNull(), col("parent.account_name")).alias("parent_name"),
        )
        .agg(count("*").alias("lines"), avg(log_share).alias("size"))
    )
    label_columns = {"wording": "account_name", "parent_wording": "parent_name"}
    usage = materialize(
        stats.withColumns(
            {name: wording_of(col(label)) for name, label in label_columns.items()}
        )
    )
    # Resolve parents with a company-specific code to the equivalent shared code, if there is one.
    code_lookup = _majority_shared_codes(usage, ["kind", "wording"])
    code_lookup = code_lookup.toDF("kind", "parent_wording", "meaning")
    parent = coalesce("parent_code", "meaning", "parent_wording")
    return join_on(usage, code_lookup, ["kind", "parent_wording"], "left").withColumn(
        "parent", parent
    )


def _majority_shared_codes(usage: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``shared_code`` used by more than half of each key's lines, if there is one."""
    code = col("account_code")
    by_code = usage.groupBy(
        *keys, when(is_shared_code(code), code).alias("shared_code")
    )
    votes_by_key = by_code.agg(F.sum("lines").alias("votes")).groupBy(*keys)
    top_codes = votes_by_key.agg(
        F.max(struct("votes", "shared_code")).alias("best"),
        F.sum("votes").alias("cast"),
    )
    majority_codes = top_codes.filter(2 * col("best.votes") > col("cast"))
    return majority_codes.select(*keys, "best.shared_code").dropna(subset="shared_code")


def _company_specific_accounts(usage: DataFrame) -> DataFrame:
    """Return the most frequent variant of each company-specific account, with its ``concept``."""
    custom_usage = usage.filter(~is_shared_code(col("account_code")))
    order_columns = ["lines", "account_name", "parent", "wording", "size"]
    accounts = last_per_key(
        custom_usage.select(*_ACCOUNT_KEY, *order_columns), _ACCOUNT_KEY, order_columns
    )
    mapped = join_on(
        accounts, _majority_shared_codes(usage, _CONCEPT_KEY), _CONCEPT_KEY, "left"
    )
    surrogate_key = concat(lit("chart_"), md5(to_json(struct(*_CONCEPT_KEY))))
    return mapped.withColumn("concept", coalesce("shared_code", surrogate_key))


def _similar_concepts(accounts: DataFrame) -> DataFrame:
    """Link concepts without a shared code that have the same place and similar wording and size."""
    concepts = (
        accounts.filter(col("shared_code").isNull())
        .groupBy("concept", "wording", struct("kind", "parent").alias("place"))
        .agg(avg("size").alias("size"))
    )
    pairs = find_similar_text_pairs(concepts, "wording", MIN_SIMILARITY, within="place")
    size_gap = coalesce(F.abs(col("a.size") - col("b.size")), lit(0))
    return pairs.filter(size_gap <= MAX_SIZE_GAP).select(
        col("a.concept").alias("one"), col("b.concept").alias("other")
    )


@job
def harmonize_custom_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group equivalent company-specific accounts into one chart of accounts."""
    return build_chart_of_accounts(read_filing_rows(spark, data_dir))
