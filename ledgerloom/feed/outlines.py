"""Rebuild the account hierarchy from label indentation, which is stripped during loading.

An *outline* is the set of labelled lines for one file, ticker and statement type.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    length,
    lit,
    posexplode,
    reverse,
    size,
    transform,
    try_element_at,
    try_subtract,
    try_sum,
    when,
)

from ledgerloom.feed.cleaning import accepted_rows
from ledgerloom.functions.text import has_text, indent_width
from ledgerloom.jobs import job
from ledgerloom.operators.outline import with_ancestors
from ledgerloom.schemas import LOAD_ORDER
from ledgerloom.sources.tables import read_filing_rows

PATH_SEPARATOR = " > "

_ACCOUNT_COLUMNS = ("account_code", "amount")


def get_outline_lines(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return accepted, labelled lines with their outline key, indent and cleaned ``columns``."""
    label = col("account_name")
    lines = accepted_rows(
        raw_df.filter(has_text(label)).withColumn("indent", indent_width(label))
    )
    outline_key = concat_ws(":", length("stock_code"), "stock_code", "statement_type")
    return lines.select(*LOAD_ORDER, outline_key.alias("outline"), "indent", *columns)


def with_parent(lines: DataFrame, *parent_columns: str) -> DataFrame:
    """Add a ``parent`` struct of ``row_no`` and ``parent_columns``, null for root lines."""
    ancestors_df = with_ancestors(lines, parent_columns, parent_only=True)
    return ancestors_df.withColumn("parent", get("ancestors", 0)).drop("ancestors")


def build_line_hierarchy(raw_df: DataFrame) -> DataFrame:
    """Return the parent, root, depth and full account path of each line."""
    ancestor_row_nos = col("ancestors.row_no")
    labels = array_append("ancestors.account_name", col("account_name"))
    return with_ancestors(
        get_outline_lines(raw_df, "account_name"), ["account_name"]
    ).select(
        *LOAD_ORDER,
        try_element_at(ancestor_row_nos, lit(-1)).alias("parent_row_no"),
        coalesce(get(ancestor_row_nos, 0), "row_no").alias("root_row_no"),
        size(ancestor_row_nos).alias("depth"),
        array_join(labels, PATH_SEPARATOR).alias("account_path"),
    )


def compare_totals_to_children(raw_df: DataFrame) -> DataFrame:
    """Compare each non-null parent amount with the sum of its direct children."""
    children = with_parent(
        get_outline_lines(raw_df, *_ACCOUNT_COLUMNS), *_ACCOUNT_COLUMNS
    )
    totals = (
        children.filter(col("parent.amount").isNotNull())
        .select("file_seq", "parent.*", col("amount").alias("child_amount"))
        .groupBy(*LOAD_ORDER, "account_code", "amount")
        .agg(
            count("*").alias("children"),
            count_if(col("child_amount").isNull()).alias("children_missing"),
            try_sum("child_amount").alias("children_sum"),
        )
    )
    return totals.withColumn("difference", try_subtract("amount", "children_sum"))


def derive_subtotals(raw_df: DataFrame) -> DataFrame:
    """Derive missing amounts for non-root lines whose child amounts are all known or derivable.

    A single aggregation is equivalent to a level-by-level rollup: follow each path down to the
    first non-null amount or leaf and sum those lines, provided that none of them is null.
    """
    lines = with_ancestors(
        get_outline_lines(raw_df, *_ACCOUNT_COLUMNS), _ACCOUNT_COLUMNS
    )
    reversed_ancestors = reverse(F.slice("ancestors", 2, size("ancestors")))
    has_amount = transform(
        reversed_ancestors, lambda ancestor: ancestor["amount"].isNotNull()
    )
    num_leading_nulls = array_position(array_append(has_amount, True), True) - 1
    contributions = lines.select(
        "file_seq",
        col("amount").alias("part"),
        posexplode(F.slice(reversed_ancestors, 1, num_leading_nulls.cast("int"))).alias(
            "distance", "total"
        ),
        try_element_at("ancestors.row_no", lit(-1)).alias("parent_row_no"),
    )
    part, distance = col("part"), col("distance")
    totals = contributions.groupBy(
        "file_seq", "total.row_no", "total.account_code"
    ).agg(
        try_sum(part).alias("derived_amount"),
        (F.max(distance) + 1).alias("levels"),
        count_if(part.isNull()).alias("blanks"),
        count_distinct(when(distance > 0, col("parent_row_no"))).alias("blank_parents"),
    )
    # A null leaf amount cannot be derived, and neither can any subtotal that depends on it.
    derivable_totals = totals.filter(col("blanks") == col("blank_parents"))
    return derivable_totals.drop("blanks", "blank_parents")


@job
def account_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover each statement's account hierarchy from the indentation of its labels."""
    return build_line_hierarchy(read_filing_rows(spark, data_dir))


@job
def subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each total line of a statement against the sum of its direct children."""
    return compare_totals_to_children(read_filing_rows(spark, data_dir))


@job
def derive_missing_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive missing subtotals by rolling up their descendant lines."""
    return derive_subtotals(read_filing_rows(spark, data_dir))
