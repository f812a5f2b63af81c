"""Check the unique, not-null and foreign key constraints that Parquet cannot enforce."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

from ledgerloom.jobs import job
from ledgerloom.operators.keys import select_for_join, union_all
from ledgerloom.schemas import FOREIGN_KEYS, REPORT_KEY, WAREHOUSE_SCHEMAS
from ledgerloom.sources.tables import Tables, open_tables


class Constraint(NamedTuple):
    """A table constraint. Undeclared ones are natural keys the legacy loader did not enforce."""

    table: str
    kind: str
    columns: tuple[str, ...]
    declared: bool = True

    def violations(self) -> Column:
        if self.kind == "unique":
            return count("*") - count_distinct(struct(*self.columns))
        return count("*") - count(*self.columns)


CONSTRAINTS = (
    *(Constraint(table, "unique", ("id",)) for table in WAREHOUSE_SCHEMAS),
    Constraint("market", "unique", ("name",)),
    Constraint("market", "not_null", ("name",)),
    Constraint("sector", "unique", ("code",)),
    Constraint("sector", "not_null", ("code",)),
    Constraint("sector", "not_null", ("name",)),
    Constraint("stock_code", "unique", ("code",)),
    Constraint("stock_code", "not_null", ("market",)),
    Constraint("stock_code", "not_null", ("code",)),
    Constraint("stock_code", "not_null", ("corporation",)),
    Constraint("report_type", "unique", ("name",), declared=False),
    Constraint("corporation", "unique", ("name", "sector"), declared=False),
    Constraint("report", "unique", REPORT_KEY, declared=False),
)


def count_constraint_violations(tables: Tables) -> DataFrame:
    """Return one row per constraint with its violation count. Each table is scanned once."""

    def audit_table(table: str) -> DataFrame:
        results = [
            struct(
                lit(table).alias("table_name"),
                lit(constraint.kind).alias("rule"),
                lit(",".join(constraint.columns)).alias("rule_columns"),
                lit(constraint.declared).alias("declared"),
                constraint.violations().alias("violations"),
            )
            for constraint in CONSTRAINTS
            if constraint.table == table
        ]
        return tables[table].agg(array(*results).alias("rules")).select(inline("rules"))

    return union_all([audit_table(table) for table in WAREHOUSE_SCHEMAS])


def find_dangling_references(tables: Tables) -> DataFrame:
    """Return foreign keys with no matching id in the referenced table, skipping missing tables."""

    def find_orphans(table: str, column: str) -> DataFrame:
        foreign_keys = tables[table].select("id", col(column).alias("missing_id"))
        parent_ids = select_for_join(tables[column], "missing_id")
        return (
            foreign_keys.filter(col("missing_id").isNotNull())
            .join(parent_ids, "missing_id", "left_anti")
            .withColumns({"table_name": lit(table), "column_name": lit(column)})
            .select("table_name", "column_name", "id", "missing_id")
        )

    keys_to_check = [
        pair for pair in FOREIGN_KEYS if all(name in tables for name in pair)
    ]
    return union_all([find_orphans(table, column) for table, column in keys_to_check])


@job
def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of every unique and not-null constraint in the warehouse."""
    return count_constraint_violations(open_tables(spark, data_dir))


@job
def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored rows whose foreign key references a missing row."""
    return find_dangling_references(open_tables(spark, data_dir))
