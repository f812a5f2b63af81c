"""Spark SQL over the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import job
from ledgerloom.sources.tables import Tables, open_tables

PERIOD_OVERVIEW_SQL = """
SELECT r.year,
       r.quarter,
       count(*) AS reports,
       count(DISTINCT c.name) AS companies,
       coalesce(sum(i.items), 0) AS items
FROM Report AS r
LEFT JOIN (SELECT report, count(*) AS items FROM REPORT_ITEM GROUP BY report) AS i
  ON i.report = r.id
LEFT JOIN corporation AS c ON c.id = r.corporation
GROUP BY r.year, r.quarter
"""


def register_views(tables: Tables) -> None:
    """Register each table as a temporary view, under its name with and without underscores.

    Spark view names are case-insensitive, so ``report_item`` and ``ReportItem`` both work.
    """
    for name, table in tables.items():
        for view_name in {name, name.replace("_", "")}:
            table.createOrReplaceTempView(view_name)


@job
def warehouse_sql(
    spark: SparkSession, data_dir: str, sql: str = PERIOD_OVERVIEW_SQL
) -> DataFrame:
    """Run SQL over the stored tables; by default, count reports, companies and items per period."""
    register_views(open_tables(spark, data_dir))
    return spark.sql(sql)
