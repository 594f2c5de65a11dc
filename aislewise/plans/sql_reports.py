"""Run analysts' Spark SQL queries against the shop tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.database import SOURCE_TABLES
from aislewise.sources.journal import Journal

# Each KPI has a single-block query and a rewrite that pre-aggregates in a CTE. Publishing both
# shows that they produce the same results. The plain revenue query joins individual purchases,
# so it salts the join key with 32 values to mitigate skew. Spark estimates the salted products
# table at its unsalted size and would broadcast it, so a hint requests a sort-merge join, which
# holds neither side in memory.
KPI_STATEMENTS = {
    ("weekly_active_users", "plain"): """
        SELECT trunc(CAST(event_time AS DATE), 'week') AS label, count(DISTINCT user_id) AS value
        FROM shop_events
        GROUP BY label
    """,
    ("weekly_active_users", "cte"): """
        WITH user_weeks AS (
            SELECT DISTINCT user_id, trunc(CAST(event_time AS DATE), 'week') AS monday
            FROM shop_events
        )
        SELECT monday AS label, count(*) AS value FROM user_weeks GROUP BY monday
    """,
    ("revenue_per_category", "plain"): """
        SELECT /*+ MERGE(e) */ category AS label, sum(price) AS value
        FROM shop_products p
        JOIN LATERAL explode(sequence(0, 31)) AS salts(salt)
        JOIN shop_events e ON e.product_id = p.product_id AND pmod(xxhash64(event_id), 32) = salt
        WHERE event_type = 'purchased'
        GROUP BY category
    """,
    ("revenue_per_category", "cte"): """
        WITH units_sold AS (
            SELECT product_id, count(*) AS units
            FROM shop_events
            WHERE event_type = 'purchased'
            GROUP BY product_id
        )
        SELECT category AS label, sum(units * price) AS value
        FROM units_sold JOIN shop_products USING (product_id)
        GROUP BY category
    """,
}


def with_database_names(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return ``tables`` plus aliases that use the source database's table and column names.

    This lets queries written for that database run without renaming tables or columns.
    """
    aliases = {
        source.name: tables[source.target.name]
        .select(*source.target.columns)
        .toDF(*source.columns)
        for source in SOURCE_TABLES
        if source.target.name in tables
    }
    return {**aliases, **tables}


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Register ``tables`` as temporary views and run a SQL statement."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def publish_kpis(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    statements: Mapping[tuple[str, str], str] = KPI_STATEMENTS,
) -> DataFrame:
    """Run statements that return ``label`` and ``value``; publish their union as ``kpi_report``."""
    results = (
        run_sql(spark, tables, statement).select(
            F.lit(kpi).alias("kpi"),
            F.lit(form).alias("form"),
            F.col("label").cast("string"),
            F.col("value").cast("double"),
        )
        for (kpi, form), statement in statements.items()
    )
    with Journal(spark, output_dir).step("KPI report") as step:
        return step.publish({"kpi_report": reduce(DataFrame.union, results)})[
            "kpi_report"
        ]
