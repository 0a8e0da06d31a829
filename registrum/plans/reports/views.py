"""SQL interface to the register: temporary views and the standard queries over them."""

from pyspark.sql import DataFrame, SparkSession

from registrum.datasets import COMPANY_ID, DATASETS
from registrum.operators.cleaning import clean
from registrum.plans.reports.companies import TARGET_CAPITAL
from registrum.plans.reports.establishments import log_joined_schema
from registrum.plans.reports.openings import FIRST_YEAR, OPENING_YEAR
from registrum.sources.register import Register
from registrum.workspace import store

# User SQL queries depend on these view names.
COMPANIES_VIEW = "df_empresas_view"
ESTABLISHMENTS_VIEW = "df_estabelecimentos_recentes_view"
JOINED_VIEW = "df_estabelecimentos_join_empresas_view"
JOINED_COUNTS_VIEW = "df_contagens_por_empresa_view"
OPENINGS_VIEW = "df_frequencia_view"

PREVIEW_ROWS = 3

COMPANIES_PREVIEW_SQL = f"SELECT * FROM {COMPANIES_VIEW} LIMIT {PREVIEW_ROWS}"

COMPANIES_WITH_CAPITAL_SQL = (
    f"SELECT * FROM {COMPANIES_VIEW} WHERE capital_social_da_empresa = {TARGET_CAPITAL}"
)

MEAN_CAPITAL_SQL = (
    f"SELECT porte_da_empresa, mean(capital_social_da_empresa) AS Media FROM {COMPANIES_VIEW}"
    " GROUP BY ALL"
)

# Row counts of the joined view per company and opening date. Pre-aggregating both sides avoids
# join fan-out for companies with many branches and many duplicate records.
JOINED_COUNTS_SQL = f"""
    WITH openings AS (
        SELECT cnpj_basico, data_de_inicio_atividade, count(*) AS branches
        FROM {ESTABLISHMENTS_VIEW}
        GROUP BY ALL
    ),
    companies AS (SELECT cnpj_basico, count(*) AS records FROM {COMPANIES_VIEW} GROUP BY ALL)
    SELECT cnpj_basico, data_de_inicio_atividade, branches * records AS pairs
    FROM openings JOIN companies USING (cnpj_basico)
"""

YEARLY_OPENINGS_SQL = f"""
    SELECT year(data_de_inicio_atividade) AS data_de_inicio, sum(pairs) AS count
    FROM {JOINED_COUNTS_VIEW}
    WHERE data_de_inicio_atividade >= DATE '{FIRST_YEAR}-01-01'
    GROUP BY data_de_inicio
    ORDER BY data_de_inicio
"""

# The year is cast to a string because ANSI mode would otherwise try to cast 'Total' to a number.
OPENINGS_WITH_TOTAL_SQL = f"""
    SELECT coalesce(CAST(year AS STRING), 'Total') AS data_de_inicio, count
    FROM (
        SELECT data_de_inicio AS year, count FROM {OPENINGS_VIEW}
        UNION ALL
        SELECT NULL, sum(count) FROM {OPENINGS_VIEW}
    )
    ORDER BY year NULLS LAST
"""


def publish_company_view(companies: DataFrame) -> None:
    """Register the cleaned companies as ``COMPANIES_VIEW``, replacing any existing view."""
    companies.createOrReplaceTempView(COMPANIES_VIEW)


def publish_joined_view(establishments: DataFrame, companies: DataFrame) -> None:
    """Register the inner join of establishments and companies as ``JOINED_VIEW``.

    The view is a plain join, so it is evaluated lazily, supports predicate pushdown and column
    pruning, and lets adaptive query execution split partitions skewed by large companies.
    """
    log_joined_schema(establishments, companies)
    establishments.join(companies, COMPANY_ID).createOrReplaceTempView(JOINED_VIEW)


def publish_openings_view(establishments: DataFrame, companies: DataFrame) -> None:
    """Register the yearly openings query, sorted by ascending year, as ``OPENINGS_VIEW``.

    ``establishments`` must include all establishments opened in or after ``FIRST_YEAR``.
    """
    publish_company_view(companies)
    establishments.createOrReplaceTempView(ESTABLISHMENTS_VIEW)
    for view_name, query in (
        (JOINED_COUNTS_VIEW, JOINED_COUNTS_SQL),
        (OPENINGS_VIEW, YEARLY_OPENINGS_SQL),
    ):
        establishments.sparkSession.sql(query).createOrReplaceTempView(view_name)


def build_openings_reports(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return ``OPENINGS_VIEW`` and ``OPENINGS_WITH_TOTAL_SQL`` results, computing the view once."""
    yearly_df = store(spark.table(OPENINGS_VIEW), "sql-openings").frame
    # The CTE shadows the view with the materialized rows; the registered view is unchanged.
    total_query = (
        f"WITH {OPENINGS_VIEW} AS (SELECT * FROM {{yearly}}) {OPENINGS_WITH_TOTAL_SQL}"
    )
    return yearly_df.orderBy(OPENING_YEAR), spark.sql(total_query, yearly=yearly_df)


def publish_views(register: Register) -> None:
    """Register all report views and a view named after each cleaned dataset. No data is read."""
    for dataset in DATASETS:
        clean(register.raw(dataset), dataset).createOrReplaceTempView(dataset.name)
    publish_joined_view(register.establishments, register.companies)
    publish_openings_view(register.opened_since(FIRST_YEAR), register.companies)


def sql_companies_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cleaned companies view and preview three rows."""
    return _run_companies_query(Register(spark, data_dir), COMPANIES_PREVIEW_SQL)


def sql_companies_capital_equal_50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose share capital is exactly 50, using SQL."""
    return _run_companies_query(Register(spark, data_dir), COMPANIES_WITH_CAPITAL_SQL)


def sql_mean_capital_by_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean share capital per size class, using SQL."""
    return _run_companies_query(Register(spark, data_dir), MEAN_CAPITAL_SQL)


def sql_openings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count openings per year since 2010, using SQL."""
    return _run_openings_query(
        Register(spark, data_dir), f"SELECT * FROM {OPENINGS_VIEW}"
    )


def sql_openings_with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly openings with a total row, using nested SQL views."""
    return _run_openings_query(Register(spark, data_dir), OPENINGS_WITH_TOTAL_SQL)


def _run_companies_query(register: Register, query: str) -> DataFrame:
    publish_company_view(register.companies)
    return register.spark.sql(query)


def _run_openings_query(register: Register, query: str) -> DataFrame:
    publish_joined_view(register.establishments, register.companies)
    publish_openings_view(register.opened_since(FIRST_YEAR), register.companies)
    return register.spark.sql(query)
