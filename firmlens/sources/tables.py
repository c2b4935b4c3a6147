"""The registry's input tables, read from one folder of Parquet files.

Growing tables: firms, holdings, group_holdings, change_log, branch_offices, landing_lines.
Fixed dictionaries: type_lists, form_classes, city_tiers, industry_codes, scope_terms, level_terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FIRM_COLUMNS = (
    "company_id", "name", "reg_no", "legal_rep", "capital", "founded", "status", "reg_authority",
    "term_from", "term_to", "address", "province", "credit_code", "org_code", "revoked_on",
    "approved", "industry_code", "city", "legal_form", "scope",
)
HOLDING_COLUMNS = ("company_key", "holder_key", "holder_type", "amount", "holding_date", "ratio")
CHANGE_COLUMNS = ("company_key", "change_type", "change_date", "before", "after")
BRANCH_COLUMNS = ("company_key", "branch_name")

# Landing folders and the layout of their tab-separated lines.
LANDING_LAYOUTS = {
    "baseinfo": FIRM_COLUMNS,
    "partner": HOLDING_COLUMNS,
    "changeinfo": CHANGE_COLUMNS,
    "branches": BRANCH_COLUMNS,
}

TABLES = (
    "firms", "holdings", "group_holdings", "change_log", "branch_offices", "landing_lines", "type_lists",
    "form_classes", "city_tiers", "industry_codes", "scope_terms", "level_terms",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table; Parquet gives column pruning and filter pushdown at the scan."""
    return spark.read.parquet(table_path(folder, name))


class RegistryTables:
    """Lazy access to the input tables of one folder.

    ``overrides`` maps a table name to another Parquet path, such as a refreshed firm table.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder
        self.overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.spark.read.parquet(self.path(name))
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return self.overrides.get(name) or table_path(self.folder, name)
