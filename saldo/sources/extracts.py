"""Raw ledger extracts as delivered: one Parquet dataset per extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTINGS = "ft_posting_f"
BALANCES = "ft_balance_f"
ACCOUNTS = "md_account_d"
CURRENCIES = "md_currency_d"
RATES = "md_exchange_rate_d"
CHART = "md_ledger_account_s"

EXTRACT_NAMES = (POSTINGS, BALANCES, ACCOUNTS, CURRENCIES, RATES, CHART)


def extract_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one raw extract.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(extract_path(folder, name))


class Extracts:
    """Lazy access to the six raw extracts of one delivery folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.folder, name)

    @property
    def postings(self) -> DataFrame:
        return self[POSTINGS]

    @property
    def balances(self) -> DataFrame:
        return self[BALANCES]

    @property
    def accounts(self) -> DataFrame:
        return self[ACCOUNTS]

    @property
    def currencies(self) -> DataFrame:
        return self[CURRENCIES]

    @property
    def rates(self) -> DataFrame:
        return self[RATES]

    @property
    def chart(self) -> DataFrame:
        return self[CHART]
