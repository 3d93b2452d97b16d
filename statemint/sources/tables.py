"""The service's tables stored side by side in one folder, read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from statemint.sources import scan
from statemint.sources.schemas import LEDGER_SCHEMA, LEDGER_UPDATE_SCHEMA


@dataclass(frozen=True)
class Tables:
    """Lazy typed readers for ``<folder>/<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return scan.table_path(self.folder, name)

    @property
    def ledger(self) -> DataFrame:
        return scan.scan_transactions(self.spark, self.path("ledger"))

    @property
    def ledger_updates(self) -> DataFrame:
        return scan.scan_ledger_updates(self.spark, self.path("ledger_updates"))

    @property
    def ledger_as_stored(self) -> DataFrame:
        """The ledger before its values are known to fit the declared types."""
        return scan.scan_stored(self.spark, self.path("ledger"), LEDGER_SCHEMA)

    @property
    def ledger_updates_as_stored(self) -> DataFrame:
        return scan.scan_stored(self.spark, self.path("ledger_updates"), LEDGER_UPDATE_SCHEMA)

    @property
    def requests(self) -> DataFrame:
        return scan.scan_requests(self.spark, self.path("requests"))

    @property
    def request_updates(self) -> DataFrame:
        return scan.scan_request_updates(self.spark, self.path("request_updates"))

    @property
    def raw_requests(self) -> DataFrame:
        return scan.scan_raw_requests(self.spark, self.path("raw_requests"))

    @property
    def accounts(self) -> DataFrame:
        return scan.scan_accounts(self.spark, self.path("accounts"))

    @property
    def customers(self) -> DataFrame:
        """The seven statement columns of the customer (demography) table."""
        return scan.scan_customer_statement_fields(self.spark, self.path("demography"))
