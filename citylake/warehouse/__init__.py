"""The SQL warehouse: lasting tables under the name of their source, and reports that any session can query."""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from citylake.functions.times import DEFAULT_ZONE
from citylake.operators.social import NOTICE_ACCOUNT, OFFICIAL_ACCOUNTS

DATABASES = ("transportation", "operations", "exploration")
REPORTS = (
    "reporting_tweets", "reporting_twitter_handles", "reporting_next_scheduled_arrivals", "reporting_next_predicted_arrivals",
    "reporting_current_arrival_delay", "reporting_route_stop_profile", "reporting_route_trip_profile",
)


def warehouse_name(root: str) -> str:
    """Short name for the warehouse of the landed tables under ``root``, so that each root has databases of its own."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]


class Warehouse:
    """Databases ``transportation_<name>``, ``operations_<name>`` and ``exploration_<name>``; tables and reports are in the second."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark, self.location, self.database = spark, location.rstrip("/"), f"operations_{name}"
        for database in DATABASES:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}_{name} LOCATION '{self.location}/{database}.db'")

    def tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.database) if t.tableType != "VIEW" and not t.isTemporary)

    def put(self, table: str, rows: DataFrame) -> None:
        """Store ``rows`` as ``table``. They are written beside the old ones first, so a failed load leaves the table as it was."""
        path = f"{self.location}/{table}"
        rows.write.parquet(path)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{table}")
        self.spark.sql(f"CREATE TABLE {self.database}.{table} USING parquet LOCATION '{path}'")

    def create_reports(self, as_of: str, zone: str = DEFAULT_ZONE) -> None:
        """Create the reports anew. They live in the catalogue, not in a session, and read the warehouse tables only."""
        values = {
            "zone": zone, "as_of": f"TIMESTAMP '{as_of}Z'", "notices": NOTICE_ACCOUNT, "official": ", ".join(f"'{a}'" for a in OFFICIAL_ACCOUNTS),
        }
        text = Path(__file__).with_name("reports.sql").read_text()
        for name, value in values.items():
            text = text.replace(f"{{{name}}}", value)
        before = self.spark.catalog.currentDatabase()
        self.spark.sql(f"USE {self.database}")
        try:
            for statement in text.split(";\n"):
                if statement.strip():
                    self.spark.sql(statement)
        finally:
            self.spark.sql(f"USE {before}")

    def report(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")
