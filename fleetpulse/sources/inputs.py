"""Read the input tables: raw polls from the host agents, and configuration."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.catalog import Catalog, column_name
from fleetpulse.config import Chart, CustomQuery, Rule, collect_config
from fleetpulse.session import apply_tuning
from fleetpulse.sources.files import FileSystem
from fleetpulse.sources.schemas import INPUT_SCHEMAS


class Inputs:
    """Reader for `<data_dir>/<table>.<file_format>`, which may be a single file or a directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, file_format: str = "parquet"
    ):
        self.spark = apply_tuning(spark)
        self.folder = data_dir.rstrip("/")
        self.file_format = file_format

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.file_format}"

    def has(self, name: str) -> bool:
        return bool(FileSystem(self.spark, self.path(name)).names())

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema.

        The columns of `snapshots` and `host_facts` depend on which metrics and facts a fleet
        records, so their schemas are inferred from the files.
        """
        reader = self.spark.read.format(self.file_format)
        if name in INPUT_SCHEMAS:
            reader = reader.schema(INPUT_SCHEMAS[name])
        return reader.load(self.path(name))

    def _entries(self, name: str) -> list[dict]:
        rows = collect_config(self.table(name), name)
        return [row.asDict() for row in sorted(rows, key=lambda row: row[0])]

    def catalog(self) -> Catalog:
        entries = self._entries("metric_catalog")
        return Catalog({column_name(row["metric"]): row["kind"] for row in entries})

    def rules(self) -> list[Rule]:
        return [Rule(**row) for row in self._entries("alert_rules")]

    def custom_queries(self) -> list[CustomQuery]:
        return [CustomQuery(**row) for row in self._entries("custom_queries")]

    def charts(self) -> list[Chart]:
        return [Chart(**row) for row in self._entries("chart_specs")]
