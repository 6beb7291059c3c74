"""The append-only prediction log, stored as CSV with headers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flatcast.operators.frames import union_by_name
from flatcast.schemas import PREDICTION_LOG_SCHEMA
from flatcast.sources import files
from flatcast.sources.exports import CSV_DIALECT, read_csv


@dataclass(frozen=True)
class PredictionLog:
    """A folder with historical rows in ``*.csv`` and the scoring stream's output under ``appended``.

    The two are stored separately because Spark's file sink tracks committed files in a metadata log.
    That log hides failed writes from readers, but it would hide the historical files as well.
    """

    spark: SparkSession
    path: str

    def add_earlier_rows(self, df: DataFrame) -> None:
        """Backfill rows logged elsewhere. Equivalent to copying a CSV file with a header into the folder."""
        df.select(*PREDICTION_LOG_SCHEMA).write.options(**CSV_DIALECT).csv(
            self.path, mode="append"
        )

    def appender(self, predictions: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row exactly once. Create a header-only log if none exists."""
        if not files.glob_exists(self.spark, self._earlier):
            files.write_text(
                self.spark,
                f"{self.path}/header.csv",
                ",".join(PREDICTION_LOG_SCHEMA) + "\n",
            )
        writer = predictions.select(*PREDICTION_LOG_SCHEMA).writeStream.format("csv")
        return writer.options(**CSV_DIALECT, path=self._appended)

    def read(self, multiline: bool = True) -> DataFrame:
        """Read the entire log. If no value contains a line break, disable ``multiline`` so large files can be split."""
        paths = [self._earlier]
        if files.exists(self.spark, f"{self._appended}/_spark_metadata"):
            paths.append(self._appended)
        options = {"keep_empty_text": True, "multiline": multiline}
        return union_by_name(
            read_csv(self.spark, path, PREDICTION_LOG_SCHEMA, **options)
            for path in paths
        )

    @property
    def _earlier(self) -> str:
        return f"{self.path}/*.csv"

    @property
    def _appended(self) -> str:
        return f"{self.path}/appended"
