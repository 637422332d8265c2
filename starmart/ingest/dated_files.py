"""Order extracts, partitioned by date once so that loading a single file avoids a full scan."""

from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame

from starmart.runtime import new_scratch_path
from starmart.sources.files import HadoopFileSystem


class DatedFiles(Mapping[date, DataFrame]):
    """Mapping from ``extract_date`` to its partition, oldest first. ``rows`` holds the full DataFrame."""

    def __init__(self, extracts_df: DataFrame):
        spark = extracts_df.sparkSession
        scratch_path = new_scratch_path(spark, "dated-files")
        extracts_df.write.partitionBy("extract_date").parquet(scratch_path)
        self.rows = (
            spark.read.schema(extracts_df.schema)
            .parquet(scratch_path)
            .select(*extracts_df.columns)
        )
        partition_dirs = HadoopFileSystem(spark, scratch_path).names(
            scratch_path, "extract_date=*"
        )
        self._days = [
            date.fromisoformat(name.partition("=")[2]) for name in partition_dirs
        ]

    def __getitem__(self, extract_date: date) -> DataFrame:
        if extract_date not in self._days:
            raise KeyError(extract_date)
        return self.rows.filter(f"extract_date = DATE '{extract_date}'")

    def __iter__(self) -> Iterator[date]:
        return iter(self._days)

    def __len__(self) -> int:
        return len(self._days)
