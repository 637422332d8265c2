"""Read and write feeds as CSV files with headers, using the parsing rules in ``csv_records``.

Each file's field names come from its own header, which is the only part of the file read on the driver.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import union_all
from starmart.runtime import run_concurrently
from starmart.sources.csv_lines import read_record_texts
from starmart.sources.csv_records import (
    BASIC_FORMATS,
    PRECISE_FORMATS,
    header_names,
    parse_records,
)
from starmart.sources.feeds import Feed
from starmart.sources.files import HadoopFileSystem


def read_delivery(spark: SparkSession, folder: str, feed: Feed) -> DataFrame | None:
    """Read a feed from a delivery folder using ``PRECISE_FORMATS``, or return None if it has no files there."""
    paths = find_feed_files(spark, folder, feed)
    return read_feed(spark, paths, feed, PRECISE_FORMATS) if paths else None


def find_feed_files(spark: SparkSession, folder: str, feed: Feed) -> list[str]:
    """Return the paths of a feed's files in a delivery folder.

    Matches ``<feed>.csv``, ``<feed>_<number>.csv``, ``<source>_<feed>_dataset.csv``, their compressed variants, and
    all data files under the ``<feed>`` subfolder.
    """
    fs = HadoopFileSystem(spark, folder)
    names = fs.names(
        folder,
        f"{{{feed.name},{feed.name}.csv*,{feed.name}_[0-9]*.csv*,*_{feed.name}_dataset.csv*}}",
    )
    return sorted(
        {file.path for name in names for file in fs.data_files(f"{folder}/{name}")}
    )


def read_feed(
    spark: SparkSession,
    paths: Sequence[str],
    feed: Feed,
    formats: Mapping[str, str] = BASIC_FORMATS,
) -> DataFrame:
    """Read one or more CSV files into a DataFrame with ``origin``, ``problem`` and the feed's columns.

    Columns absent from every header are dropped so that the quality gate can report them as missing. Blank lines
    outside quotes are skipped, including before the header. Large files are split across tasks, even if they contain
    multiline quoted fields.
    """
    paths_by_layout = defaultdict(list)
    for path, (header, line_ending) in zip(
        paths,
        run_concurrently(spark, HadoopFileSystem(spark, paths[0]).first_line, paths),
    ):
        paths_by_layout[header, line_ending[-1:] or "\n"].append(path)
    records_df = union_all(
        read_record_texts(spark, group_paths, header, separator).withColumn(
            "csv_header", F.lit(header)
        )
        for (header, separator), group_paths in paths_by_layout.items()
    )
    missing_columns = set(feed.columns).difference(
        *(header_names(header) for header, _ in paths_by_layout)
    )
    return parse_records(records_df, feed, formats).drop(*missing_columns)


def write_feed(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write rows to a new folder as CSV files with headers. The output round-trips with ``PRECISE_FORMATS``."""
    df.write.partitionBy(*partition_by).options(
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(folder, compression=compression)
