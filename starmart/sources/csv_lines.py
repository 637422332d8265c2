"""Assemble the lines of CSV files into records, with consistent behaviour regardless of file size.

Spark splits files into blocks at any line ending, even inside a quoted field. Each line is therefore evaluated for
both possible starting states: outside and inside quotes. A first pass aggregates the results per block to determine
each block's starting state. Only the few records that span a block boundary then need to be shuffled.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmart.functions.literals import sql_text
from starmart.sources.files import escape_pattern

# A quoted field still open after this many bytes is an error: the record would not fit in a single task.
LONGEST_RECORD = 256 * 2**20

# Maps (file, block) to (contains the header, ID of the record open at block start, ID of the record open at block end).
BlockBoundaries = Mapping[tuple[str, int], tuple[bool, int | None, int | None]]


def read_record_texts(
    spark: SparkSession, paths: Sequence[str], header: str, separator: str
) -> DataFrame:
    """Return ``file_name`` and ``csv_text`` for each record in files starting with ``header``, skipping blank lines."""
    lines_df = _read_lines(spark, paths, separator).withColumn(
        "like_header", _strip_carriage_return("text") == header
    )
    blocks = _summarise_blocks(_with_quote_states(lines_df, separator)).collect()
    if not any(
        block.spanning or block.headers > (block.block == 0) for block in blocks
    ):
        records_df = lines_df.filter("NOT like_header")
    else:
        boundaries = _resolve_block_boundaries(blocks)
        parts_df = _assemble_block_records(
            _with_quote_states(lines_df, separator), separator, boundaries
        )
        records_df = parts_df.filter("record IS NULL").select("file_name", "text")
        if any(
            end_record_id is not None for _, _, end_record_id in boundaries.values()
        ):
            text = F.array_join(
                F.sort_array(F.collect_list(F.struct("block", "text")))["text"],
                separator,
            )
            cross_block_df = (
                parts_df.filter("record IS NOT NULL")
                .groupBy("record", "file_name")
                .agg(text.alias("text"))
            )
            records_df = records_df.union(cross_block_df.drop("record"))
    file_name = F.expr("url_decode(replace(file_name, '+', '%2B')) AS file_name")
    return records_df.select(
        file_name, _strip_carriage_return("text").alias("csv_text")
    ).filter("trim(csv_text) <> ''")


def _read_lines(spark: SparkSession, paths: Sequence[str], separator: str) -> DataFrame:
    scan_df = spark.read.text(
        list(map(escape_pattern, paths)), lineSep=separator
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_name",
        "_metadata.file_block_start AS block",
        "value AS text",
    )
    # File splits depend on the cluster size at planning time. Plan the scan once so every pass sees the same blocks.
    scan_rdd = scan_df._jdf.queryExecution().toRdd()
    planned_jdf = spark._jsparkSession.internalCreateDataFrame(
        scan_rdd, scan_df._jdf.schema(), False
    )
    return DataFrame(planned_jdf, spark)


def _with_quote_states(lines_df: DataFrame, separator: str) -> DataFrame:
    """Flag whether each line ends inside quotes when it starts outside (``opens``) or inside (``stays``) them.

    Escaped (doubled) quotes do not affect the state. An unescaped quote after a comma or at the start of a line
    toggles it by opening or closing a field. After any other quote the state is outside quotes, since that quote
    either closes a field or is a literal character.
    """
    # Mark toggles with the line separator, which cannot occur in a line. Most lines take a fast path because their
    # last quote shows that no toggle affects the result.
    toggle_marker = sql_text(separator)
    marked_sql = f"""
        CASE WHEN NOT contains(text, '"') THEN ''
             WHEN endswith(text, '"') AND NOT (endswith(text, '""') OR endswith(text, ',"') OR text = '"') THEN '"'
             ELSE replace(concat(',', replace(text, '""')), ',"', {toggle_marker}) END AS marked"""
    return (
        lines_df.selectExpr("*", marked_sql)
        .selectExpr("*", """substring_index(marked, '"', -1) AS tail""")
        .selectExpr(
            "*",
            f"(octet_length(tail) - octet_length(replace(tail, {toggle_marker}))) % 2 = 1 AS opens",
        )
        .selectExpr(
            "* EXCEPT (marked, tail)",
            "opens = (octet_length(tail) < octet_length(marked)) AS stays",
        )
    )


def _summarise_blocks(lines_df: DataFrame) -> DataFrame:
    """Aggregate the quote state transitions of each block.

    ``forced`` is the end state of the last line whose result is independent of its starting state, and ``flip``
    indicates whether the remaining lines invert the state.
    """
    return (
        lines_df.withColumn("number", F.monotonically_increasing_id())
        .groupBy("file", "block")
        .agg(
            F.expr(
                "max(2 * number + int(opens)) FILTER (WHERE opens = stays) AS last_forced"
            ),
            F.expr(
                "collect_list(2 * number) FILTER (WHERE opens AND NOT stays) AS flips"
            ),
            F.bool_or("opens").alias("spanning"),
            F.count_if("like_header").alias("headers"),
            F.expr(
                "if(bool_and(stays), sum(octet_length(text)), NULL) AS unclosed_bytes"
            ),
        )
        .selectExpr(
            "* EXCEPT (last_forced, flips)",
            "last_forced % 2 = 1 AS forced",
            "size(filter(flips, number -> number > coalesce(last_forced, -1))) % 2 = 1 AS flip",
        )
    )


def _resolve_block_boundaries(blocks: Sequence[Row]) -> BlockBoundaries:
    """Propagate the quote state through each file's blocks to find records that span block boundaries."""
    boundaries = {}
    for file, file_blocks in groupby(
        sorted(blocks, key=itemgetter("file", "block")), itemgetter("file")
    ):
        header_seen = False
        record_id = None
        open_bytes = 0
        for block in file_blocks:
            start_record_id = record_id
            if start_record_id is None or block.unclosed_bytes is None:
                ends_in_quotes = (
                    start_record_id is not None
                    if block.forced is None
                    else block.forced
                ) != block.flip
                record_id = len(boundaries) if ends_in_quotes else None
                open_bytes = 0
            elif (open_bytes := open_bytes + block.unclosed_bytes) > LONGEST_RECORD:
                raise ValueError(
                    f"A quoted field of {file} is still open after {open_bytes} bytes"
                )
            boundaries[file, block.block] = (
                block.headers > 0 and not header_seen,
                start_record_id,
                record_id,
            )
            header_seen |= block.headers > 0
    return boundaries


def _assemble_block_records(
    lines_df: DataFrame, separator: str, boundaries: BlockBoundaries
) -> DataFrame:
    """Join each block's lines into records, skipping the header. Parts of a cross-block record share a ``record`` ID."""
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "block": pa.int64(),
            "record": pa.int64(),
            "text": pa.string(),
        }
    )

    def split_by_block(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            changes = [
                np.asarray(pc.not_equal(batch[name][1:], batch[name][:-1]))
                for name in ("file", "block")
            ]
            for start, end in pairwise(
                [0, *np.flatnonzero(changes[0] | changes[1]) + 1, len(batch)]
            ):
                yield tuple(
                    batch[name][start].as_py()
                    for name in ("file", "file_name", "block")
                ), batch[start:end]

    def build_batch(
        block_key: Sequence,
        record_id: int | None,
        lines: pa.Array,
        offsets: Sequence[int],
    ) -> pa.RecordBatch:
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), separator)
        return pa.record_batch(
            [
                *(pa.repeat(value, len(joined)) for value in (*block_key, record_id)),
                joined,
            ],
            schema=schema,
        )

    def assemble_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, *block_key), chunks in groupby(
            split_by_block(batches), itemgetter(0)
        ):
            has_header, start_record_id, end_record_id = boundaries[file, block_key[1]]
            in_quotes, lines = [start_record_id is not None], pa.array([], pa.string())
            for _, chunk in chunks:
                if has_header and not len(lines):
                    if not chunk["like_header"].true_count:
                        continue
                    chunk = chunk[chunk["like_header"].index(True).as_py() :]
                transitions = zip(
                    np.asarray(chunk["opens"]).tolist(),
                    np.asarray(chunk["stays"]).tolist(),
                )
                in_quotes = list(
                    accumulate(
                        transitions,
                        lambda state, transition: transition[state],
                        initial=in_quotes[-1],
                    )
                )[1:]
                offsets = [
                    0,
                    *(
                        end
                        for end, is_open in enumerate(in_quotes, len(lines) + 1)
                        if not is_open
                    ),
                ]
                lines = pa.concat_arrays([lines, chunk["text"].cast(pa.string())])
                if len(offsets) > 1 and (has_header or start_record_id is not None):
                    if not has_header:
                        yield build_batch(
                            block_key, start_record_id, lines, offsets[:2]
                        )
                    offsets = offsets[1:]
                    has_header = False
                    start_record_id = None
                yield build_batch(block_key, None, lines, offsets)
                lines = lines[offsets[-1] :]
            if end_record_id is not None:
                yield build_batch(block_key, end_record_id, lines, [0, len(lines)])

    return lines_df.mapInArrow(
        assemble_partition, "file_name string, block long, record long, text string"
    )


def _strip_carriage_return(text: str) -> Column:
    return F.expr(
        rf"if(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"
    )
