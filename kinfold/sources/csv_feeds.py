"""Parse whole CSV files strictly and reject malformed files.

Spark's CSV reader silently repairs invalid quoting, and reads a file with multiline fields in a
single task. This module reads files as lines across any number of tasks. A line starts inside a
quoted field if an odd number of quotes precede it, which requires only a running count over the
file's splits.
"""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.csv_text import has_valid_quoting, split_record, split_records
from kinfold.functions.sql import literal
from kinfold.model import FEED_COLUMNS
from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.operators.numbering import assign_ids
from kinfold.operators.skew import lookup_join
from kinfold.sources.csv_lines import BYTE_ORDER_MARK, cells_to_columns, case_by_feed
from kinfold.sources.scratch import materialize

FILE_KEY = ("file_id", "feed")
# Lines per split of a ``csv_lines`` file. A single task counts the quotes in each split.
PART_LINES = 100_000

_LINE_ORDER = ("part", "position")


def lines_of_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a file or folder as lines, including line endings. ``file_id`` is the file path."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_id",
        f"{literal(feed)} AS feed",
        "_metadata.file_block_start AS part",
        "monotonically_increasing_id() AS position",
        r"concat(value, '\n') AS text",
    )


def lines_of_table(csv_lines: DataFrame) -> DataFrame:
    """Return the deduplicated lines of a ``csv_lines`` table, each terminated with CRLF."""
    return csv_lines.distinct().selectExpr(
        *FILE_KEY,
        f"line_no DIV {PART_LINES} AS part",
        "line_no AS position",
        r"concat(line_text, '\r\n') AS text",
    )


def _count_quote_toggles(lines: DataFrame) -> DataFrame:
    """Add ``toggled``: the count of earlier lines in the file that open or close a quoted field."""
    part_totals = aggregate_by(lines, [*FILE_KEY, "part"], total="sum(toggles)")
    part_offset = "sum(total) OVER (PARTITION BY file_id, feed ORDER BY part) - total"
    part_totals = with_columns(part_totals, earlier=part_offset)
    running_count = "sum(toggles) OVER (PARTITION BY file_id, feed, part ORDER BY position) - toggles"
    with_counts = with_columns(lines, within=running_count).join(
        part_totals, [*FILE_KEY, "part"]
    )
    return materialize(
        with_counts.selectExpr(*lines.columns, "earlier + within AS toggled"), "lines"
    )


def _starts_with_header(text: str, quoted_names: bool) -> str:
    name_pattern = '(?:{0}|"{0}")' if quoted_names else "{0}"
    cases = (
        f"WHEN {literal(feed)} THEN {text} RLIKE "
        + literal(
            rf"\A{BYTE_ORDER_MARK}?{','.join(map(name_pattern.format, columns))}[\r\n]"
        )
        for feed, columns in FEED_COLUMNS.items()
    )
    return f"CASE feed {' '.join(cases)} ELSE FALSE END"


def _records(lines: DataFrame) -> DataFrame:
    """Parse each record after the header into ``cells``. The files must have valid quoting."""
    is_multiline = "toggles = 1 OR toggled % 2 = 1"
    reassembled = aggregate_by(
        with_columns(lines.filter(is_multiline), record="toggled DIV 2"),
        [*FILE_KEY, "header", "record"],
        pieces="array_sort(collect_list(struct(part, position, text)))",
    ).selectExpr(
        *FILE_KEY,
        "header",
        *(f"pieces[0].{column} AS {column}" for column in _LINE_ORDER),
        "array_join(pieces.text, '') AS text",
    )
    logical_lines = (
        lines.filter(f"NOT ({is_multiline})")
        .select(*reassembled.columns)
        .union(reassembled)
    )
    records = logical_lines.selectExpr(
        "*", f"posexplode({split_records('text')}) AS (number, record)"
    )
    return records.filter("number > 0 OR struct(part, position) <> header").selectExpr(
        *FILE_KEY, *_LINE_ORDER, "number", f"{split_record('record')} AS cells"
    )


def parse_files(
    lines: DataFrame, line_breaks: bool = True, quoted_names: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return each file's ``status`` and the records of the ``loaded`` files as string columns.

    Outside quotes, CRLF, LF or CR ends a record, and empty lines are skipped. The entire file is
    rejected for a ``bad_header``, for ``bad_quoting`` or for ``extra_cells`` in any record.
    ``part``, ``position`` and ``number`` define the record order within a file.

    Args:
        line_breaks: Whether quoted fields may contain line feeds. If false, no lines are shuffled.
        quoted_names: Whether to allow quoted column names in the header.
    """
    quote_parity = """(octet_length(text) - octet_length(replace(text, '"'))) % 2"""
    lines = materialize(with_columns(lines, toggles=quote_parity), "lines")
    if line_breaks:
        lines = _count_quote_toggles(lines)
        balanced_text = """concat(repeat('"', toggled % 2), text, repeat('"', (toggled + toggles) % 2))"""
    else:
        lines = with_columns(lines, toggled="0L")
        balanced_text = "text"
    first_line = "min_by(text, struct(part, position))"
    status_expr = f"""
        CASE WHEN NOT {_starts_with_header(first_line, quoted_names)} THEN 'bad_header'
             WHEN sum(toggles) % 2 = 1 OR NOT every({has_valid_quoting(balanced_text)}) THEN 'bad_quoting'
        END"""
    file_checks = aggregate_by(
        lines, FILE_KEY, status=status_expr, header="min(struct(part, position))"
    )
    file_checks = materialize(file_checks, "checked-files")

    parseable_lines = lookup_join(
        lines, file_checks.filter("status IS NULL"), FILE_KEY, "inner"
    )
    records = materialize(_records(parseable_lines), "records")
    column_count = case_by_feed(
        {feed: len(columns) for feed, columns in FEED_COLUMNS.items()}
    )
    extra_field_files = aggregate_by(
        records.filter(f"size(cells) > {column_count}"), FILE_KEY, wide="count(*)"
    )
    statuses = lookup_join(file_checks, extra_field_files, FILE_KEY).selectExpr(
        *FILE_KEY, "coalesce(status, IF(wide > 0, 'extra_cells', 'loaded')) AS status"
    )
    statuses = materialize(statuses, "file-statuses")
    valid_records = lookup_join(
        records, statuses.filter("status = 'loaded'"), FILE_KEY, "left_semi"
    )
    return statuses, cells_to_columns(valid_records, *FILE_KEY, *_LINE_ORDER, "number")


def read_feed_files(
    spark: SparkSession, path: str, feed: str, line_breaks: bool = True
) -> DataFrame:
    """Read a feed's CSV files as string columns, assigning ``record_id`` by file name and position.

    Raises:
        ValueError: If ``parse_files`` rejects any of the files.
    """
    statuses, records = parse_files(
        lines_of_files(spark, path, feed), line_breaks, quoted_names=True
    )
    if rejected := statuses.filter("status <> 'loaded'").first():
        raise ValueError(f"cannot load {rejected.file_id}: {rejected.status}")
    with_ids = assign_ids(records, ["file_id", *_LINE_ORDER, "number"], "record_id")
    return with_ids.select("record_id", *FEED_COLUMNS[feed])
