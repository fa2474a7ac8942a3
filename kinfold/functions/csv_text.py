"""Parse and serialize individual CSV records with strict quoting rules."""

from collections.abc import Iterable

from kinfold.functions.sql import comma_join, literal

# A cell is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear in the cell length.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_NEXT_CELL_PATTERN = rf"({_CELL_PATTERN}),"
# When parsing file contents, an unquoted line break terminates the record.
_FILE_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_FILE_TEXT_PATTERN = rf"\A{_FILE_CELL_PATTERN}(?:[,\r\n]{_FILE_CELL_PATTERN})*+\z"
_NEXT_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'


def has_valid_quoting(text: str) -> str:
    """Check that every cell in a string of complete records is properly quoted or unquoted."""
    return f"({text} RLIKE {literal(_FILE_TEXT_PATTERN)})"


def split_records(text: str) -> str:
    """Split validly quoted CSV text into non-empty records without line endings."""
    return f"regexp_extract_all({text}, {literal(_NEXT_RECORD_PATTERN)}, 0)"


def split_record(line: str) -> str:
    """Split a record into cells, preserving quotes; null if the quoting is invalid."""
    cells = f"regexp_extract_all(concat({line}, ','), {literal(_NEXT_CELL_PATTERN)}, 1)"
    return f"IF({line} RLIKE {literal(_RECORD_PATTERN)}, {cells}, NULL)"


def unquote(cell: str) -> str:
    """Unquote and unescape a cell from ``split_record``; null if it is empty."""
    unescaped = f"""replace(substring({cell}, 2, length({cell}) - 2), '""', '"')"""
    return f"""nullif(IF(startswith({cell}, '"'), {unescaped}, {cell}), '')"""


def join_record(cells: Iterable[str]) -> str:
    """Serialize string cells as a CSV record, quoting only where needed."""
    escaped_cells = (
        rf"""IF({cell} RLIKE r'[",\r\n]', concat('"', replace({cell}, '"', '""'), '"'), {cell})"""
        for cell in cells
    )
    return f"array_join(array({comma_join(escaped_cells)}), ',', '')"
