"""Format, parse and validate the archive CSV dialect in string columns.

Every record ends in LF. A cell either contains no quote, comma or LF, or is fully quoted with inner quotes
doubled. CR and backslash are ordinary characters. Spark's CSV parser repairs or skips malformed input, so files
are validated with the regexes here instead. All quantifiers are possessive, so matching takes linear time and
constant stack space regardless of file size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldshelf.functions.columns import is_non_empty, is_true, matches_fully

STATUS_VALID = "sound"

_CELL_PATTERN = r'(?>(?:"[^"]*+")++|[^",\n]*+)'
_LINE_PATTERN = r'\G((?:[^"\n]++|"[^"]*+")*+)\n'
_CELL_CONTENT_PATTERN = r'\G"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?,'


def needs_quotes(text: Column) -> Column:
    """Return whether a string contains a quote, a comma or LF."""
    return is_true(text.contains(",") | text.contains("\n") | text.contains('"'))


def escape_cell(text: Column) -> Column:
    """Quote and escape a CSV cell where needed. Null becomes an empty cell."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(needs_quotes(text), quoted).otherwise(F.coalesce(text, F.lit("")))


def join_cells(cells: Column) -> Column:
    """Join an array of strings into one CSV record, without the trailing LF."""
    return F.array_join(F.transform(cells, escape_cell), ",")


def split_cells(line: Column) -> Column:
    """Split a CSV record into unescaped cells. Inverse of :func:`join_cells`."""
    contents = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_CONTENT_PATTERN)
    )
    unescaped = F.transform(
        contents, lambda content: F.replace(content, F.lit('""'), F.lit('"'))
    )
    return F.when(line.contains('"'), unescaped).otherwise(F.split(line, ","))


def parse_header(text: Column) -> Column:
    """Return the column names in a CSV file's header."""
    return split_cells(F.regexp_extract(text, _LINE_PATTERN, 1))


def split_records(text: Column) -> Column:
    """Split a valid CSV file into raw, still escaped records, excluding the header."""
    return F.slice(
        F.regexp_extract_all(text, F.lit(_LINE_PATTERN)), 2, F.octet_length(text)
    )


def classify_csv(text: Column, header: Column) -> Column:
    """Classify a CSV file as ``empty``, ``malformed``, ``uneven`` or ``sound`` (valid).

    ``uneven`` means the header has duplicate names or a record has a different number of columns.
    """
    file_pattern = F.format_string(
        rf"\A(?:{_CELL_PATTERN}(?:,{_CELL_PATTERN}){{%d}}+\n)++\z",
        F.greatest(F.size(header) - 1, F.lit(0)),
    )
    has_unique_names = F.size(F.array_distinct(header)) == F.size(header)
    return (
        F.when(~is_non_empty(text), "empty")
        .when(has_unique_names & F.regexp_like(text, file_pattern), STATUS_VALID)
        .when(
            text.endswith("\n") & matches_fully(text, rf"(?:{_CELL_PATTERN}[,\n])*+"),
            "uneven",
        )
        .otherwise("malformed")
    )
