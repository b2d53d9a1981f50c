r"""Read and write SQL dumps of multi-row INSERT statements, with one row per line:

    INSERT INTO `messages` (`id`, `text`) VALUES
    (1, 'it\'s on'),
    (2, NULL);

Quotes, backslashes and line breaks in strings are escaped with a backslash, so a row never spans
lines and Spark can split a file at any line boundary. Binary values are written as `0x`-prefixed
hex, and lists as JSON strings. A statement's first row may be on the same line as `VALUES`.
"""

from __future__ import annotations

import dataclasses
import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylight.functions.frames import union_all
from tallylight.functions.parallel import run_concurrently
from tallylight.functions.stretches import forward_fill_within_partitions
from tallylight.schema import (
    BINARY,
    BOOLEAN,
    LONG,
    STRING,
    TABLES,
    Field,
    SchemaMismatchError,
    Table,
)
from tallylight.sources.scratch import materialize, materialize_with_join_hint

ROWS_PER_STATEMENT = 1_000

# Backslash escape sequences. A backslash before any other character is dropped.
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "b": "\b", "0": "\0", "Z": "\x1a"}

_VALUE_PATTERN = r"'(?:[^'\\]++|\\.|'')*+'|[^\s,;()']++"
_ROW_PATTERN = rf"(?s)\A\s*+\(\s*+(?:{_VALUE_PATTERN})(?:\s*+,\s*+(?:{_VALUE_PATTERN}))*+\s*+\)\s*+[,;]?\s*+\z"
_HEADER_PATTERN = r"(?i)^\s*INSERT\s+INTO\s+`?(\w+)`?\s*\(([^)]*)\)\s*VALUES\s*"
_STATEMENT_START_PATTERN = r"(?i)^\s*INSERT\b"
_STATEMENT_END_PATTERN = r";\s*\z"
_BLANK_OR_COMMENT_PATTERN = r"\A\s*(?:--|\z)"


@dataclass(frozen=True)
class ParsedDump:
    """The parsed rows of each table, and the rejected lines as (file, line, reason)."""

    tables: Mapping[str, DataFrame]
    unreadable: DataFrame


@dataclass(frozen=True)
class NameMap:
    """A mapping from a dump's table and column names to those in the site schema, where they differ.

    A column key is a bare name that applies to any table, or `table.column` in the dump's names, which takes precedence.
    """

    tables: Mapping[str, str] = dataclasses.field(default_factory=dict)
    columns: Mapping[str, str] = dataclasses.field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> NameMap:
        """Parse a JSON object of `tables` and `columns` maps. Raise `SchemaMismatchError` for unknown target names."""
        name_map = cls(**json.loads(text))
        schema_columns = {
            column for table in TABLES.values() for column in table.columns
        }
        if (
            unknown := {*name_map.tables.values()} - TABLES.keys()
            | {*name_map.columns.values()} - schema_columns
        ):
            raise SchemaMismatchError(
                f"the site has no table or column {', '.join(sorted(unknown))}"
            )
        return name_map

    def table(self, name: Column) -> Column:
        return F.coalesce(_map_name(self.tables, name), name)

    def column(self, table: Column, name: Column) -> Column:
        qualified_name = F.concat(table, F.lit("."), name)
        return F.coalesce(
            _map_name(self.columns, qualified_name), _map_name(self.columns, name), name
        )


def _map_name(mapping: Mapping[str, str], name: Column) -> Column:
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*[F.lit(text) for pair in mapping.items() for text in pair]), name
    )


def _quote(text: Column) -> Column:
    text = F.regexp_replace(text, r"['\\]", r"\\$0")
    for letter, character in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit("\\" + letter))
    return F.concat(F.lit("'"), text, F.lit("'"))


def _unquote(token: Column) -> Column:
    inner = token.substr(F.lit(2), F.length(token) - 2)
    text = F.regexp_replace(inner, rf"(?s)(\\[\\{''.join(_ESCAPES)}])|[\\'](.)", "$1$2")
    # Swap escaped backslashes for a placeholder so they cannot form an escape sequence with the next character.
    replacements = {
        "\\\\": "\\!",
        **{"\\" + letter: character for letter, character in _ESCAPES.items()},
        "\\!": "\\",
    }
    for escape, replacement in replacements.items():
        text = F.replace(text, F.lit(escape), F.lit(replacement))
    return F.when(inner.contains("\\") | inner.contains("'"), text).otherwise(inner)


def _format_literal(field: Field) -> Column:
    value = F.col(field.name)
    if field.dtype in (LONG, BOOLEAN):
        text = value.cast("long").cast("string")
    elif field.dtype == BINARY:
        text = F.concat(F.lit("0x"), F.hex(value))
    else:
        text = _quote(F.to_json(value) if field.is_list else value.cast("string"))
    return F.coalesce(text, F.lit("NULL"))


def _parse_value(token: Column, field: Field) -> Column:
    """Parse a token as the field's type, returning null if it is invalid."""
    if field.dtype == STRING:
        return F.when(token.startswith("'"), _unquote(token))
    if field.dtype == BINARY:
        return F.when(
            token.startswith("0x"), F.unhex(token.substr(F.lit(3), F.length(token)))
        )
    if field.is_list:
        return F.from_json(_unquote(token), field.dtype)
    return F.btrim(token, F.lit("'")).try_cast(field.dtype)


def _format_row(name: str, columns: Sequence[str]) -> Column:
    fields = {field.name: field for field in TABLES[name].fields}
    return F.concat(
        F.lit("("),
        F.concat_ws(", ", *[_format_literal(fields[column]) for column in columns]),
        F.lit(")"),
    )


def build_multi_table_inserts(
    tables: Sequence[tuple[str, DataFrame]],
    rows_per_statement: int = ROWS_PER_STATEMENT,
) -> DataFrame:
    """Build INSERT statements for several (table name, rows) pairs in a single shuffle, which interleaves the tables.

    The rows are counted first, so they should be cheap to read twice.
    """
    counts = run_concurrently(
        tables[0][1].sparkSession,
        {str(index): rows.count for index, (_, rows) in enumerate(tables)},
    )
    headers, lines = [], []
    for index, ((name, rows), count) in enumerate(zip(tables, counts.values())):
        headers.append(
            f"INSERT INTO `{name}` ({', '.join(f'`{column}`' for column in rows.columns)}) VALUES\n"
        )
        # Statement ids are assigned round-robin across tables, so the id modulo the table count selects the header.
        statement_id = (
            F.pmod(
                F.xxhash64("line"), F.lit(max(1, math.ceil(count / rows_per_statement)))
            )
            * len(tables)
            + index
        )
        lines.append(
            rows.select(_format_row(name, rows.columns).alias("line")).withColumn(
                "number", statement_id
            )
        )
    header = F.lit(headers)[(F.col("number") % len(tables)).cast("int")]
    return (
        union_all(lines)
        .groupBy("number")
        .agg(F.array_join(F.collect_set("line"), ",\n").alias("body"))
        .select(F.concat(header, "body", F.lit(";")).alias("statement"))
    )


def build_insert_statements(
    rows: DataFrame, name: str, rows_per_statement: int = ROWS_PER_STATEMENT
) -> DataFrame:
    """Return a `statement` column of INSERTs into table `name` for the deduplicated `rows`, using only their columns."""
    return build_multi_table_inserts([(name, rows)], rows_per_statement)


def write_insert_dump(
    rows: DataFrame,
    name: str,
    folder: str,
    rows_per_statement: int = ROWS_PER_STATEMENT,
) -> None:
    """Write the output of `build_insert_statements` for one table to a new folder."""
    build_insert_statements(rows, name, rows_per_statement).write.text(folder)


def _parse_header(header: Column, name_map: NameMap) -> Column:
    """Parse an INSERT header into its `target` table and `columns`. The target is empty if the line has no header."""
    table = F.regexp_extract(header, _HEADER_PATTERN, 1)
    column_list = F.regexp_extract(header, _HEADER_PATTERN, 2)
    columns = F.transform(
        F.regexp_extract_all(column_list, F.lit(r"\w+"), 0),
        lambda name: name_map.column(table, name),
    )
    return F.struct(name_map.table(table).alias("target"), columns.alias("columns"))


def _empty_header() -> Column:
    return _parse_header(F.lit(""), NameMap())


def _assign_lines_to_statements(
    spark: SparkSession, path: str, name_map: NameMap
) -> DataFrame:
    """Assign each line to its enclosing statement within its file split, returning (file, line, statement, edge).

    Lines before a split's first header get a null statement and an `edge` for `_resolve_split_boundary_lines`. Each
    split also emits an extra row with a null line, whose `edge` records the statement still open at the split's end.
    """
    line = F.col("line")
    header = F.when(line.rlike(_STATEMENT_START_PATTERN), _parse_header(line, name_map))
    open_statement = F.when(
        line.contains(";") & line.rlike(_STATEMENT_END_PATTERN), _empty_header()
    ).otherwise(header)
    lines = (
        spark.read.text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("line"),
        )
        .filter(~line.rlike(_BLANK_OR_COMMENT_PATTERN))
        .withColumn("opens", open_statement)
    )
    return (
        forward_fill_within_partitions(lines, ["file", "split"], "opens")
        .withColumn("statement", F.when(line.isNotNull(), F.coalesce(header, "opens")))
        .select(
            "file",
            "line",
            "statement",
            F.when(F.isnull("statement"), F.struct(*lines.columns)).alias("edge"),
        )
    )


def _resolve_split_boundary_lines(boundary_rows: DataFrame) -> DataFrame:
    """Assign the leading lines of each split to the statement left open by earlier splits of the same file."""
    preceding_splits = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    open_statement = F.coalesce(
        F.last("opens", ignorenulls=True).over(preceding_splits), _empty_header()
    )
    split_headers = boundary_rows.filter(F.isnull("line")).select(
        "file", "split", open_statement.alias("statement")
    )
    lines = boundary_rows.filter(F.isnotnull("line")).join(
        materialize_with_join_hint(split_headers), ["file", "split"]
    )
    return lines.select("file", "line", "statement")


def _tokenise_lines(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Split candidate rows of `tables` into `tokens` in schema order, with a `target` table or a rejection `reason`."""
    target = F.col("statement.target")
    columns = F.col("statement.columns")
    values = F.col("values")
    schema_columns = F.coalesce(
        *[F.when(target == table.name, F.lit(table.columns)) for table in tables]
    )
    reason = (
        F.when(target.isNull(), None)
        .when(~F.col("row").rlike(_ROW_PATTERN), "not_a_row")
        .when(target == "", "outside_statement")
        .when(~target.isin(*TABLES), "unknown_table")
        .when(
            F.size(F.array_intersect(columns, schema_columns)) != F.size(columns),
            "bad_column_list",
        )
        .when(F.size(values) != F.size(columns), "wrong_value_count")
    )
    tokens = F.transform(
        schema_columns,
        lambda name: F.get(values, F.array_position(columns, name).cast("int") - 1),
    )
    return (
        lines.filter(
            target.isNull() | ~target.isin(*TABLES) | schema_columns.isNotNull()
        )
        .withColumn("row", F.regexp_replace("line", _HEADER_PATTERN, ""))
        .filter(~F.col("row").eqNullSafe(""))
        .withColumn(
            "values", F.regexp_extract_all("row", F.lit(f"(?s){_VALUE_PATTERN}"), 0)
        )
        .select(*lines.columns, tokens.alias("tokens"), reason.alias("reason"))
        .withColumn("target", F.when(F.isnull("reason"), target))
    )


def _cast_tokens_to_struct(table: Table, now: datetime | None) -> Column:
    """Cast a line's tokens to a struct of the table's columns, or null if the line is not a row of that table."""
    values = []
    for index, field in enumerate(table.fields):
        token = F.get("tokens", index)
        value = F.when(token.isNull(), field.default_value(now)).otherwise(
            _parse_value(token, field)
        )
        values.append(value.alias(field.name))
    return F.when(F.col("target") == table.name, F.struct(*values))


def _type_mismatch_reason(table: Table) -> Column:
    """Return a rejection reason for the first token that could not be cast to its column's type, if any."""
    row = F.col(table.name)
    reasons = [
        F.when(
            row[name].isNull() & ~F.get("tokens", index).isin("NULL", "null"),
            f"bad_value:{name}",
        )
        for index, name in enumerate(table.columns)
    ]
    return F.when(row.isNotNull(), F.coalesce(*reasons))


def _build_parsed_rows(
    lines: DataFrame, row_structs: Mapping[str, Column], *passthrough_columns: str
) -> DataFrame:
    """Materialize each line as a struct in its table's column, or as raw text in `problem` if parsing fails.

    Parquet column pruning lets each table be read on its own, so there is no need to sort by table.
    """
    tables = [TABLES[name] for name in row_structs]
    lines = _tokenise_lines(lines, tables).withColumns(row_structs)
    lines = lines.withColumn(
        "reason", F.coalesce("reason", *map(_type_mismatch_reason, tables))
    )
    table_columns = [
        F.when(F.isnull("reason"), F.col(name)).alias(name) for name in row_structs
    ]
    parse_error = F.when(F.isnotnull("reason"), F.struct("file", "line", "reason"))
    return materialize(
        lines.select(*table_columns, parse_error.alias("problem"), *passthrough_columns)
    )


def read_insert_dump(
    spark: SparkSession,
    path: str,
    *names: str,
    now: datetime | None = None,
    name_map: NameMap | None = None,
) -> ParsedDump:
    """Read the named tables from a dump file or folder in a single pass, using their declared schemas.

    Values are matched to columns by each statement's column list after applying `name_map`, and omitted columns
    take their defaults. Comments, blank lines and the rows of the site's other tables are skipped.
    """
    row_structs = {name: _cast_tokens_to_struct(TABLES[name], now) for name in names}
    split_rows = _build_parsed_rows(
        _assign_lines_to_statements(spark, path, name_map or NameMap()),
        row_structs,
        "edge",
    )
    boundary_rows = _build_parsed_rows(
        _resolve_split_boundary_lines(_unpack_struct(split_rows, "edge")), row_structs
    )
    lines = split_rows.drop("edge").unionByName(boundary_rows)
    return ParsedDump(
        tables={name: _unpack_struct(lines, name) for name in names},
        unreadable=_unpack_struct(lines, "problem"),
    )


def _unpack_struct(lines: DataFrame, column: str) -> DataFrame:
    return lines.filter(F.isnotnull(column)).select(f"{column}.*")
