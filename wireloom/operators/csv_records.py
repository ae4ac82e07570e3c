"""Parse unquoted CSV files with varying schemas into typed rows.

Spark's CSV reader matches columns by position and does not expose line numbers, so files are read
as lines (see ``wireloom.sources.text``) and each line is matched against its own file's header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom import schemas
from wireloom.functions.features import REDUCED_FEATURES
from wireloom.operators.joins import lookup_join
from wireloom.operators.ordering import add_running_totals
from wireloom.runtime import materialize, add_codegen_barrier

# A layout maps each expected header name to a SQL template that parses its field, given as {0}.
# The expression returns null for an invalid value.
CsvLayout = Mapping[str, str]

TEXT_SQL = "{0}"
_PLAIN_NUMBER_SQL = (
    r"CASE WHEN {0} RLIKE r'^-?[0-9]+(\.[0-9]+)?\z' THEN try_cast({0} AS double) END"
)
_SCIENTIFIC_NUMBER_SQL = (
    r"CASE WHEN {0} RLIKE r'^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z'"
    " THEN try_cast({0} AS double) END"
)
_BOOLEAN_NUMBER_SQL = (
    "CASE WHEN lower({0}) IN ('t', 'true', '1', '1.0') THEN 1D"
    " WHEN lower({0}) IN ('f', 'false', '0', '0.0') THEN 0D END"
)

NUMBER_OR_BOOLEAN_SQL = f"coalesce({_SCIENTIFIC_NUMBER_SQL}, {_BOOLEAN_NUMBER_SQL})"


def _parse_integer_sql(kind: str) -> str:
    """Build SQL to parse an integer, allowing a zero fraction as some tools write 64 as 64.0."""
    cast_sql = f"try_cast(substring_index({{0}}, '.', 1) AS {kind})"
    return rf"CASE WHEN {{0}} RLIKE r'^-?[0-9]+(\.0+)?\z' THEN {cast_sql} END"


PACKET_LAYOUT: CsvLayout = {
    name: {"string": TEXT_SQL, "double": _PLAIN_NUMBER_SQL}.get(kind)
    or _parse_integer_sql(kind)
    for name, kind in schemas.PACKET_EXPORT.items()
}
FEATURE_LAYOUT: CsvLayout = {
    "flow_id": TEXT_SQL,
    **{
        name: (
            _BOOLEAN_NUMBER_SQL
            if schemas.FEATURES[name] == "boolean"
            else _SCIENTIFIC_NUMBER_SQL
        )
        for name in REDUCED_FEATURES
    },
    "label": TEXT_SQL,
}

HEADER, EMPTY, GOOD = "header", "empty", "good"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_NUMBER = "bad_number"

LINES_PER_RUN = 2048


def _split_fields_sql(line: str) -> str:
    trimmed = rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    return f"split({trimmed}, ',')"


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line`` number and column ``names``."""
    headers = lines.groupBy("file_path").agg(
        F.min(F.struct("line_no", "line_text")).alias("header")
    )
    names_sql = _split_fields_sql("header.line_text")
    return headers.selectExpr(
        "file_path", "header.line_no AS header_line", f"{names_sql} AS names"
    )


def _get_column_positions(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return each file's header line, field count and 1-based column positions (0 if missing)."""
    positions = {
        f"{c}_at": F.array_position("names", name).cast("int")
        for name, c in columns.items()
    }
    return (
        extract_headers(lines)
        .withColumns({"width": F.size("names"), **positions})
        .drop("names")
    )


def parse_lines(
    lines: DataFrame, layout: CsvLayout, names: Sequence[str] = ()
) -> DataFrame:
    """Parse every line into the layout's typed columns and a ``status``.

    Output columns use ``names``, defaulting to the header names with dots replaced by underscores.
    ``line_text`` is kept for malformed lines only. ``missing_columns`` counts the layout columns
    absent from the file's header; those columns are null.
    """
    columns = dict(
        zip(layout, names or [name.replace(".", "_") for name in layout], strict=True)
    )
    missing_count = " + ".join(f"int({column}_at = 0)" for column in columns.values())
    structure_status = (
        f"CASE WHEN line_no = header_line THEN '{HEADER}'"
        rf" WHEN line_text IN ('', '\r') THEN '{EMPTY}'"
        f" WHEN size(fields) != width THEN '{WRONG_FIELD_COUNT}' END"
    )
    fields_df = (
        lookup_join(
            lines, materialize(_get_column_positions(lines, columns)), ["file_path"]
        )
        .selectExpr("*", f"{_split_fields_sql('line_text')} AS fields")
        .selectExpr(
            *lines.columns,
            f"{structure_status} AS shape",
            f"{missing_count} AS missing_columns",
            *(
                f"get(fields, {column}_at - 1) AS {column}_text"
                for column in columns.values()
            ),
        )
    )
    parse_exprs = (
        f"CASE WHEN {column}_text != '' THEN {layout[name].format(f'{column}_text')} END {column}"
        for name, column in columns.items()
    )
    is_invalid = " OR ".join(
        f"({c} IS NULL AND {c}_text != '')" for c in columns.values()
    )
    typed_df = add_codegen_barrier(fields_df).selectExpr("*", *parse_exprs)
    return (
        add_codegen_barrier(typed_df)
        .selectExpr(
            "*",
            f"coalesce(shape, if({is_invalid}, '{BAD_NUMBER}', '{GOOD}')) AS status",
        )
        .selectExpr(
            "file_path",
            "line_no",
            *columns.values(),
            "status",
            f"if(status IN {(WRONG_FIELD_COUNT, BAD_NUMBER)}, line_text, NULL) AS line_text",
            "missing_columns",
        )
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_lines``, with their file path and line number."""
    # Use a generator instead of a filter: predicate pushdown would repeat all of the parsing.
    valid_df = parsed.withColumn(
        "kept", F.expr(f"explode(if(status = '{GOOD}', array(true), NULL))")
    )
    return valid_df.drop("kept", "status", "line_text", "missing_columns")


def _with_run_index(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("run", F.expr(f"line_no DIV {LINES_PER_RUN}"))


def summarize_runs(parsed: DataFrame) -> DataFrame:
    """Count ``good`` lines and collect all ``others`` per file and ``run`` of consecutive lines."""
    skipped_line = f"if(status = '{GOOD}', NULL, struct(line_no, status, line_text))"
    agg_exprs = (
        "min(line_no) AS first_line",
        f"count_if(status = '{GOOD}') AS good",
        f"collect_list({skipped_line}) AS others",
        "max(missing_columns) AS missing_columns",
    )
    return (
        _with_run_index(parsed).groupBy("file_path", "run").agg(*map(F.expr, agg_exprs))
    )


def assign_line_ids(parsed: DataFrame, runs: DataFrame, after_id: int = 0) -> DataFrame:
    """Assign valid lines a consecutive ``id`` in file and line order, using per-run counts.

    This avoids sorting the lines. Each file's line numbers must be consecutive, as produced by
    ``read_lines``.
    """
    run_keys = ["file_path", "run"]
    counts = runs.selectExpr(
        *run_keys, "first_line", "good", "others.line_no AS skipped"
    )
    offsets = add_running_totals(counts, [], run_keys, ["good"]).selectExpr(
        *run_keys, "skipped", f"{after_id} + good_before - first_line + 1 AS offset"
    )
    return (
        lookup_join(_with_run_index(good_lines(parsed)), offsets, run_keys)
        .withColumn(
            "id", F.expr("line_no + offset - size(filter(skipped, n -> n < line_no))")
        )
        .drop("run", "skipped", "offset")
    )


def bad_lines(runs: DataFrame) -> DataFrame:
    """Return the malformed lines from ``summarize_runs``, with their raw text and ``reason``."""
    skipped_df = runs.select("file_path", F.inline("others"))
    malformed_df = skipped_df.filter(
        F.col("status").isin(WRONG_FIELD_COUNT, BAD_NUMBER)
    )
    return malformed_df.selectExpr(
        "file_path", "line_no", "status AS reason", "line_text"
    )


def summarize_line_quality(runs: DataFrame) -> DataFrame:
    """Count each file's empty, malformed and valid lines, and its missing columns."""

    def count_sql(condition: str) -> str:
        return f"sum(size(filter(others.status, status -> status {condition})))"

    agg_exprs = {
        "data_lines": f"sum(good) + {count_sql(f'!= {HEADER!r}')}",
        "empty_lines": count_sql(f"= {EMPTY!r}"),
        "wrong_field_count": count_sql(f"= {WRONG_FIELD_COUNT!r}"),
        "bad_numbers": count_sql(f"= {BAD_NUMBER!r}"),
        "good_lines": "sum(good)",
        "missing_columns": "max(missing_columns)",
    }
    return runs.groupBy("file_path").agg(
        *(F.expr(v).alias(k) for k, v in agg_exprs.items())
    )
