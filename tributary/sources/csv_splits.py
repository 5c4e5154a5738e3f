"""Parse CSV files of any size in parallel, even when quoted cells contain line breaks.

A task that starts mid-file cannot know whether it is inside quotes. However, a line can only
preserve that state, toggle it, or reset it to a fixed value, and the same is true of a whole split.
Each split is therefore evaluated for both initial states. One summary row per split then propagates
the actual state and row count through the file, and multiline records are reassembled.

Quoting follows RFC 4180. A quote that is not at the start of a cell is literal text, and a cell
with an unclosed quote extends to the end of the file.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from tributary.session import materialize

_QUOTED_CELL_PATTERN = '"((?:[^"]++|"")*+)'
_ENDS_INSIDE_QUOTES_PATTERN = (
    rf'\A(?:(?:{_QUOTED_CELL_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_CELL_PATTERN}\z'
)
_CELL_AFTER_COMMA_PATTERN = rf',((?:{_QUOTED_CELL_PATTERN}"?)?[^,]*+)'
_QUOTE_STATE_CASES = ("if_outside", "if_inside")


def parse_csv_cells(lines: DataFrame) -> DataFrame:
    """Parse lines into CSV rows with ``file``, a 1-based ``number``, ``row_text`` and ``cells``.

    ``lines`` must come directly from :func:`tributary.sources.folders.open_lines` and is shuffled
    once. Rows may have any number of cells. Empty lines between rows are skipped.
    """
    line_states = materialize(_compute_line_states(lines))
    numbered_lines = line_states.join(
        materialize(_compute_split_states(line_states)), ["file", "split"]
    ).select(
        "file",
        (col("rows_before") + _resolve_state_case("rows")).alias("number"),
        struct("split", "row", "line").alias("piece"),
        (
            _resolve_state_case("begins_inside") | _resolve_state_case("ends_inside")
        ).alias("is_part"),
    )
    row_text = array_join(sort_array(collect_list("piece"))["line"], "\n")
    multiline_rows = (
        numbered_lines.filter("is_part")
        .groupBy("file", "number")
        .agg(row_text.alias("row_text"))
    )
    single_line_rows = numbered_lines.filter(
        ~col("is_part") & ~_is_empty_line("piece.line")
    )
    rows = multiline_rows.union(single_line_rows.select("file", "number", "piece.line"))
    cells = regexp_extract_all(
        concat(lit(","), "row_text"), lit(_CELL_AFTER_COMMA_PATTERN)
    )
    return rows.withColumn("cells", transform(cells, _unquote_cell))


def _compute_line_states(lines: DataFrame) -> DataFrame:
    """Add each line's quote states and running row count for both initial states of its split."""
    line = col("line")
    split_window = Window.partitionBy("file", "split").orderBy("row")
    end_states = (
        text.rlike(_ENDS_INSIDE_QUOTES_PATTERN)
        for text in (line, concat(lit('"'), line))
    )
    indexed = lines.select("*", monotonically_increasing_id().alias("row"))
    states = _propagate_quote_state(
        indexed.withColumns(dict(zip(_QUOTE_STATE_CASES, end_states, strict=True))),
        split_window,
    )
    starts_row = {
        case: ~col(f"begins_inside_{case}") & ~_is_empty_line("line")
        for case in _QUOTE_STATE_CASES
    }
    row_counts = {
        f"rows_{case}": count_if(starts_row[case]).over(split_window)
        for case in _QUOTE_STATE_CASES
    }
    return states.withColumns(row_counts)


def _compute_split_states(line_states: DataFrame) -> DataFrame:
    """Compute whether each split starts inside quotes and how many rows start before it."""
    splits = line_states.groupBy("file", "split").agg(
        *(
            max_by(f"ends_inside_{case}", "row").alias(case)
            for case in _QUOTE_STATE_CASES
        ),
        *(F.max(f"rows_{case}").alias(f"rows_{case}") for case in _QUOTE_STATE_CASES),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    row_count = _resolve_state_case("rows")
    resolved = _propagate_quote_state(splits, file_window).withColumn(
        "split_inside", col("begins_inside_if_outside")
    )
    rows_before = (F.sum(row_count).over(file_window) - row_count).alias("rows_before")
    return resolved.select("file", "split", "split_inside", rows_before)


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions in window order, for both initial states.

    The ``_QUOTE_STATE_CASES`` columns indicate whether a transition ends inside quotes for each
    input state. The cumulative state is the value of the last reset with all later toggles applied.
    """
    from_outside, from_inside = map(col, _QUOTE_STATE_CASES)
    is_flipped = count_if(from_outside & ~from_inside).over(window) % 2 == 1
    reset_state = when(from_outside == from_inside, from_outside != col("is_flipped"))
    transitions = transitions.withColumn("is_flipped", is_flipped)
    transitions = transitions.withColumn(
        "settled", last(reset_state, ignorenulls=True).over(window)
    )
    end_states, start_states = {}, {}
    for case, initial_state in zip(_QUOTE_STATE_CASES, (False, True), strict=True):
        end_states[f"ends_inside_{case}"] = coalesce(
            "settled", lit(initial_state)
        ) != col("is_flipped")
        start_states[f"begins_inside_{case}"] = lag(
            f"ends_inside_{case}", 1, initial_state
        ).over(window)
    return (
        transitions.withColumns(end_states)
        .withColumns(start_states)
        .drop("is_flipped", "settled", *_QUOTE_STATE_CASES)
    )


def _resolve_state_case(prefix: str) -> Column:
    from_outside, from_inside = (col(f"{prefix}_{case}") for case in _QUOTE_STATE_CASES)
    return when(col("split_inside"), from_inside).otherwise(from_outside)


def _is_empty_line(column_name: str) -> Column:
    return col(column_name).isin("", "\r")


def _unquote_cell(cell: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(cell, f'(?s){_QUOTED_CELL_PATTERN}"?(.*)', group)
        for group in (1, 2)
    )
    unescaped = replace(quoted_text, lit('""'), lit('"'))
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)
