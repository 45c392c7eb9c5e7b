"""Number the records of CSV files read in parallel, without shuffling every line.

A task cannot know whether its block (file split) starts inside a quoted field, so it tracks each
line's quote state and record count for both cases. Per-block summaries then resolve each block's
actual start state and record offset. Only the lines of multiline records are grouped together.

Spark's CSV reader would read each file in a single task, and misparses some doubled quotes next to
a line break.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.csv_text import ends_inside_quotes
from quotemill.operators.series import with_row_number
from quotemill.session import materialize, register_pickle_by_value

# A quote that is not closed within this many bytes is treated as unterminated.
MAX_RECORD_BYTES = 16 << 20
FILE_KEY = ["path", "modified_at"]
_BLOCK_KEY = ["path", "block"]
_POSITION_COLUMNS = ["block", "line"]
# A block's two possible start states, and the schema of the line state tracked for each.
_START_STATE_COLUMNS = ("if_outside", "if_inside")
_LINE_STATE = "struct<continues: boolean, unfinished: boolean, n_records: bigint>"


def read_records(lines: DataFrame, is_record: Callable[[Column], Column]) -> DataFrame:
    """Return the `FILE_KEY` columns, 1-based `record_no` and `text` of each record in a text scan.

    A standalone line is kept only if it satisfies `is_record`. A quote opens a field only at the
    start of the field. If it is never closed, or not within `MAX_RECORD_BYTES`, the lines it would
    span are treated as separate records.
    """
    line_states = materialize(_with_quote_states(lines, is_record))
    state = F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    resolved_lines = line_states.join(
        materialize(_compute_block_start_states(line_states)), _BLOCK_KEY
    ).withColumns(
        {
            "record_no": F.col("n_before") + state["n_records"],
            "unfinished": state["unfinished"],
            "is_part": state["continues"] | state["unfinished"],
        }
    )
    fragments = resolved_lines.where("is_part")
    record_key = [*FILE_KEY, "record_no"]
    is_unterminated = F.bool_and("unfinished") | (
        F.sum(F.octet_length("text")) > MAX_RECORD_BYTES
    )
    unterminated = (
        fragments.groupBy(*record_key)
        .agg(is_unterminated.alias("runs_away"))
        .where("runs_away")
    )
    has_unterminated = not unterminated.isEmpty()

    sorted_lines = F.sort_array(F.collect_list(F.struct(*_POSITION_COLUMNS, "text")))
    valid_fragments = (
        fragments.join(unterminated, record_key, "left_anti")
        if has_unterminated
        else fragments
    )
    text = F.array_join(sorted_lines["text"], "\n").alias("text")
    multiline_records = valid_fragments.groupBy(*record_key).agg(
        *[sorted_lines[0][name].alias(name) for name in _POSITION_COLUMNS], text
    )
    records = resolved_lines.where("is_record AND NOT is_part").select(
        *multiline_records.columns
    )
    records = records.union(materialize(multiline_records))
    if has_unterminated:
        recovered_lines = fragments.where("is_record").join(
            unterminated, record_key, "left_semi"
        )
        records = records.union(recovered_lines.select(*multiline_records.columns))
        records = with_row_number(records, ["path"], _POSITION_COLUMNS, "record_no")
    return records.select(*record_key, "text")


def _with_quote_states(
    lines: DataFrame, is_record: Callable[[Column], Column]
) -> DataFrame:
    register_pickle_by_value()
    text = F.col("value")
    flagged_lines = lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        text.alias("text"),
        is_record(text).alias("is_record"),
        ends_inside_quotes(text).alias("opens"),
        ends_inside_quotes(F.concat(F.lit('"'), text)).alias("leaves_open"),
    )
    state_cols = {name: F.lit(None).cast(_LINE_STATE) for name in _START_STATE_COLUMNS}
    return flagged_lines.mapInArrow(
        _track_block_quote_states, flagged_lines.withColumns(state_cols).schema
    )


def _track_block_quote_states(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add `_START_STATE_COLUMNS`. A block's lines arrive in order but may span several batches."""
    current_block, running_states = None, {}
    for batch in batches:
        run_ends = [
            pc.run_end_encode(batch[name]).run_ends.to_numpy() for name in _BLOCK_KEY
        ]
        bounds = np.unique(np.concatenate([[0], *run_ends]))
        for lines in (batch[start:stop] for start, stop in zip(bounds, bounds[1:])):
            if (block_key := [lines[name][0] for name in _BLOCK_KEY]) != current_block:
                current_block = block_key
                running_states = dict(
                    zip(_START_STATE_COLUMNS, [(False, 0), (True, 0)])
                )
            for name, (in_quotes, n_records) in running_states.items():
                states = _compute_quote_states(lines, in_quotes, n_records)
                running_states[name] = states["unfinished"][-1], states["n_records"][-1]
                lines = lines.append_column(
                    name, pa.record_batch(states).to_struct_array()
                )
            yield lines


def _compute_quote_states(
    lines: pa.RecordBatch, in_quotes: bool, n_records: int
) -> dict[str, np.ndarray]:
    """Compute each line's quote state and cumulative record count.

    A line resets, preserves or toggles the state, so only the last reset and later toggles matter.
    """
    flag_cols = ("opens", "leaves_open", "is_record")
    opens, leaves_open, is_record = (
        lines[name].to_numpy(zero_copy_only=False) for name in flag_cols
    )
    toggle_parity = np.logical_xor.accumulate(opens & ~leaves_open)
    last_reset_index = np.maximum.accumulate(
        np.where(opens == leaves_open, np.arange(len(lines)), -1)
    )
    ends_in_quotes = (
        np.append(opens ^ toggle_parity, in_quotes)[last_reset_index] ^ toggle_parity
    )
    is_continuation = np.append(in_quotes, ends_in_quotes[:-1])
    record_counts = n_records + np.cumsum(
        ~is_continuation & (is_record | ends_in_quotes)
    )
    return {
        "continues": is_continuation,
        "unfinished": ends_in_quotes,
        "n_records": record_counts,
    }


def _compute_block_start_states(line_states: DataFrame) -> DataFrame:
    """Compute each block's initial quote state (`starts_inside`) and record offset (`n_before`).

    Like a line, a block resets, preserves or toggles the state. The window has one row per split.
    """
    end_if_outside, end_if_inside = (
        F.max_by(f"{name}.unfinished", "line").cast("int")
        for name in _START_STATE_COLUMNS
    )
    record_counts = [
        F.max(f"{name}.n_records").alias(name) for name in _START_STATE_COLUMNS
    ]
    reset_state = F.when(end_if_outside == end_if_inside, end_if_outside)
    is_toggle = end_if_outside > end_if_inside
    blocks = line_states.groupBy(*_BLOCK_KEY).agg(
        reset_state.alias("sets"), is_toggle.alias("flips"), *record_counts
    )

    window = Window.partitionBy("path").orderBy("block")
    parity_offset = F.last(F.col("sets") + F.col("n_flips"), ignorenulls=True).over(
        window
    )
    record_count = F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    return (
        blocks.withColumn("n_flips", F.count_if("flips").over(window))
        .withColumn(
            "ends_inside", (F.zeroifnull(parity_offset) + F.col("n_flips")) % 2 == 1
        )
        .withColumn("starts_inside", F.lag("ends_inside", default=False).over(window))
        .select(
            *_BLOCK_KEY,
            "starts_inside",
            (F.sum(record_count).over(window) - record_count).alias("n_before"),
        )
    )
