"""Reassemble CSV records with line breaks in quoted fields, while still reading the files in parallel.

After each line, the parser is either inside or outside a quoted field. Each line sets, preserves or toggles that state,
and which of these it does is independent of earlier lines. The state at any line can therefore be derived from the last
line that set it and the number of toggles since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from courselake.functions.records import ends_inside_quotes, is_valid_record
from courselake.operators.joins import skew_aware_join
from courselake.operators.ordered import OrderedWindow
from courselake.sources.scratch import materialize

_STRIP_TRAILING_CR_EXPR = r"regexp_replace(texto, r'\r\z', '')"


def merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return ``(tabela, texto, file)`` for each record, given the lines of text files split on line feeds only.

    Lines are merged only if they form a complete record, so an unclosed quote invalidates only its own line.
    """
    with_metadata_df = lines_df.selectExpr(
        "tabela",
        "texto",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        f"{_STRIP_TRAILING_CR_EXPR} AS bare",
    )
    multiline_files_df = materialize(
        with_metadata_df.where(ends_inside_quotes("bare")).select("file").distinct()
    )
    single_line_df = skew_aware_join(
        with_metadata_df, multiline_files_df, "file", "left_anti"
    ).selectExpr("tabela", "bare AS texto", "file")
    if multiline_files_df.isEmpty():
        return single_line_df
    with_position_df = with_metadata_df.withColumn(
        "place", struct("block", monotonically_increasing_id().alias("line"))
    )
    return single_line_df.union(
        _merge_lines(
            materialize(
                skew_aware_join(
                    with_position_df, multiline_files_df, "file", "left_semi"
                )
            )
        )
    )


def _merge_lines(lines_df: DataFrame) -> DataFrame:
    file_window = OrderedWindow("file", ["place"], chunk=col("block"))
    continuation_expr = """'"' || bare"""
    quote_flags_df = lines_df.selectExpr(
        "*",
        f"{ends_inside_quotes('bare')} AS opens",
        f"{ends_inside_quotes(continuation_expr)} AS stays_open",
        f"{is_valid_record(continuation_expr)} AS closes",
    )
    # A line that cannot continue an open quoted field starts a new record.
    ends_open_from_inside = expr("stays_open OR opens AND NOT closes")
    toggle_flag = (col("opens") & ~ends_open_from_inside).cast("int")
    toggle_counts_df = file_window.preceding(
        quote_flags_df, n_flips=(F.sum, toggle_flag)
    ).fillna(0, "n_flips")
    state_reset = struct(
        "place", (col("opens").cast("int") - col("n_flips")).alias("shift")
    )
    quote_state_df = file_window.preceding(
        toggle_counts_df,
        setting=(F.max, when(col("opens") == ends_open_from_inside, state_reset)),
    )
    is_continuation = expr(
        "(n_flips + nvl(setting.shift, 0)) % 2 = 1 AND (stays_open OR closes)"
    )
    with_record_id_df = materialize(
        file_window.running(
            quote_state_df, record=(F.max, when(~is_continuation, col("place")))
        )
    )

    record_key = ["file", "record"]
    complete_keys_df = materialize(
        with_record_id_df.where(is_continuation & col("closes")).select(record_key)
    )
    unmerged_df = skew_aware_join(
        with_record_id_df, complete_keys_df, record_key, "left_anti"
    ).selectExpr("tabela", "bare AS texto", "file")
    sorted_lines = sort_array(collect_list(struct("place", "texto")))["texto"]
    lines_by_record = skew_aware_join(
        with_record_id_df, complete_keys_df, record_key, "left_semi"
    ).groupBy("tabela", *record_key)
    merged_df = lines_by_record.agg(array_join(sorted_lines, "\n").alias("texto"))
    return unmerged_df.union(
        merged_df.selectExpr("tabela", f"{_STRIP_TRAILING_CR_EXPR} AS texto", "file")
    )
