"""Read and parse exported backtest reports: CSV files with several sections, separated by blank lines.

A report contains settings, leg definitions, a summary, a year-by-month grid and blocks of daily
result lines. The parsers take rows of (report_id, file_name, content), one per file. Numbers are
used as reported and never recomputed.
"""

from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    lpad,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sha2,
    size,
    split,
    struct,
    transform,
    upper,
    url_decode,
    when,
    xxhash64,
)

from tickloom.functions.arrays import evaluate_once
from tickloom.functions.clock import is_clock_time
from tickloom.functions.codes import translate
from tickloom.functions.money import AMOUNT_TYPE, PRICE_TYPE
from tickloom.functions.text import (
    is_full_match,
    make_date_from_month_name,
    null_if_empty,
    extract_full_match_group,
    strip,
)
from tickloom.relational.joins import spread
from tickloom.relational.ordering import first_per_group
from tickloom.relational.screening import get_valid_rows, first_rejection_reason
from tickloom.storage.files import FileSystem
from tickloom.storage.workspace import materialize

# Labels used in the report format.
LEG_HEADER_PREFIX = "Lot Size, Action Type"
BREAKOUTS_BY_LABEL = {"Day Open > PDH": "above", "Day Open < PDL": "below", "-": "none"}
OPTION_TYPES_BY_LABEL = {"CALL": "CE", "PUT": "PE"}
HIT_COUNT_LABEL = " SL/TP Hit Count"
SUMMARY_LABELS = {
    "total_pnl": "Overall Profit",
    "avg_expiry_pnl": "Avg Expiry Profit",
    "avg_day": "Avg Day Profit",
    "best_day": "Max Profit",
    "worst_day": "Max Loss",
    "expiries": "Total Expiries",
    "win_pct": "Win% (Days)",
    "loss_pct": "Loss% (Days)",
    "avg_win": "Avg Profit On Win Days",
    "avg_loss": "Avg Loss On Loss Days",
    "lots": "Lot Size",
    "max_drawdown": "Max Drawdown (MDD)",
    "return_to_drawdown": "Return to MDD Ratio",
    "max_win_streak": "Max Winning Streak",
    "max_loss_streak": "Max Losing Streak",
    "expectancy": "Expectancy",
}

_UNSIGNED_NUMBER = r"(\d+(?:\.\d+)?)"
_SIGNED_NUMBER = r"(-?\d+(?:\.\d+)?)"
_DAY_CELL = r"(\d{1,2}) ([A-Za-z]{3}) (\d{4}) \([^()]*\)"
_SETTINGS_DATE = r"[A-Za-z]{3} ([A-Za-z]{3}) (\d{1,2}) (\d{4})"
_EXTREMES_CELL = r"(-?\d+)/(-?\d+)"
_GAP_CELL = rf"{_SIGNED_NUMBER} \({_SIGNED_NUMBER}%\)"
_VOLATILITY_CELL = rf"{_UNSIGNED_NUMBER} - {_UNSIGNED_NUMBER}"
_SPOT_CELL = rf"{_SIGNED_NUMBER} \({_UNSIGNED_NUMBER}-{_UNSIGNED_NUMBER}\)"
_LEG_CELL = rf"{_SIGNED_NUMBER} \({_UNSIGNED_NUMBER}-{_UNSIGNED_NUMBER} = {_SIGNED_NUMBER}\) (\d+)(CE|PE)(?: (\d\d:\d\d:\d\d))?"
_CELLS_BEFORE_LEGS = 7

# Regex fragments for matching a whole report: only \n terminates a line, and padding never spans lines.
_MULTILINE_FLAGS = "(?dm)"
_PADDING = r"[^\S\n]*"
_UP_TO_BLANK_LINE = rf"(?s:.*?)(?=\n{_PADDING}$|\z)"

# Spark's partition directory name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_report_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the UTF-8 files under ``folder`` as reports. The ID is a hash of the path, so it is stable."""
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        xxhash64("_metadata.file_path").alias("report_id"),
        _decode_uri("_metadata.file_name").alias("file_name"),
        ltrim("value", lit("\N{ZERO WIDTH NO-BREAK SPACE}")).alias("content"),
    )


def write_report_files(reports_df: DataFrame, folder: str) -> DataFrame:
    """Write each report as a single file in the new directory ``<folder>/report_id=<id>``.

    Returns each ``report_id`` with the path of its file as ``file_name``.
    """
    contents_df = spread(reports_df.select("report_id", "content"), "report_id")
    mounted_path = FileSystem(reports_df.sparkSession, folder).mounted_path(folder)
    return (
        _write_to_mounted_folder(contents_df, mounted_path)
        if mounted_path
        else _write_through_hadoop(contents_df, folder)
    )


def _write_to_mounted_folder(contents_df: DataFrame, folder: str) -> DataFrame:
    """Write reports directly from each task to known paths, avoiding a later move or directory listing.

    Without its native library, Hadoop spawns three ``chmod`` processes per report on a mounted file system, which
    takes far longer than the write itself. Each file is written atomically, and a retried task overwrites it.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                target_path = Path(path.as_py())
                target_path.parent.mkdir(exist_ok=True)
                # Readers skip dot-prefixed files, so a temp file left by a failed task is ignored.
                temp_path = target_path.with_name(f".{uuid4().hex}.draft")
                temp_path.write_bytes(content.as_py() + b"\n")
                temp_path.replace(target_path)
            yield batch.select(["report_id"])

    partition_value = coalesce(col("report_id").cast("string"), lit(_NULL_PARTITION))
    path = concat(lit(f"{folder}/report_id="), partition_value, lit("/part-00000.txt"))
    files_df = contents_df.groupBy("report_id").agg(
        concat_ws("\n", collect_list("content")).alias("content")
    )
    files_df = files_df.select(
        col("report_id").cast("long"), path.alias("path"), col("content").cast("binary")
    )
    Path(folder).mkdir(parents=True)
    written_df = materialize(
        files_df.mapInArrow(write_batches, "report_id long"), "written-reports"
    )
    Path(folder, "_SUCCESS").touch()
    return written_df.withColumn("file_name", concat(lit("file:"), path))


def _write_through_hadoop(contents_df: DataFrame, folder: str) -> DataFrame:
    """Write reports with Spark's text writer, then list the output files without opening them."""
    # With committer v2, each task moves its own files. Otherwise a single thread would move them all at job commit.
    contents_df.write.option(
        "mapreduce.fileoutputcommitter.algorithm.version", 2
    ).partitionBy("report_id").text(folder)
    files_df = contents_df.sparkSession.read.load(
        folder, "binaryFile", recursiveFileLookup=True
    )
    report_id = regexp_extract("path", r"/report_id=([^/]*)/[^/]*\z", 1).try_cast(
        "long"
    )
    return files_df.select(
        report_id.alias("report_id"),
        _decode_uri("_metadata.file_path").alias("file_name"),
    )


def _decode_uri(uri_column: str) -> Column:
    return url_decode(replace(uri_column, lit("+"), lit("%2B")))


def deduplicate_reports(reports_df: DataFrame) -> DataFrame:
    """Deduplicate reports by content, keeping the one with the smallest ID."""
    min_ids_df = reports_df.groupBy(sha2("content", 256)).agg(
        F.min("report_id").alias("report_id")
    )
    return reports_df.join(min_ids_df, "report_id", "left_semi")


def parse_day_lines(reports_df: DataFrame) -> DataFrame:
    """Split lines with a date-like prefix into ``cells`` and parse their ``trade_date`` and ``profit``.

    Malformed lines, and lines that duplicate a date within their report, get a rejection ``reason``.
    """
    date_parts = (
        extract_full_match_group(_cell(1), _DAY_CELL, group) for group in (1, 2, 3)
    )
    rejection_reason = first_rejection_reason(
        too_few_cells=size("cells") < _CELLS_BEFORE_LEGS,
        impossible_date=isnull("trade_date"),
        unreadable_profit=isnull("profit"),
    )
    occurrence = row_number().over(
        Window.partitionBy("report_id", "trade_date", "reason").orderBy("line_no")
    )
    return (
        reports_df.select(
            "report_id", posexplode(split("content", r"\r?\n")).alias("offset", "line")
        )
        .filter(col("line").rlike(r"\A\d+ [A-Za-z]{3}"))
        .selectExpr("report_id", "offset + 1 AS line_no", "split(line, ',') AS cells")
        .withColumn("trade_date", make_date_from_month_name(*date_parts))
        .withColumn(
            "profit", extract_full_match_group(_cell(2), r"([-+]?\d+)").try_cast("long")
        )
        .withColumn("reason", rejection_reason)
        .withColumn(
            "reason",
            coalesce("reason", first_rejection_reason(repeated_day=occurrence > 1)),
        )
        .withColumn("payload", when(isnotnull("reason"), array_join("cells", ",")))
    )


def parse_report_days(lines_df: DataFrame) -> DataFrame:
    """Return one typed row per valid line from :func:`parse_day_lines`. A malformed cell nulls only its own columns."""
    return get_valid_rows(lines_df).select(
        "report_id",
        "trade_date",
        "profit",
        *_extract_groups(_cell(3), _EXTREMES_CELL, max_profit="long", max_loss="long"),
        *_extract_groups(
            _cell(4), _GAP_CELL, gap_points=PRICE_TYPE, gap_pct=PRICE_TYPE
        ),
        *_extract_groups(
            _cell(5), _VOLATILITY_CELL, vol_entry=PRICE_TYPE, vol_exit=PRICE_TYPE
        ),
        translate(_cell(6), BREAKOUTS_BY_LABEL.items()).alias("breakout"),
        *_extract_groups(
            _cell(7),
            _SPOT_CELL,
            spot_change=PRICE_TYPE,
            spot_entry=PRICE_TYPE,
            spot_exit=PRICE_TYPE,
        ),
    )


def parse_report_legs(lines_df: DataFrame) -> DataFrame:
    """Return one typed row per leg cell of the valid lines from :func:`parse_day_lines`. Malformed cells get a ``reason``."""
    cell = col("cell")
    is_malformed = ~is_full_match(cell, _LEG_CELL)
    numeric_types = {
        "pnl": AMOUNT_TYPE,
        "entry_price": PRICE_TYPE,
        "exit_price": PRICE_TYPE,
        "price_move": PRICE_TYPE,
        "strike": "long",
    }
    return (
        get_valid_rows(lines_df)
        .select(
            "report_id",
            "line_no",
            "trade_date",
            posexplode(_leg_cells()).alias("offset", "cell"),
        )
        .select(
            "report_id",
            "line_no",
            "trade_date",
            (col("offset") + 1).alias("leg_no"),
            *_extract_groups(cell, _LEG_CELL, **numeric_types, option_type="string"),
            null_if_empty(extract_full_match_group(cell, _LEG_CELL, 7)).alias(
                "hit_time"
            ),
            first_rejection_reason(unreadable_leg=is_malformed).alias("reason"),
            when(is_malformed, cell).alias("payload"),
        )
    )


def count_legs_hit() -> Column:
    """Count the legs with a stop-loss or target hit time in a line from :func:`parse_day_lines`."""
    return size(
        F.filter(
            _leg_cells(),
            lambda cell: extract_full_match_group(cell, _LEG_CELL, 7) != "",
        )
    )


def parse_report_settings(reports_df: DataFrame) -> DataFrame:
    """Return one row per report with its settings (null if unparseable) and its leg definitions in ``legs``."""
    labels = {
        "square_off": "Square Off",
        "move_sl_to_cost": "Move SL to Cost",
        "from_date": "From Date",
        "to_date": "To Date",
        "entry_time": "Entry Time",
        "exit_time": "Exit Time",
        "target_profit": "Target Profit",
        "stop_loss": "Stop Loss",
        "strategy_type": "Strategy Type",
    }
    # Remove the leg header line, which repeats two of the settings labels.
    text = regexp_replace("content", rf"{_MULTILINE_FLAGS}^{LEG_HEADER_PREFIX}.*", "")
    raw_settings_df = reports_df.withColumn("text", evaluate_once(text)).select(
        "report_id",
        *(
            _cell_after_label(col("text"), label).alias(name)
            for name, label in labels.items()
        ),
        transform(_rows_after_header(LEG_HEADER_PREFIX), _parse_leg_definition).alias(
            "legs"
        ),
    )
    return raw_settings_df.withColumns(
        {
            "move_sl_to_cost": translate(
                col("move_sl_to_cost"), [("True", True), ("False", False)]
            ),
            **{
                name: null_if_empty(col(name))
                for name in ("square_off", "strategy_type")
            },
            **{
                name: _parse_settings_date(col(name))
                for name in ("from_date", "to_date")
            },
            **{
                name: _parse_settings_time(col(name))
                for name in ("entry_time", "exit_time")
            },
            **{
                name: col(name).try_cast(AMOUNT_TYPE)
                for name in ("target_profit", "stop_loss")
            },
        }
    )


def parse_report_figures(reports_df: DataFrame) -> DataFrame:
    """Parse the summary and monthly grid into long format, keeping the first occurrence of a duplicate label."""
    summary_text = regexp_extract(
        "content",
        rf"{_MULTILINE_FLAGS}^({SUMMARY_LABELS['total_pnl']}{_UP_TO_BLANK_LINE})",
        1,
    )
    grid_rows = _rows_after_header(rf"[^,\n]*,{_PADDING}Jan{_PADDING}(?=,|$)")
    figures = concat(
        transform(_split_rows(summary_text), _parse_summary_figure),
        flatten(transform(grid_rows, _parse_grid_figures)),
    )
    figures_df = reports_df.select(
        "report_id", posexplode(figures).alias("offset", "item")
    )
    figures_df = figures_df.select("report_id", "offset", "item.*")
    return first_per_group(
        figures_df, ["report_id", "section", "label"], ["offset"]
    ).drop("offset")


def _cell(position: int) -> Column:
    return get("cells", position - 1)


def _leg_cells() -> Column:
    return F.slice("cells", _CELLS_BEFORE_LEGS + 1, size("cells"))


def _extract_groups(cell: Column, pattern: str, **column_types: str) -> list[Column]:
    """Extract one typed column per capture group of ``pattern``, in order."""
    groups = enumerate(column_types.items(), start=1)
    return [
        extract_full_match_group(cell, pattern, group).try_cast(data_type).alias(name)
        for group, (name, data_type) in groups
    ]


def _split_rows(section: Column) -> Column:
    """Split a section into lines, and each line into an array of trimmed cells."""
    lines = regexp_extract_all(section, lit(r"[^\n]+"), 0)
    return transform(lines, lambda line: split(strip(line), r"\s*,\s*"))


def _rows_after_header(header_pattern: str) -> Column:
    """Return the rows between the first line that starts with ``header_pattern`` and the next blank line."""
    return _split_rows(
        regexp_extract(
            "content", rf"{_MULTILINE_FLAGS}^{header_pattern}.*({_UP_TO_BLANK_LINE})", 1
        )
    )


def _cell_after_label(text: Column, label: str) -> Column:
    pattern = rf"{_MULTILINE_FLAGS}(?:^|,){_PADDING}{label}{_PADDING}(?:,([^,\n]*)|$)"
    return strip(regexp_extract(text, pattern, 1))


def _parse_settings_date(cell: Column) -> Column:
    month, day, year = (
        extract_full_match_group(cell, _SETTINGS_DATE, group) for group in (1, 2, 3)
    )
    return make_date_from_month_name(day, month, year)


def _parse_settings_time(cell: Column) -> Column:
    with_seconds = concat(cell, lit(":00"))
    return when(is_clock_time(with_seconds), with_seconds)


def _parse_leg_definition(cells: Column, offset: Column) -> Column:
    lots, side, segment, option_label, target, stop, underlying, expiry_type = (
        get(cells, i) for i in range(8)
    )
    return struct(
        (offset + 1).alias("leg_no"),
        lots.try_cast("int").alias("lots"),
        null_if_empty(side).alias("side"),
        null_if_empty(segment).alias("segment"),
        translate(option_label, OPTION_TYPES_BY_LABEL.items()).alias("option_type"),
        *_extract_groups(target, rf"{_SIGNED_NUMBER} *%", target_pct=PRICE_TYPE),
        *_extract_groups(stop, rf"{_SIGNED_NUMBER} *%", stop_pct=PRICE_TYPE),
        null_if_empty(upper(underlying)).alias("underlying"),
        null_if_empty(expiry_type).alias("expiry_type"),
    )


def _figure_struct(
    section: str, label: Column, figure: Column, day_count: Column
) -> Column:
    return struct(
        lit(section).alias("section"),
        label.alias("label"),
        figure.try_cast(AMOUNT_TYPE).alias("figure"),
        day_count.try_cast("int").alias("day_count"),
    )


def _parse_summary_figure(cells: Column) -> Column:
    raw_value = get(cells, 1)
    return _figure_struct(
        "summary",
        cells[0],
        regexp_extract(raw_value, _SIGNED_NUMBER, 1),
        regexp_extract(raw_value, r"\((\d+)\)", 1),
    )


def _parse_grid_figures(cells: Column) -> Column:
    def parse_month_figure(month: Column) -> Column:
        period = when(month <= 12, lpad(month.cast("string"), 2, "0")).otherwise(
            "total"
        )
        return _figure_struct(
            "grid", concat_ws("-", cells[0], period), get(cells, month), lit(None)
        )

    return transform(expr("sequence(1, 13)"), parse_month_figure)
