from bisect import bisect_left, bisect_right
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql.functions import expr, regexp_replace

from tests.support import make_df, collect_sorted_rows
from tickloom.backtest.report_analysis import audit_summaries
from tickloom.jobs.loss_model import score_losing_days
from tickloom.plans import backtests, reports as report_plans
from tickloom.relational.screening import get_valid_rows, get_rejected_rows
from tickloom.sources import reports
from tickloom.sources.tables import Tables
from tickloom.storage.store import StoredTable

# Synthetic report with intentionally malformed cells and lines.
REPORT = """POSITIONS

Square Off,Leg

Lot Size, Action Type, Segment, Option Type, Target Profit, Stop Loss, Index, Expiry Type
2,SELL,Options,PUT,,30 %,Idx,Weekly
x,BUY,Options,CALL,12.5 %,15
\x20
From Date,Tue Mar 03 2020,,To Date,Sun Feb 30 2020

Entry Time,09:25,,Exit Time,25:00

Target Profit, ,, Stop Loss, -700

Overall Profit, ₹-410
Win% (Days), 50% (1)
Expectancy, NA
Overall Profit, ₹1

Year,Jan,Feb
2020,0,0,-410

Date,Profit,Max Profit/Loss,Gap Up/Down,VIX,Prev Day H/L,Spot Change,(1) Sell
3 Mar 2020 (Tue),NA,1/0,NA,NA,-,NA
3 Mar 2020 (Sun),-140,260/-515,-31.5 (-0.25%),NA,Day Open < PDL,48.20 (12410.35-12458.55),NA,\
-1050.00 (60-81 = 21.00) 12400CE 13:37:00
3 Mar 2020 (Tue),999,1/0,NA,NA,-,NA
31 Apr 2020 (Fri),5,1/0,NA,NA,-,NA
4 Mar 2020 (Wed),20,1/x,NA,21.4 - 21.85,?,NA
5 Mar 2020 (Thu),-290,1/0,-3"""


@pytest.fixture(params=["\n", "\r\n"], ids=["LF", "CRLF"])
def report(request, spark):
    return make_df(
        spark,
        "backtest_reports",
        [{"report_id": 1, "content": REPORT.replace("\n", request.param)}],
    )


def test_keeps_first_valid_line_per_day(report):
    lines = reports.parse_day_lines(report)
    columns = (
        "trade_date",
        "profit",
        "max_loss",
        "gap_pct",
        "vol_exit",
        "breakout",
        "spot_exit",
    )
    assert collect_sorted_rows(reports.parse_report_days(lines), *columns) == [
        ("2020-03-03", -140, -515, -0.25, None, "below", 12458.55),
        ("2020-03-04", 20, None, None, 21.85, None, None),
    ]
    assert collect_sorted_rows(get_rejected_rows(lines), "line_no", "reason") == [
        (24, "unreadable_profit"),
        (26, "repeated_day"),
        (27, "impossible_date"),
        (29, "too_few_cells"),
    ]
    assert collect_sorted_rows(
        reports.parse_report_legs(lines),
        "leg_no",
        "pnl",
        "strike",
        "hit_time",
        "reason",
    ) == [
        (1, None, None, None, "unreadable_leg"),
        (2, -1050, 12400, "13:37:00", None),
    ]


def test_unparseable_settings_are_null(report):
    settings = reports.parse_report_settings(report)
    assert collect_sorted_rows(settings.drop("legs")) == [
        (1, "Leg", None, "2020-03-03", None, "09:25:00", None, None, -700, None)
    ]
    assert collect_sorted_rows(settings, "inline(legs)") == [
        (1, 2, "SELL", "Options", "PE", None, 30, "IDX", "Weekly"),
        (2, None, "BUY", "Options", "CE", 12.5, None, None, None),
    ]


def test_summary_figures_are_parsed_as_reported(report):
    figures = {
        label: values
        for label, *values in collect_sorted_rows(
            reports.parse_report_figures(report), "label", "figure", "day_count"
        )
    }
    assert len(figures) == 3 + 13
    assert [
        figures[label]
        for label in (
            "Overall Profit",
            "Win% (Days)",
            "Expectancy",
            "2020-03",
            "2020-total",
        )
    ] == [
        [-410, None],
        [50, 1],
        [None, None],
        [-410, None],
        [None, None],
    ]


def test_audit_detects_truncated_days_missing_figures_and_empty_files(spark):
    contents = {
        1: REPORT.replace("Expectancy, NA", "1 SL/TP Hit Count, 1 Days"),
        2: "",
        3: REPORT[:200],
    }
    files = make_df(
        spark,
        "backtest_reports",
        [{"report_id": key, "content": text} for key, text in contents.items()],
    )
    actual = {
        (report_id, label): tuple(values)
        for report_id, label, *values in collect_sorted_rows(audit_summaries(files))
    }
    expected = {
        "Overall Profit": (-410, -120, False),
        "Win% (Days)": (50, 50, True),
        "Max Loss": (None, -140, False),
        "1 SL/TP Hit Count": (1, 1, True),
        "0 SL/TP Hit Count": (None, 1, False),
        "2020-02": (0, 0, True),
        "2020-03": (-410, -120, False),
        "2020-total": (None, -120, False),
    }
    assert {label: actual[1, label] for label in expected} == expected
    for report_id in (2, 3):
        assert [row for key, row in actual.items() if key[0] == report_id] == [
            (None, None, False)
        ] * 13


def test_ingests_reports_from_directory(spark, tmp_path, folder):
    (tmp_path / "in" / "older").mkdir(parents=True)
    (tmp_path / "in" / "export (1)+.csv").write_text(REPORT, encoding="utf-8-sig")
    (tmp_path / "in" / "older" / "notes.csv").write_text("nothing here")
    files = reports.read_report_folder(spark, f"{tmp_path}/in")
    assert collect_sorted_rows(files, "file_name", "content") == [
        ("export (1)+.csv", REPORT),
        ("notes.csv", "nothing here"),
    ]
    assert (
        report_plans.report_settings_ingest(
            spark, "", report_folder=f"{tmp_path}/in", output=folder
        ).count()
        == 2
    )
    without_settings = StoredTable(spark, f"{folder}/without_settings").read()
    assert collect_sorted_rows(
        files.join(without_settings, "report_id"), "file_name"
    ) == [("notes.csv",)]


def test_write_task_count_does_not_grow_with_report_count(spark, tmp_path):
    sc = spark.sparkContext

    def count_write_tasks(num_reports: int) -> int:
        output_dir = f"{tmp_path}/{num_reports}"
        reports_df = spark.range(num_reports).selectExpr(
            "id AS report_id", "concat('report ', id) AS content"
        )
        sc.setLocalProperty("spark.jobGroup.id", output_dir)
        try:
            assert (
                len(reports.write_report_files(reports_df, output_dir).collect())
                == num_reports
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(output_dir)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return sum(tracker.getStageInfo(stage).numCompletedTasks for stage in stages)

    assert (
        0
        < count_write_tasks(30 * sc.defaultParallelism)
        <= count_write_tasks(15 * sc.defaultParallelism)
    )


@pytest.fixture(params=["mounted", "viewfs"])
def address(request, spark, tmp_path) -> str:
    """Return a URI for ``tmp_path``, either on the local file system or on a Hadoop-only ViewFS mount."""
    if request.param == "mounted":
        return f"file:{tmp_path}"
    mount_table = f"reports{uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./desk", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/desk"


def test_writes_one_file_per_report_on_any_file_system(spark, tmp_path, address):
    rows = [
        (None, "no id"),
        (-1, "₹5\r\n\nend"),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (2**40, REPORT),
    ]
    reports_df = spark.createDataFrame(rows, "report_id long, content string")
    manifest = collect_sorted_rows(
        reports.write_report_files(reports_df, f"{address}/new + café")
    )
    files = [
        (report_id, Path(uri.replace(address, str(tmp_path))))
        for report_id, uri in manifest
    ]
    assert [
        (report_id, file.parent.name, file.read_bytes().decode())
        for report_id, file in files
    ] == [
        (None, "report_id=__HIVE_DEFAULT_PARTITION__", "no id\n"),
        (-1, "report_id=-1", "₹5\r\n\nend\n"),
        (2, "report_id=2", "\n"),
        (3, "report_id=3", "twice\ntwice\n"),
        (2**40, f"report_id={2**40}", f"{REPORT}\n"),
    ]
    assert reports.read_report_folder(spark, f"{address}/new + café").count() == len(
        files
    )
    assert (tmp_path / "new + café" / "_SUCCESS").exists()
    assert (
        reports.write_report_files(reports_df.limit(0), f"{address}/none").collect()
        == []
    )
    with pytest.raises(Exception, match="exists"):
        reports.write_report_files(reports_df, f"{address}/new + café")


def test_exported_reports_round_trip(spark, data_root, folder):
    data_dir = f"{data_root}/sf0.001"
    exported = backtests.backtest_report_export(spark, data_dir, output=folder)
    (export_dir,) = Path(folder, "files").iterdir()
    files = reports.read_report_folder(spark, str(export_dir))
    assert (
        collect_sorted_rows(files, r"rtrim('\n', content)")
        == collect_sorted_rows(exported, "content")
        != []
    )
    assert all(
        Path(row.file_name.removeprefix("file:")).read_text("utf-8")
        == f"{row.content}\n"
        for row in exported.collect()
    )

    lines = reports.parse_day_lines(exported)
    daily_pnl = backtests.daily_pnl(spark, data_dir)
    assert get_rejected_rows(lines).isEmpty()
    assert collect_sorted_rows(
        reports.parse_report_days(lines).filter(
            "profit BETWEEN max_loss AND max_profit"
        ),
        "report_id",
        "trade_date",
        "profit",
    ) == (collect_sorted_rows(daily_pnl, "config_id", "trade_date", "pnl_whole"))
    leg_columns = ("trade_date", "entry_price", "exit_price", "pnl")
    assert collect_sorted_rows(
        get_valid_rows(reports.parse_report_legs(lines)),
        "report_id",
        *leg_columns,
        "hit_time IS NULL",
    ) == (
        collect_sorted_rows(
            backtests.leg_exits(spark, data_dir),
            "config_id",
            *leg_columns,
            "reason = 'time'",
        )
    )
    assert collect_sorted_rows(
        audit_summaries(exported).select("agrees").distinct()
    ) == [(True,)]
    params = Tables(spark, data_dir)["strategy_params"].join(
        exported, expr("id = report_id")
    )
    setting_columns = (
        "report_id",
        "legs.side",
        "legs.option_type",
        "legs.lots",
        "legs.stop_pct",
    )
    assert collect_sorted_rows(
        reports.parse_report_settings(exported), *setting_columns
    ) == collect_sorted_rows(params, *setting_columns)


def test_loss_model_ranks_holdout_days_without_label_leakage(spark, data_root, folder):
    scores = report_plans.losing_day_model(spark, f"{data_root}/sf0.1", output=folder)
    scored_rows = scores.collect()
    negative_scores = sorted(
        row.loss_probability for row in scored_rows if not row.is_loss
    )
    positive_scores = [row.loss_probability for row in scored_rows if row.is_loss]
    auc = sum(
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for score in positive_scores
    ) / (2 * len(positive_scores) * len(negative_scores))
    assert len(scored_rows) >= 1000 and auc >= 0.75
    assert all(0 <= row.loss_probability <= 1 for row in scored_rows)
    assert StoredTable(
        spark, f"{folder}/quality"
    ).read().first().area_under_roc == pytest.approx(auc)

    masked_content = regexp_replace(
        "content", r"( 2021 \(\w+\)),-?\d+,[^,]*,", "$1,1,NA,"
    )
    masked_reports = Tables(spark, f"{data_root}/sf0.1")["backtest_reports"].withColumn(
        "content", masked_content
    )
    rescored = score_losing_days(
        masked_reports.repartition(3), report_plans.FIRST_SCORED_DAY, folder
    )
    assert rescored.filter("is_loss").isEmpty()
    assert collect_sorted_rows(rescored.drop("is_loss")) == collect_sorted_rows(
        scores.drop("is_loss")
    )
