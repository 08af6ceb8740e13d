"""End-to-end tests for the CLI commands, covering exit codes and published reports."""

import csv
import json
import logging
import shutil
import threading
from pathlib import Path

import numpy as np
import pytest

from tallario import cli, study
from tallario.plans import audit, audit_sql, dashboard, maps, maps_sql
from tallario.plans.analytic_sql import ANALYTIC_ROWS
from tallario.sources.csv_tables import PublishedTable
from tests.support import (
    make_child_tables,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    shared_delivery_path,
    concat_deliveries,
    write_csv_tree,
    write_delivery,
)


def read_report(path: Path) -> list[list[str]]:
    """Read a directory of CSV part files in order and return the header followed by the data rows."""
    parts = [
        list(csv.reader(part.read_text("utf-8").splitlines()))
        for part in sorted(path.glob("part-*"))
    ]
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def snapshot_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def small_delivery(tmp_path_factory):
    codebook = {
        "metadata": {"year": 2024},
        "variables": [{"variable": "HW70", "descripcion": "Año"}],
    }
    tables = concat_deliveries(
        make_child_tables(
            "1", hw70="-250", ubigeo="20101", hv025="2", m19="2400", hv270="1"
        ),
        make_child_tables("2"),
        make_child_tables("3", hw70="9998"),
        {
            "codebooks": [
                {
                    "module_name": "rec44",
                    "file_path": "rec44.json",
                    "json_text": json.dumps(codebook),
                }
            ]
        },
    )
    return write_delivery(tmp_path_factory.mktemp("small"), **tables)


@pytest.fixture(scope="module")
def output(spark, small_delivery, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("published")
    assert cli.main(["master", small_delivery, str(folder)]) == 0
    return folder


def test_analytic_command_logs_dropped_rows_and_prevalence(output, caplog):
    assert cli.main(["analytic", str(output)]) == 0
    header, *rows = read_report(output / "analytic.csv")
    assert (tuple(header), len(rows)) == (study.ANALYTIC_COLUMNS, 2)
    assert (
        "2 of the master's 3 rows are complete (1 lost)" in caplog.text
        and "prevalence of 50.00%" in caplog.text
    )


def test_analytic_command_derives_target_and_validates_columns_of_external_master(
    spark, tmp_path, caplog
):
    header = [name.upper() for name in study.ANALYTIC_COLUMNS[:-1]]
    first, duplicate = (
        ["01 2", "01", "01-2-1", score, "24", "3.2", "152.0", *"abcde"]
        for score in ("-2.5", "0.5")
    )
    (tmp_path / "master.csv").write_text(
        "\n".join(",".join(row) for row in (header, first, duplicate))
    )
    assert cli.main(["analytic", str(tmp_path)]) == 0
    assert read_report(tmp_path / "analytic.csv")[1:] == [
        [*first[:4], "24.0", *first[5:], "1"]
    ]

    (tmp_path / "master.csv").write_text(",".join(header[:-2]))
    assert cli.main(["analytic", str(tmp_path)]) == cli.MISSING_COLUMNS
    assert "riqueza, educacion_madre" in caplog.text


@pytest.mark.parametrize(
    "command",
    [
        ["analytic"],
        ["dashboard"],
        ["areas"],
        ["train-published"],
        ["master", "no-such-delivery"],
    ],
)
def test_missing_input_returns_exit_code_one(spark, tmp_path, command):
    assert cli.main([*command, str(tmp_path)]) == cli.ABSENT_INPUT


def test_study_tables_preserve_order_and_appear_in_dashboard(
    small_delivery, output, caplog
):
    assert cli.main(["study", small_delivery, str(output)]) == 0
    assert (
        "3 rows after joining child_modules" in caplog.text
        and "'haz_score': 1" in caplog.text
    )
    assert [row[0] for row in read_report(output / "study_riqueza.csv")] == [
        "riqueza",
        *study.WEALTH.values(),
    ]
    header, *corr_matrix = read_report(output / "study_correlation.csv")
    assert header[1:] == [row[0] for row in corr_matrix] and len(corr_matrix) == 7

    assert cli.main(["dashboard", str(output)]) == 0
    page_dir = output / "dashboard" / "master"
    panels = {
        "headline",
        "histograms",
        "prevalence",
        "boxes",
        "trends",
        "scatter",
        "correlations",
    }
    assert {path.stem for path in page_dir.iterdir()} == panels
    assert ["zona", "Rural", "1", "1", "100.0"] in read_report(
        page_dir / "prevalence.csv"
    )
    assert "HV270 (Riqueza)" in {
        row[-1] for row in read_report(page_dir / "correlations.csv")
    }


def test_dashboard_handles_missing_source_columns(spark, tmp_path):
    (tmp_path / "analytic.csv").write_text(
        "haz_score,zona\n-3, Rural\n1,Rural\n,Urbano\n"
    )
    panels = dashboard.load_dashboards(spark, str(tmp_path))["analytic"].panels()
    assert collect_sorted_rows(panels["headline"]) == [
        (3, 2, -1.0, 50.0, None, None, None)
    ]
    assert collect_sorted_rows(panels["prevalence"], "category", "n_children") == [
        ("Rural", 2),
        ("total", 2),
    ]
    assert "trends" not in panels


def test_area_reports_are_ranked_and_filtered(output):
    assert cli.main(["areas", str(output)]) == 0
    assert read_report(output / "reporte_departamento.csv") == [
        ["#", "departamento", "registros", "%"],
        ["1", "Lima", "2", "66.67"],
        ["2", "Áncash", "1", "33.33"],
    ]
    assert (
        cli.main(
            ["areas", str(output), "--departments", "Áncash", "Lima", "--zone", "Rural"]
        )
        == 0
    )
    assert read_report(output / "reporte_distrito.csv")[1:] == [
        ["1", "Áncash · Prov 01 · Dist 01", "1", "100.0"]
    ]


def test_dashboard_writes_both_sources_concurrently(spark, tmp_path, monkeypatch):
    barrier = threading.Barrier(2, timeout=120)
    original_write = PublishedTable.write

    def write_after_barrier(table, *args):
        barrier.wait()
        original_write(table, *args)

    monkeypatch.setattr(PublishedTable, "write", write_after_barrier)
    headlines_df = dashboard.analytics_dashboard(
        spark, write_delivery(tmp_path, **make_child_tables("1"))
    )
    assert collect_sorted_rows(headlines_df, "source", "usable_rows", "mean_haz") == [
        ("analytic", 1, -1.5),
        ("master", 1, -1.5),
    ]


def test_geographic_page_handles_missing_zone_column_and_no_matches(spark, tmp_path):
    (tmp_path / "master.csv").write_text(
        "h0_ubigeo,h0_latitudy,h0_longitudx\n150101,-12,-77\n150102,-10,\n80101,,\n"
    )
    page_df = maps.geographic_page(spark, str(tmp_path), ["Lima"], "Rural")
    coverage = [
        ("departamentos", 1),
        ("distritos", 2),
        ("provincias", 1),
        ("registros", 2),
    ]
    assert (
        collect_sorted_rows(page_df.where("panel = 'coverage'"), "item", "n")
        == coverage
    )
    assert collect_sorted_rows(
        page_df.where("section = 'Departamento'"), "item", "pct", "lat", "lon"
    ) == [("Lima", 100, -11, -77)]
    options = [("option", "Cusco"), ("option", "Lima"), ("option", "Todas")]
    assert (
        collect_sorted_rows(
            maps.geographic_page(spark, str(tmp_path), []), "panel", "item"
        )
        == options
    )


def test_training_rejects_published_table_without_target_column(spark, tmp_path):
    (tmp_path / "analytic.csv").write_text(",".join(study.ANALYTIC_COLUMNS[:-1]))
    assert cli.main(["train-published", str(tmp_path)]) == cli.MISSING_COLUMNS


def test_top_areas_applies_filters_and_rejects_out_of_range_length(
    spark, small_delivery
):
    assert maps.geo_top_areas(spark, small_delivery, departments=[]).isEmpty()
    assert (
        maps.geo_top_areas(
            spark, small_delivery, departments=["Lima"], zone="Todas", length=5
        ).count()
        == 3
    )
    with pytest.raises(ValueError, match="5 to 50"):
        maps.geo_top_areas(spark, small_delivery, length=51)


def test_profiling_warns_and_skips_missing_modules_and_columns(spark, tmp_path, caplog):
    (tmp_path / "RECH0.csv").write_text("HHID,OTHER\n 1,x\n 1,y\n")
    with caplog.at_level(logging.WARNING):
        assert collect_sorted_rows(audit.raw_module_profile(spark, str(tmp_path))) == [
            ("rech0", "hhid", 2, 2, 0, 2, 1, " 1", 2)
        ]
    assert {"module rech0 lacks hv025", "module rec44 was not delivered"} <= set(
        caplog.messages
    )


def test_audit_command_writes_all_reports_for_csv_delivery(
    spark, dirty_delivery, tmp_path
):
    assert (
        cli.main(
            [
                "audit",
                write_csv_tree(dirty_delivery, tmp_path / "raw"),
                str(tmp_path / "audit"),
            ]
        )
        == 0
    )
    assert all(
        len(read_report(tmp_path / "audit" / f"{query.__name__}.csv")) > 1
        for query in cli.AUDIT_QUERIES
    )


def test_evaluate_command_writes_all_reports(spark, dirty_delivery, tmp_path):
    assert cli.main(["evaluate", dirty_delivery, str(tmp_path)]) == 0
    assert all(
        len(read_report(tmp_path / f"{query.__name__}.csv")) > 1
        for query in cli.EVALUATION_QUERIES
    )


def test_approx_distinct_key_counts_are_within_five_percent(spark):
    folder = shared_delivery_path("sf0.1")
    exact_counts = {
        row["module_name"]: row
        for row in run_sql(audit_sql.KEY_AUDIT, folder).to_pylist()
    }
    estimates = audit.approx_distinct_keys(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    for module, non_null_key_rows, approx_key_count in estimates:
        assert (
            non_null_key_rows
            == exact_counts[module]["n_rows"] - exact_counts[module]["null_key_rows"]
        )
        assert approx_key_count == pytest.approx(
            exact_counts[module]["distinct_keys"], rel=0.05
        )


def test_approx_quartiles_are_within_one_percent_rank_error(spark):
    folder = shared_delivery_path("sf0.01")
    scores_sql = f"SELECT provincia, haz_score FROM ({maps_sql.GEOCODED_RECORDS}) WHERE nivel_registro = 'nino'"
    scores_by_province = (
        run_sql(scores_sql, folder).to_pandas().dropna().groupby("provincia").haz_score
    )
    estimates = maps.approx_haz_quartiles(spark, folder).collect()
    assert len(estimates) == scores_by_province.ngroups
    for province, n, *quartiles in estimates:
        values = scores_by_province.get_group(province).to_numpy()
        assert n == len(values) and np.isin(quartiles, values).all()
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < estimate).sum() <= (quantile + 0.01) * n + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * n - 1


def test_scatter_sample_has_1000_distinct_analytic_rows(spark):
    folder = shared_delivery_path("sf0.01")
    sample = dashboard.sample_children(spark, folder).drop("sample_no").toPandas()
    assert (
        len(sample.drop_duplicates().merge(run_sql(ANALYTIC_ROWS, folder).to_pandas()))
        == 1000
    )


def test_raw_profile_aggregates_per_module_without_sorting(spark, tmp_path):
    folder = write_delivery(
        tmp_path, rech0=[{"hhid": key} for key in ("b", "a ", "b", "a ", " ", None)]
    )
    profile_df = audit.raw_module_profile(spark, folder)
    after_union, _, before_union = physical_plan(profile_df).partition("Union")
    assert "Aggregate" not in after_union and "Sort [" not in before_union
    assert collect_sorted_rows(
        profile_df.where("module_name IN ('rech0', 'rec42')")
    ) == [
        ("rec42", "caseid", 0, 0, 0, 0, 0, None, 0),
        ("rec42", "v438", 0, 0, 0, 0, 0, None, 0),
        ("rech0", "hhid", 6, 5, 1, 2, 3, "a ", 2),
        ("rech0", "hv025", 6, 0, 0, 0, 0, None, 0),
    ]
