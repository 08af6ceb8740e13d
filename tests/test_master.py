"""Tests for joining modules into the master and analytic tables, using small, hand-checkable deliveries."""

import json
import re

import pytest
from pyspark.sql import functions as F

from tallario import study
from tallario.errors import MissingColumnsError
from tallario.plans import (
    analytic,
    analytic_sql,
    assembly,
    assembly_sql,
    dashboard,
    maps,
    master,
    master_sql,
)
from tallario.sources import delivery
from tallario.sources.delivery import open_delivery
from tallario.workspace import literal_table
from tests.support import (
    assert_same_rows,
    make_child_tables,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    concat_deliveries,
    write_csv_tree,
    write_delivery,
)


def test_hierarchy_keeps_childless_parents_and_drops_orphaned_child_records(
    spark, tmp_path
):
    folder = write_delivery(
        tmp_path,
        rech0=[{"hhid": "alone"}, {"hhid": "full"}, {"hhid": " "}],
        rec0111=[
            {"caseid": "full 1", "hhid": "full"},
            {"caseid": "full 2", "hhid": "full"},
            {"caseid": None, "hhid": "full"},
            {"caseid": "lost 1", "hhid": "lost"},
            {"caseid": "homeless 1", "hhid": None},
        ],
        rec44=[
            {"caseid": "full  1", "hwidx": "1"},
            {"caseid": "full 1", "hwidx": None},
            {"caseid": "homeless 1", "hwidx": "1"},
            {"caseid": "motherless 1", "hwidx": "1"},
            {"caseid": None, "hwidx": "1"},
        ],
    )
    assert collect_sorted_rows(master.record_hierarchy(spark, folder)) == [
        (None, "alone", None, None, "hogar"),
        (None, "full", None, None, "hogar"),
        ("full 1", "full", None, None, "mujer"),
        ("full 1", "full", "1", "full-1-1", "nino"),
        ("full 2", "full", None, None, "mujer"),
        ("lost 1", "lost", None, None, "mujer"),
    ]


def test_missing_household_key_falls_back_to_prefixed_column(spark):
    women_df = literal_table(
        spark, [(" ", " 7"), ("8", "9")], "hhid string, m01_hhid string"
    )
    assert collect_sorted_rows(master.fill_household_key(women_df)) == [("7",), ("8",)]
    assert collect_sorted_rows(
        master.fill_household_key(women_df.drop("hhid")), "hhid"
    ) == [("7",), ("9",)]


def test_analytic_and_direct_rows_differ_only_on_duplicates_and_zero_padded_codes(
    spark, tmp_path
):
    tables = concat_deliveries(
        make_child_tables("plain", hw70="-200"),
        make_child_tables("revisited", hw70=" "),
        make_child_tables("revisited", hw70="-201"),
        make_child_tables("padded", hw70="096"),
        make_child_tables("other", hv201="96"),
    )
    source = open_delivery(spark, write_delivery(tmp_path, **tables))
    columns = ("hhid", "haz_score", study.TARGET)
    assert collect_sorted_rows(analytic.build_analytic_rows(source), *columns) == [
        ("plain", -2.0, 0)
    ]
    assert collect_sorted_rows(analytic.build_direct_rows(source), *columns) == [
        ("padded", 0.96, 0),
        ("plain", -2.0, 0),
        ("revisited", -2.01, 1),
    ]


def test_assembly_multiplies_duplicate_counts_without_materializing_rows(
    spark, tmp_path
):
    source = open_delivery(
        spark,
        write_delivery(
            tmp_path, **concat_deliveries(*[make_child_tables("again")] * 1000)
        ),
    )
    assert collect_sorted_rows(assembly.assembled_counts(source), "repeats") == [
        (1000**6,)
    ]


def test_single_key_join_fanout_is_spread_across_partitions(spark, tmp_path):
    child = make_child_tables("one")
    child["rec41"] = [
        {**child["rec41"][0], "m19": str(2_000 + grams)} for grams in range(1_000)
    ]
    child["rec44"] = [
        {**child["rec44"][0], "hw70": str(-score)} for score in range(1_000)
    ]
    source = open_delivery(
        spark,
        write_delivery(tmp_path, **concat_deliveries(child, make_child_tables("two"))),
    )
    joined_df = (
        assembly.assembled_counts(source)
        .withColumn("task", F.spark_partition_id())
        .checkpoint()
    )
    assert (
        joined_df.count()
        == joined_df.select("hhid", "peso_nacer_kg", "haz_score").distinct().count()
        == 1_000_001
    )
    assert joined_df.groupBy("task").count().agg(F.max("count")).first()[0] < 200_000


def test_analytic_direct_handles_join_fanout_that_would_overflow_count(spark, tmp_path):
    assert (
        analytic.analytic_direct(
            spark,
            write_delivery(
                tmp_path, **concat_deliveries(*[make_child_tables("again")] * 5000)
            ),
        ).count()
        == 1
    )


def test_salting_skewed_household_and_mother_keys_preserves_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(delivery, "SMALL_MODULE_BYTES", 0)
    monkeypatch.setattr(delivery, "ROWS_PER_SALT", 10)
    tables = concat_deliveries(
        *(make_child_tables(f"h{i}") for i in range(40)),
        *(make_child_tables("placeholder", line=str(line)) for line in range(40)),
        {"rec44": [{"caseid": "h1 2", "hwidx": str(index)} for index in range(40)]},
        {
            "rech0": [{"hhid": "only in repeats"}],
            "rec0111": [{"caseid": "h2 2", "hhid": "only in repeats"}] * 40,
        },
        {
            "rec0111": [
                {"caseid": "h3 2", "hhid": f"h{i}", "v106": "1"} for i in range(40)
            ]
        },
        {
            "roster_files": [
                {
                    "file_path": "a.csv",
                    "roster": "PS_VL",
                    "csv_text": "HHID\nplaceholder\nh1",
                }
            ]
        },
    )
    folder = write_delivery(tmp_path, **tables)
    source = open_delivery(spark, folder)
    assert source.children_by_mother.crowded.keys() == {"h1 2"}
    assert source.households_by_woman.crowded.keys() == {"h2 2", "h3 2"}
    assert source.people_by_household.crowded.keys() == {"placeholder", "h1"}
    assert_same_rows(
        master.build_master(source), run_sql(master_sql.MASTER_TABLE, folder)
    )
    assert_same_rows(
        analytic.build_analytic_rows(source),
        run_sql(analytic_sql.ANALYTIC_ROWS, folder),
    )
    assert_same_rows(
        analytic.build_direct_rows(source), run_sql(analytic_sql.DIRECT_ROWS, folder)
    )
    assert_same_rows(
        assembly.assembled_children(spark, folder),
        run_sql(assembly_sql.ASSEMBLED_CHILDREN, folder),
    )


def test_analytic_plan_prunes_columns_and_avoids_python_udfs_and_cross_joins(
    spark, dirty_delivery
):
    plan = physical_plan(
        analytic.build_analytic_rows(open_delivery(spark, dirty_delivery))
    )
    column_counts = [
        schema.count(":") for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert sorted(column_counts) == [3, 3, 4, 4, 5, 5]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_province_quartiles_avoid_broadcast_joins(spark, tmp_path):
    quartiles_df = maps.approx_haz_quartiles(
        spark, write_delivery(tmp_path, **make_child_tables("1"))
    )
    assert "Broadcast" not in physical_plan(quartiles_df)
    assert collect_sorted_rows(quartiles_df, "n", "median") == [(1, -1.5)]


@pytest.mark.parametrize(
    "query",
    [
        maps.geo_prevalence,
        dashboard.prevalence_by_group,
        dashboard.programme_prevalence,
    ],
)
def test_prevalence_reports_avoid_broadcast_joins(spark, tmp_path, query):
    assert "Broadcast" not in physical_plan(
        query(spark, write_delivery(tmp_path, **make_child_tables("1")))
    )


@pytest.mark.parametrize("step", [assembly.assembled_counts, assembly.rows_after_joins])
def test_assembly_avoids_broadcast_joins(spark, tmp_path, step):
    assert "Broadcast" not in physical_plan(
        step(open_delivery(spark, write_delivery(tmp_path, **make_child_tables("1"))))
    )


def test_csv_and_parquet_deliveries_produce_same_master(
    spark, dirty_delivery, tmp_path
):
    write_csv_tree(dirty_delivery, tmp_path)
    assert_same_rows(
        master.master_table(spark, str(tmp_path)),
        run_sql(master_sql.MASTER_TABLE, dirty_delivery),
    )
    assert open_delivery(spark, str(tmp_path)).codebooks().count() == len(
        list(tmp_path.glob("*/*.json"))
    )


def test_module_files_are_aligned_by_header_and_ordered_by_file_id(spark, tmp_path):
    folder = write_delivery(tmp_path, **make_child_tables("1"))
    file_rows = [
        (7, "rech1", "HHID,X,Y\n1,late,late"),
        (3, "rech1", '\ufeff X ,ID1,HHID\r\n"a,b",2024, 1\r\nsecond,2024,1'),
        (1, "rech1", "X\nkeyless"),
        (4, "dit", "CASEID,BIDX,X\n1 2,2,sibling\n1 2,1,child"),
        (5, "empty", ""),
    ]
    files_df = literal_table(
        spark, file_rows, "file_id long, module_name string, csv_text string"
    )
    files_df.write.parquet(f"{folder}/module_files.parquet")
    (record,) = master.master_all_modules(spark, folder).collect()
    assert (record.rech1_x, record.rech1_y, record.dit_x, record.haz_score) == (
        "a,b",
        None,
        "child",
        -1.5,
    )


def test_sparse_module_join_keeps_unmatched_rows_and_skips_unpacking_them(
    spark, tmp_path
):
    folder = write_delivery(
        tmp_path, **concat_deliveries(*(make_child_tables(str(i)) for i in range(30)))
    )
    header, data_line = (
        ",".join(f"{prefix}{i}" for i in range(260)) for prefix in ("Q", "")
    )
    file_rows = [
        (1, "rech4", f"HHID,{header}\n3,{data_line}"),
        (2, "rech6", f"HHID,{header}\n4,{data_line}"),
        (3, "rech1", "HHID,X\n" + "".join(f'{i},"x,{i}"\n' for i in range(30))),
    ]
    files_df = literal_table(
        spark, file_rows, "file_id long, module_name string, csv_text string"
    )
    files_df.write.parquet(f"{folder}/module_files.parquet")
    master_df = master.master_all_modules(spark, folder)
    records = master_df.toArrow().to_pylist()
    assert sorted(int(record["hhid"]) for record in records) == list(range(30))
    for record in records:
        assert (record["rech1_x"], record["haz_score"]) == (f"x,{record['hhid']}", -1.5)
        for module, matched_hhid in (("rech4", "3"), ("rech6", "4")):
            expected = (
                data_line.split(",") if record["hhid"] == matched_hhid else [None] * 260
            )
            assert [record[f"{module}_q{i}"] for i in range(260)] == expected
    assert "null AS rech4_q0" in physical_plan(master_df.select("rech4_q0"))


def test_extra_module_level_is_inferred_from_key_columns(spark, tmp_path):
    file_contents = {
        "RECH0_2024.csv": "HHID,HV025\n1,2",
        "REC0111_2024.csv": "CASEID,HHID\n1 2,1",
        "REC44_2024.csv": "CASEID,HWIDX\n1 2,1",
        "Programas Sociales x Hogar_2024.csv": "ID1,HHID,QHCLUSTER,X\n2024,1,5,first\n2024,1,5,second",
        "REC91_2024.csv": "CASEID,HHID,X\n1  2,1,woman",
        "DIT_2024.csv": "CASEID,BIDX,X\n1 2,1,child\n1 2,2,sibling",
        "Diccionario_REC-0111.json": json.dumps({"variables": []}),
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    source = open_delivery(spark, str(tmp_path))
    (record,) = master.build_master(source).collect()
    assert (record.ps_hogar_x, record.rec91_x, record.rec91_hhid, record.dit_x) == (
        "first",
        "woman",
        "1",
        "child",
    )
    assert (record.zona, record.programas_sociales_total) == ("Rural", 0)
    assert "haz_score" not in record
    assert collect_sorted_rows(source.codebooks(), "module_name") == [("rec0111",)]
    with pytest.raises(
        MissingColumnsError, match="rec44 lacks required columns: hw70, hw1"
    ):
        assembly.decode_module(source.table("rec44"), study.REC44)
