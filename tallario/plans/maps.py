"""Geographic reports of record counts and stunting prevalence by department, province and district."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallario import study
from tallario.functions import cells
from tallario.functions.arithmetic import percent, total
from tallario.functions.records import is_stunted
from tallario.operators import geography
from tallario.operators.cleaning import clean_text, complete_cases, select_required
from tallario.operators.geography import ANY_ZONE, CODES, LEVELS
from tallario.operators.statistics import QUARTILES
from tallario.plans.master import blocks, build_records
from tallario.plans.publishing import publish_for_one_run, published_master
from tallario.sources.csv_tables import GZIP, write_csv
from tallario.sources.delivery import open_delivery
from tallario.workspace import run_concurrently, literal_table, materialize

LOCATION_COLUMNS = ("h0_ubigeo", "h0_latitudy", "h0_longitudx")
WATCHED_DEPARTMENTS = (
    "Áncash",
    "Cajamarca",
    "Cusco",
    "Huancavelica",
    "Lima",
    "Loreto",
    "Piura",
    "Puno",
)
PAGE_DEPARTMENTS = (
    "Áncash",
    "Arequipa",
    "Cusco",
    "Junín",
    "Lima",
    "Loreto",
    "Puno",
    geography.UNKNOWN,
)
VALID_RANKING_LENGTHS = range(5, 51)
DEFAULT_RANKING_LENGTH = 15

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1_000


def with_location(df: DataFrame) -> DataFrame:
    """Add area codes, labels and coordinates derived from the household cover sheet columns."""
    coordinates = {
        "lat": cells.number("h0_latitudy"),
        "lon": cells.number("h0_longitudx"),
    }
    return geography.geocode(df, "h0_ubigeo").withColumns(coordinates)


def _load_geocoded_records(spark: SparkSession, folder: str) -> DataFrame:
    return with_location(
        build_records(
            open_delivery(spark, folder), study.BASE_MODULES, LOCATION_COLUMNS
        )
    )


def _load_measured_children(spark: SparkSession, folder: str) -> DataFrame:
    return complete_cases(
        _load_geocoded_records(spark, folder), ["caseid", "ninio_idx", "haz_score"]
    )


def _validate_ranking_length(length: int) -> None:
    if length not in VALID_RANKING_LENGTHS:
        raise ValueError(
            f"a ranking lists {VALID_RANKING_LENGTHS[0]} to {VALID_RANKING_LENGTHS[-1]} areas, not {length}"
        )


def _coverage_aggregates(count_col: Column) -> list[Column]:
    area_cols = {
        "departamentos": "departamento",
        "provincias": "prov_cod",
        "distritos": "dist_cod",
    }
    return [
        total(count_col).alias("registros"),
        *(F.count_distinct(column).alias(alias) for alias, column in area_cols.items()),
    ]


def _count_by_district(df: DataFrame) -> DataFrame:
    return df.groupBy("zona", "departamento", "prov_cod", "dist_cod").count()


def _build_filter_options(df: DataFrame) -> DataFrame:
    options_df = df.unpivot([], ["departamento", "zona"], "filter_name", "value")
    ordinal = F.row_number().over(Window.partitionBy("filter_name").orderBy("value"))
    schema = "filter_name string, value string, ordinal int"
    any_zone_df = literal_table(df.sparkSession, [("zona", ANY_ZONE, 0)], schema)
    return (
        options_df.distinct()
        .dropna()
        .withColumn("ordinal", ordinal)
        .unionByName(any_zone_df)
    )


def _load_published_records(
    spark: SparkSession, output_dir: str, departments: Sequence[str] | None, zone: str
) -> tuple[DataFrame, DataFrame]:
    """Return the geocoded published master, unfiltered and filtered. Ignore ``zone`` if there is no zone column."""

    def select_location_columns(df: DataFrame) -> DataFrame:
        return select_required(
            df, [*LOCATION_COLUMNS, *{"zona"}.intersection(df.columns)], "the master"
        )

    records_df = with_location(
        clean_text(
            published_master(spark, output_dir).load(select_location_columns).rows
        )
    )
    if "zona" not in records_df.columns:
        records_df = records_df.withColumn("zona", F.lit(None).cast("string"))
        zone = ANY_ZONE
    return records_df, geography.filter_records(records_df, departments, zone)


def _write_area_reports(df: DataFrame, output_dir: str) -> DataFrame:
    ranked_df = materialize(geography.rank_areas(df, averages=["lat", "lon"]))

    def write_report(level: str) -> None:
        report_df = (
            ranked_df.filter(F.col("nivel") == level)
            .select("rank", "area", "registros", "pct")
            .orderBy("rank")
        )
        write_csv(
            report_df.toDF("#", LEVELS[level], "registros", "%"),
            f"{output_dir}/reporte_{LEVELS[level]}.csv",
        )

    run_concurrently(df.sparkSession, write_report, LEVELS)
    return ranked_df


def publish_area_reports(
    spark: SparkSession,
    output_dir: str,
    departments: Sequence[str] | None = None,
    zone: str = ANY_ZONE,
) -> DataFrame:
    """Rank areas from the master table in ``output_dir``, write one CSV per level there, and return all rankings."""
    return _write_area_reports(
        _load_published_records(spark, output_dir, departments, zone)[1], output_dir
    )


def geographic_page(
    spark: SparkSession,
    output_dir: str,
    departments: Sequence[str] | None = None,
    zone: str = ANY_ZONE,
    length: int = DEFAULT_RANKING_LENGTH,
) -> DataFrame:
    """Build the geographic dashboard data from a single load of the master table in ``output_dir``.

    Rows are keyed by ``panel``, ``section`` and ``item``. The 'option' panel lists filter options from all records.
    'coverage' counts the filtered records and their distinct areas. 'area' holds area ranks and coordinates, with the
    top ``length`` flagged ``in_top``. The ranked reports are also written to ``output_dir``.
    """
    _validate_ranking_length(length)
    records_df, filtered_df = _load_published_records(
        spark, output_dir, departments, zone
    )
    options_df = (
        _build_filter_options(records_df)
        .toDF("section", "item", "rank")
        .withColumn("panel", F.lit("option"))
    )
    counts_df = (
        _count_by_district(filtered_df)
        .agg(*_coverage_aggregates(F.col("count")))
        .filter("registros > 0")
        .unpivot([], None, "item", "n")
    )
    page_df = _write_area_reports(filtered_df, output_dir).selectExpr(
        "'area' AS panel",
        "nivel AS section",
        "area AS item",
        "registros AS n",
        "rank",
        "pct",
        "lat",
        "lon",
    )
    page_df = page_df.withColumn("in_top", F.col("rank") <= length).unionByName(
        options_df, allowMissingColumns=True
    )
    coverage_df = counts_df.selectExpr("'coverage' AS panel", "'total' AS section", "*")
    return page_df.unionByName(coverage_df, allowMissingColumns=True)


def geo_dashboard(
    spark: SparkSession,
    folder: str,
    departments: Sequence[str] | None = PAGE_DEPARTMENTS,
    zone: str = "Urbano",
) -> DataFrame:
    """Publish the master table and return its dashboard data, by default for urban records in large departments."""
    return geographic_page(
        spark,
        publish_for_one_run(open_delivery(spark, folder), GZIP),
        departments,
        zone,
    )


def geo_report(
    spark: SparkSession,
    folder: str,
    departments: Sequence[str] | None = None,
    zone: str = ANY_ZONE,
) -> DataFrame:
    """Publish the master table and rank its areas at each level, with record percentages and coordinates."""
    return publish_area_reports(
        spark,
        publish_for_one_run(open_delivery(spark, folder), GZIP),
        departments,
        zone,
    )


def geocode_households(spark: SparkSession, folder: str) -> DataFrame:
    """Return each household's department, province, district, zone and coordinates."""
    households_df = blocks(
        open_delivery(spark, folder), [study.RECH0], study.VARIABLES, LOCATION_COLUMNS
    )[study.HOUSEHOLD]
    return with_location(households_df.filter("hhid IS NOT NULL")).select(
        "hhid", *CODES, *LEVELS.values(), "zona", "lat", "lon"
    )


def geo_coverage(
    spark: SparkSession, folder: str, departments: Sequence[str] | None = None
) -> DataFrame:
    """Count records and distinct departments, provinces and districts for each zone filter option."""
    district_counts_df = _count_by_district(
        geography.filter_records(_load_geocoded_records(spark, folder), departments)
    )
    exploded_df = district_counts_df.withColumn(
        "zone_filter", F.explode(F.array(F.lit(ANY_ZONE), "zona"))
    )
    coverage_df = exploded_df.groupBy("zone_filter").agg(
        *_coverage_aggregates(F.col("count"))
    )
    options_df = literal_table(
        spark,
        [(zone,) for zone in (ANY_ZONE, *study.ZONES.values())],
        "zone_filter string",
    )
    return options_df.join(coverage_df, "zone_filter", "left").fillna(0)


def geo_filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct departments and zones as filter options, numbered in sort order."""
    return _build_filter_options(_load_geocoded_records(spark, folder))


def geo_top_areas(
    spark: SparkSession,
    folder: str,
    departments: Sequence[str] | None = WATCHED_DEPARTMENTS,
    zone: str = "Rural",
    length: int = DEFAULT_RANKING_LENGTH,
) -> DataFrame:
    """Return the top ``length`` areas by record count at each level, for the selected departments and zone."""
    _validate_ranking_length(length)
    ranked_df = geography.rank_areas(
        geography.filter_records(
            _load_geocoded_records(spark, folder), departments, zone
        )
    )
    return ranked_df.filter(F.col("rank") <= length).withColumn(
        "rank", F.col("rank").cast("int")
    )


def geo_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the number of measured children, stunting prevalence and mean z-score per area."""
    return (
        geography.by_area(_load_measured_children(spark, folder), ["haz_score"])
        .groupBy("nivel", "area")
        .agg(
            F.count("*").alias("n_measured"),
            F.count_if(is_stunted()).alias("n_stunted"),
            percent(F.count_if(is_stunted()), F.count("*")).alias("pct_stunted"),
            F.avg("haz_score").alias("mean_haz"),
        )
    )


def approx_haz_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate z-score quartiles per province using mergeable sketches, with at most 0.1% rank error."""
    approx_percentiles = F.percentile_approx(
        "haz_score", list(QUARTILES.values()), QUARTILE_ACCURACY
    )
    quartile_cols = [
        approx_percentiles[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        _load_measured_children(spark, folder)
        .groupBy("provincia")
        .agg(F.count("*").alias("n"), *quartile_cols)
    )
