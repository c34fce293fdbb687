"""Jobs that build the tables for the country indicator dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.listing import paginate
from rollbook.operators.ordering import numbered
from rollbook.operators.reshape import unpivot_columns
from rollbook.operators.statistics import (
    describe_columns,
    describe_numbers,
    fill_missing_fields,
)
from rollbook.plans.catalog import job
from rollbook.plans.countries.indicators import load_records

# Selectable measures, mapped from their CSV header names to column names.
MEASURES = {"pop": "pop", "lifeExp": "life_exp", "gdpPercap": "gdp_percap"}
LATEST_YEAR = 2007


def average_by_continent(
    records_df: DataFrame, measures: Sequence[str], year: int
) -> DataFrame:
    """Compute the unweighted mean of each measure per continent for the given year."""
    if not measures or not set(measures) <= MEASURES.keys():
        raise ValueError(f"choose measures from {list(MEASURES)}, not {list(measures)}")
    year_df = records_df.filter(
        (F.col("year") == year) & F.col("continent").isNotNull()
    )
    unpivoted_df = unpivot_columns(
        year_df,
        ["continent"],
        "measure",
        "value",
        {name: F.col(MEASURES[name]) for name in measures},
    )
    return unpivoted_df.groupBy("continent", "measure").agg(
        F.count("value").alias("value_count"), F.avg("value").alias("average")
    )


@job
def continent_averages(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = tuple(MEASURES),
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Average the selected measures per continent in a single pass."""
    return average_by_continent(
        load_records(spark, data_dir, holding=str(year)), measures, year
    )


@job
def continent_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str = "lifeExp",
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Average a single measure per continent: pop, lifeExp or gdpPercap."""
    return continent_averages(spark, data_dir, measures=[measure], year=year)


@job
def country_population_series(
    spark: SparkSession, data_dir: str, *, country: str = "Ostrevia"
) -> DataFrame:
    """Return a country's population by year, with points numbered in file order for plotting as a line chart."""
    records_df = load_records(spark, data_dir, holding=country)
    points_df = records_df.filter(F.col("country") == country).select(
        "line_id", "year", "pop"
    )
    return numbered(points_df, ["line_id"], "point_no").select(
        "line_id", "point_no", "year", "pop"
    )


@job
def country_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct countries in order of first appearance."""
    countries_df = (
        load_records(spark, data_dir)
        .groupBy("country")
        .agg(F.min("line_id").alias("first_line_id"))
    )
    return numbered(countries_df, ["first_line_id"], "choice_no").select(
        "choice_no", "country", "first_line_id"
    )


@job
def country_table_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = 6
) -> DataFrame:
    """Paginate the full table in file order."""
    records_df = load_records(spark, data_dir).select("line_id", "country", "year")
    return paginate(records_df, ["line_id"], page_size).select(
        "line_id", "page_no", "slot", "country", "year"
    )


@job
def country_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns: counts, mean, standard deviation, min, max and exact quartiles."""
    numeric_cols = {
        field: F.col(column).cast("double")
        for field, column in {"year": "year", **MEASURES}.items()
    }
    unpivoted_df = unpivot_columns(
        load_records(spark, data_dir), [], "field", "number", numeric_cols
    )
    return fill_missing_fields(
        describe_numbers(unpivoted_df, ["field"], F.col("number"), (25, 50, 75)),
        list(numeric_cols),
    )


@job
def country_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the typed table's columns with their data types and their non-null and null counts."""
    return describe_columns(load_records(spark, data_dir).drop("line_id"))
