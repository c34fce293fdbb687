"""Jobs that extract company cards from directory pages and report crawl completeness."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.arrays import count_of
from rollbook.functions.expressions import first_matching_label, sum_or_zero
from rollbook.functions.html_cards import extract_cards
from rollbook.functions.predicates import equals, exists
from rollbook.plans.catalog import job
from rollbook.sources.formats import CsvFormat
from rollbook.sources.inputs import load, spread
from rollbook.sources.tables import publish
from rollbook.workspace import (
    checkpoint_with_metrics,
    run_concurrently,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

HTTP_OK = 200


def get_fetch_failure_reason() -> Column:
    """Return the reason a fetch failed, or null if it succeeded."""
    return first_matching_label(
        {
            "request broke off": ~exists("status_code"),
            "error status": ~equals("status_code", HTTP_OK),
            "no content": ~exists("html"),
        }
    )


@job
def listing_cards_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    card_selector: str = "div.startup-card",
    name_selector: str = "h4.startup-name",
    output: str | None = None,
) -> DataFrame:
    """Write one CSV row per company card, including cards without a name, and return the written table.

    Writes ``cards``, and ``skipped_pages`` with each failed page's status and error.
    """
    output = resolve_output_folder(spark, output)
    page_cols = ["location_slug", "page_no"]
    valid_html = F.when(get_fetch_failure_reason().isNull(), F.col("html"))
    parsed_df = spread(load(spark, data_dir, "listing_pages")).withColumns(
        {
            "cards": extract_cards(valid_html, card_selector, {"name": name_selector}),
            "error": get_fetch_failure_reason(),
        }
    )
    pages_df, metrics = checkpoint_with_metrics(
        parsed_df.select("fetch_id", *page_cols, "status_code", "cards", "error"),
        cards=sum_or_zero(count_of("cards")),
        skipped=F.count("error"),
    )
    cards_df = pages_df.select(
        "fetch_id", *page_cols, F.posexplode("cards").alias("position", "card")
    ).select(
        "fetch_id", (F.col("position") + 1).alias("card_no"), *page_cols, "card.name"
    )
    cards_table, _ = run_concurrently(
        spark,
        lambda: publish(cards_df, f"{output}/cards", CsvFormat()),
        lambda: publish(
            pages_df.dropna(subset="error").drop("cards"), f"{output}/skipped_pages"
        ),
    )
    log.info("Retrieved %(cards)d cards and skipped %(skipped)d pages", metrics)
    return cards_table.read()


@job
def listing_crawl_report(
    spark: SparkSession, data_dir: str, *, expected_pages: int = 5
) -> DataFrame:
    """Report failed fetches and missing pages per location."""
    is_failed = get_fetch_failure_reason().isNotNull()
    page_no = F.col("page_no")
    retrieved_pages = F.collect_set(
        F.when(~is_failed & page_no.between(1, expected_pages), page_no)
    )
    return (
        load(spark, data_dir, "listing_pages")
        .groupBy("location_slug")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(is_failed).alias("failed_fetches"),
            F.sort_array(F.collect_set(F.when(is_failed, F.col("status_code")))).alias(
                "failure_codes"
            ),
            F.array_except(
                F.sequence(F.lit(1), F.lit(expected_pages)), retrieved_pages
            ).alias("missing_pages"),
        )
    )
