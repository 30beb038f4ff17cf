"""Job entry points for nonprofit filings and grants."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from almoner.functions.clock import day
from almoner.plans.nonprofits import delivery, funding, refresh
from almoner.plans.nonprofits.documents import FILINGS, GRANTS, SOURCES, golden_json
from almoner.plans.nonprofits.leads import recommend_funders
from almoner.sources.tables import literal_table, source_scan
from almoner.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The event date column of each source, and the default start date of an incremental refresh.
DATE_COLUMNS = {FILINGS: "filed_on", GRANTS: "awarded_on"}
REFRESH_START = date(2024, 7, 1)

# Default training cutoff: recommendations use only grants awarded before this date.
RECOMMENDATION_CUTOFF_DATE = date(2024, 1, 1)


def source_refresh_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the filings and grants, and report whether the golden documents can be rebuilt."""
    return refresh.source_refresh_report(
        warehouse or Warehouse.scratch(spark), _read_sources(spark, data_dir)
    )


def golden_json_rebuild(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh both sources and rebuild every organisation's document. Return an empty DataFrame if a refresh fails."""
    sources = _read_sources(spark, data_dir)
    try:
        return refresh.rebuild_documents(warehouse or Warehouse.scratch(spark), sources)
    except refresh.RefreshFailed as exc:
        logger.error("The previous documents were kept. %s", exc)
        return golden_json({name: df.limit(0) for name, df in sources.items()})


def golden_record_delivery(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the golden documents and, only if that succeeds, deliver organisation profiles from them."""
    warehouse = warehouse or Warehouse.scratch(spark)
    try:
        refresh.rebuild_documents(warehouse, _read_sources(spark, data_dir))
    except refresh.RefreshFailed as exc:
        logger.error("Nothing was delivered. %s", exc)
        return delivery.org_profiles(literal_table(spark, [], "value string"))
    return delivery.deliver_profiles(warehouse)


def golden_json_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    since: date = REFRESH_START,
) -> DataFrame:
    """Upsert recent filings and grants into the golden documents, and list the documents that changed.

    If the store does not exist, it is first initialised from rows whose date is null or before ``since``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    historical = {}
    recent = {}
    for name, df in _read_sources(spark, data_dir).items():
        event_date = col(DATE_COLUMNS[name])
        historical[name] = df.filter(event_date.isNull() | (event_date < day(since)))
        recent[name] = df.filter(event_date >= day(since))
    if not refresh.store_exists(warehouse):
        refresh.initialize_store(warehouse, historical)
    return refresh.merge_refresh(warehouse, recent)


def org_funding_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each organisation's reported revenue with the grants it received in the same year."""
    return funding.funding_by_year(
        source_scan(spark, data_dir, FILINGS), source_scan(spark, data_dir, GRANTS)
    )


def funder_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organisations in the funding network using PageRank weighted by grant amount."""
    return funding.compute_influence_rank(source_scan(spark, data_dir, GRANTS))


def regrant_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each organisation's nearest root funder and its distance in hops."""
    return funding.distance_from_origin(source_scan(spark, data_dir, GRANTS))


def similar_funders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funder pairs whose recipient sets have high Jaccard similarity."""
    return funding.find_similar_portfolios(source_scan(spark, data_dir, GRANTS))


def funder_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    before: date = RECOMMENDATION_CUTOFF_DATE,
    leads: int = 10,
) -> DataFrame:
    """Recommend new funders for each organisation based on historical grants."""
    return recommend_funders(
        warehouse or Warehouse.scratch(spark),
        source_scan(spark, data_dir, GRANTS),
        before,
        leads,
    )


def _read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: source_scan(spark, data_dir, name) for name in SOURCES}
