"""Entry points for queries on the links between addresses, searches and premises."""

from pyspark.sql import DataFrame, SparkSession

from porchlight.kinds import PREMISE
from porchlight.plans.matching import reports, searches
from porchlight.plans.matching.candidates import master_candidates
from porchlight.plans.matching.text_links import link_by_text_similarity
from porchlight.plans.responses.premises import get_latest_answers
from porchlight.schemas import INT, LONG, TEXT, build_schema
from porchlight.sources.dataset import Dataset
from porchlight.sources.store import Store

OUT_OF_SCOPE_SCHEMA = build_schema(
    address_id=LONG,
    pos=INT,
    city=TEXT,
    premise_id=TEXT,
    address=TEXT,
    cand_city=TEXT,
    cand_zip=TEXT,
)

_LINK_COLUMNS = ("address_id", "pos", "search_address", "premise_id")
_CANDIDATE_COLUMNS = (
    "address",
    "cand_street_number",
    "cand_city",
    "cand_zip",
    "service_type",
)


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_answers(Dataset(spark, data_dir).log(PREMISE))


def _load_addresses_and_answers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return Dataset(spark, data_dir).addresses, _answers(spark, data_dir)


def candidate_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every address-candidate pair with both match flags, showing the lineage of each account."""
    candidates = master_candidates(*_load_addresses_and_answers(spark, data_dir))
    return candidates.select(
        *_LINK_COLUMNS, *_CANDIDATE_COLUMNS, "city_match", "zip_match"
    )


def city_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates that match their address on city. These become accounts."""
    return (
        candidate_expansion(spark, data_dir)
        .filter("city_match")
        .select(*_LINK_COLUMNS, *_CANDIDATE_COLUMNS)
    )


def city_zip_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates that match their address on city and zip. These can determine the address's status."""
    return (
        candidate_expansion(spark, data_dir)
        .filter("city_match AND zip_match")
        .select(*_LINK_COLUMNS, *_CANDIDATE_COLUMNS)
    )


def out_of_scope_candidates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the candidates rejected for a city mismatch to a table for manual review."""
    rejected = master_candidates(*_load_addresses_and_answers(spark, data_dir)).filter(
        "NOT city_match"
    )
    return (
        Store.open(spark, output)
        .table("out_of_scope_candidates", OUT_OF_SCOPE_SCHEMA)
        .overwrite(rejected)
        .read()
    )


def unmatched_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that produce no account, each with the reason."""
    return reports.find_unmatched(*_load_addresses_and_answers(spark, data_dir))


def match_funnel_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses that pass each matching stage, per city."""
    return reports.funnel_by_city(*_load_addresses_and_answers(spark, data_dir))


def discovered_extra_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buildings where the utility reports more units than the master table lists."""
    return reports.find_extra_units(*_load_addresses_and_answers(spark, data_dir))


def best_premise_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest premise to each address by edit distance, so that a unit maps to its own account."""
    return reports.find_best_matches(*_load_addresses_and_answers(spark, data_dir))


def account_geocoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode discovered premises using the coordinates of their matching addresses."""
    return reports.geocode_premises(*_load_addresses_and_answers(spark, data_dir))


def candidate_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find premises added or removed between repeated searches, a sign that the cache needs rebuilding."""
    return searches.compute_premise_churn(Dataset(spark, data_dir).log(PREMISE))


def search_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of searches that share premises, which is where duplicate accounts arise."""
    return searches.find_overlap_groups(_answers(spark, data_dir))


def minimal_search_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a minimal set of searches that covers every known premise, to save calls in the next rebuild."""
    return searches.find_minimal_search_cover(_answers(spark, data_dir))


def snowball_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover premises by iteratively searching for returned addresses until no new ones are found."""
    return searches.discover_premises_iteratively(
        *_load_addresses_and_answers(spark, data_dir)
    )


def approx_address_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each master address to the most similar cached premise, without any lookups."""
    data = Dataset(spark, data_dir)
    return link_by_text_similarity(data.addresses, data.account_cache)
