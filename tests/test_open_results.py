"""Check entry points with approximate or nondeterministic output against exact results and documented error bounds."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.compute as pc
import pytest

from porchlight.plans.accounts import queries as accounts
from porchlight.plans.addresses import queries as addresses
from porchlight.plans.addresses.quality import sample_cities
from porchlight.plans.matching import queries as matching
from porchlight.plans.monitoring import queries as monitoring
from porchlight.plans.responses.premises import DETAIL_COLUMNS
from porchlight.sources.dataset import Dataset
from tests import brute_force
from tests.support import assert_same_rows, read_table, run_sql, values, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def key_of(city):
    return (city or "").rstrip(" ").upper()


def assert_numbered_from_one(table):
    assert sorted(table["object_id"].to_pylist()) == list(range(1, table.num_rows + 1))


def search_premise_pairs(folder):
    rows = run_sql(folder, "parse_premises").to_pylist()
    return {
        (row["search_address"], row["premise_id"])
        for row in rows
        if row["premise_id"] is not None
    }


def test_rebuild_writes_accounts_seeds_dead_letters_and_summary(spark, folder, store):
    actual = accounts.account_rebuild(spark, folder, store.folder).toArrow()
    assert_same_rows(
        actual, run_sql(folder, "discovered_accounts"), ignoring=("object_id",)
    )
    assert_numbered_from_one(actual)
    assert_same_rows(store.seeds.read().toArrow(), run_sql(folder, "seed_table"))
    assert_same_rows(
        store.dead_letters.read().toArrow(), run_sql(folder, "lookup_dead_letters")
    )
    city_count = len(set(map(key_of, actual["city"].to_pylist())))
    assert values(store.run_summaries.read(), "mode", "records", "cities") == {
        ("rebuild", actual.num_rows, city_count): 1
    }


def test_single_city_rebuild_writes_all_seeds(spark, folder, store):
    actual = accounts.account_rebuild_one_city(spark, folder, store.folder).toArrow()
    all_accounts = run_sql(folder, "discovered_accounts")
    expected = all_accounts.filter(
        [key_of(city) == "O'DRUMMEL" for city in all_accounts["city"].to_pylist()]
    )
    assert_same_rows(actual, expected, ignoring=("object_id",))
    assert_numbered_from_one(actual)
    assert store.seeds.read().count() == len(read_table(folder, "addresses"))


def test_deduped_rebuild_keeps_one_intact_match_per_premise(spark, folder):
    search_texts = dict(
        row.values()
        for row in run_sql(folder, "compose_address_null_aware").to_pylist()
    )
    master = [row for row in read_table(folder, "addresses") if key_of(row["city"])]
    search_keys = {
        (search_texts[row["address_id"]], row["city"].upper()) for row in master
    }
    matches = defaultdict(list)
    for row in run_sql(folder, "parse_premises").to_pylist():
        if (row["search_address"], (row["city"] or "").upper()) in search_keys:
            matches[row["premise_id"]].append([row[name] for name in DETAIL_COLUMNS])
    classified = run_sql(folder, "classify_status").to_pylist()
    statuses = {
        row["premise_id"]: "\t" * (row["outcome"] == "empty") + row["status"]
        for row in classified
    }

    actual = accounts.account_rebuild_deduped(spark, folder).collect()
    assert Counter(row.premise_id for row in actual) == Counter(matches.keys())
    assert len({row.object_id for row in actual}) == len(actual)
    for row in actual:
        assert [row[name] for name in DETAIL_COLUMNS] in matches[row.premise_id]
        assert row.status == statuses.get(row.premise_id, "Status Retrieval Error")


def test_refresh_after_initial_build_updates_only_statuses(spark, folder, tmp_path):
    logs = {
        name: [
            row
            for row in read_table(folder, name)
            if row["fetched_at"] < datetime(2024, 1, 10)
        ]
        for name in ("premise_responses", "status_responses")
    }
    initial = run_sql(
        write_tables(tmp_path, addresses=read_table(folder, "addresses"), **logs),
        "discovered_accounts",
    )
    statuses = {
        row["premise_id"]: row["status"]
        for row in run_sql(folder, "classify_status").to_pylist()
    }
    statuses[None] = None

    result_df = accounts.account_build_then_refresh(spark, folder)
    before_refresh = (
        result_df.withColumn("status", result_df.build_status)
        .drop("build_status")
        .toArrow()
    )
    assert_same_rows(before_refresh, initial, ignoring=("object_id", "changed_at"))
    assert_numbered_from_one(before_refresh)
    for premise_id, status, changed_at in values(
        result_df, "premise_id", "status", "changed_at"
    ):
        assert (status, changed_at) == (
            statuses.get(premise_id, "Status Retrieval Error"),
            datetime(2024, 2, 1),
        )


def test_upsert_assigns_ids_above_cached_max_and_is_idempotent(spark, folder, store):
    merged = accounts.account_upsert(spark, folder, store.folder).toArrow()
    expected = run_sql(folder, "merged_accounts")
    is_inserted = pc.field("action") == "inserted"
    assert_same_rows(merged.filter(~is_inserted), expected.filter(~is_inserted))
    assert_same_rows(
        merged.filter(is_inserted),
        expected.filter(is_inserted),
        ignoring=("object_id",),
    )
    new_ids = merged.filter(is_inserted)["object_id"].to_pylist()
    assert len(set(new_ids)) == len(new_ids)
    assert min(new_ids) > max(
        row["object_id"] for row in read_table(folder, "account_cache")
    )

    stored = values(store.accounts.read())
    accounts.account_upsert(spark, folder, store.folder)
    assert values(store.accounts.read()) == stored


def test_spelling_suggestions(spark, folder):
    canonical = {
        key_of(row["city"]): row["city"] for row in read_table(folder, "postal_areas")
    }
    expected = Counter()
    for key, count in Counter(
        key_of(row["city"]) for row in read_table(folder, "addresses")
    ).items():
        if key and key not in canonical:
            distance, closest = min(
                (brute_force.edit_distance(key, name), name) for name in canonical
            )
            expected[
                (
                    (key, count, canonical[closest], distance)
                    if distance <= 2
                    else (key, count, None, None)
                )
            ] += 1
    assert values(addresses.city_spelling_suggestions(spark, folder)) == expected


def test_sample_is_complete_unbiased_and_independent_of_partitioning(spark, folder):
    by_city = defaultdict(list)
    for row in sorted(
        read_table(folder, "addresses"), key=lambda row: row["address_id"]
    ):
        by_city[key_of(row["city"])].append((row["address_id"], row["full_address"]))

    sample = values(addresses.spot_check_sample(spark, folder))
    draws = {
        (city, draw, len(rows))
        for city, rows in by_city.items()
        for draw in range(1, min(25, len(rows)) + 1)
    }
    assert sorted(
        (city, draw, size) for city, draw, _, _, size in sample.elements()
    ) == sorted(draws)
    assert len({row[2] for row in sample}) == len(draws)
    positions = [
        (by_city[city].index(tuple(row)), size) for city, _, *row, size in sample
    ]
    in_lower_half = [position < size / 2 for position, size in positions if size > 50]
    assert abs(sum(in_lower_half) / len(in_lower_half) - 0.5) <= 1.5 / math.sqrt(
        len(in_lower_half)
    )
    assert (
        values(sample_cities(Dataset(spark, folder).addresses.repartition(7), 25, 42))
        == sample
    )


def test_overlap_groups(spark, folder):
    expected = Counter()
    for nodes in brute_force.components(
        (("search", a), ("premise", b)) for a, b in search_premise_pairs(folder)
    ):
        searches = [name for node_type, name in nodes if node_type == "search"]
        expected.update(
            (name, min(searches), len(searches), len(nodes) - len(searches))
            for name in searches
        )
    assert values(matching.search_overlap_groups(spark, folder)) == expected


def test_search_cover(spark, folder):
    pairs = search_premise_pairs(folder)
    cover = matching.minimal_search_cover(spark, folder).collect()
    brute_force.assert_irredundant_cover(
        pairs, [(row.search_address, row.premise_id) for row in cover]
    )
    assert {row.premise_id: row.searches for row in cover} == Counter(
        premise_id for _, premise_id in pairs
    )


def test_approx_links_meet_similarity_threshold_with_high_recall(spark, folder):
    def extract_trigrams(text):
        return brute_force.trigrams(
            " ".join(re.sub("[^a-zA-Z0-9 ]", "", text or "").upper().split())
        )

    by_city = defaultdict(dict)
    for row in run_sql(folder, "cached_premises").to_pylist():
        if row["city_key"]:
            by_city[row["city_key"]][row["premise_id"]] = extract_trigrams(
                row["address"]
            )
    master = {row["address_id"]: row for row in read_table(folder, "addresses")}
    links = matching.approx_address_links(spark, folder).collect()
    assert sorted(link.address_id for link in links) == sorted(master)

    is_best = []
    for address_id, premise_id, similarity in links:
        probe, premises = (
            extract_trigrams(master[address_id]["full_address"]),
            by_city[key_of(master[address_id]["city"])],
        )
        scores = {
            candidate: brute_force.jaccard(probe, target)
            for candidate, target in premises.items()
        }
        assert (
            similarity is None
            if premise_id is None
            else similarity == scores[premise_id] >= 0.8
        )
        if max(scores.values(), default=0) >= 0.8:
            is_best.append(similarity == max(scores.values()))
    assert sum(is_best) >= 0.99 * len(is_best) > 0


def test_latency_quantiles_are_within_rank_error(spark, folder):
    latencies = defaultdict(list)
    for row in run_sql(folder, "logged_calls").to_pylist():
        if row["latency_ms"] is not None:
            latencies[row["kind"], row["fetched_at"].date()].append(row["latency_ms"])
    estimates = monitoring.approx_latency_quantiles(spark, folder).collect()
    assert sorted((row.kind, row.day) for row in estimates) == sorted(latencies)
    for kind, day, calls, *quantiles, max_latency in estimates:
        exact = sorted(latencies[kind, day])
        assert (calls, max_latency) == (len(exact), exact[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            allowed = [
                ms
                for rank, ms in enumerate(exact, 1)
                if abs(rank - probability * calls) <= 0.002 * calls + 1
            ]
            assert estimate in allowed
