"""Check the generic operators against brute-force results on inputs with key or spatial skew."""

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from porchlight.operators import filing, graphs, joins
from porchlight.operators.graphs import (
    connected_components,
    shortest_hop_counts,
    irredundant_cover,
)
from porchlight.operators.groups import collect_buckets, first_per_group, last_per_group
from porchlight.operators.joins import broadcast_or_salted_join, salted_join
from porchlight.operators.nearest import nearest_site
from porchlight.operators.numbering import number_rows, number_rows_per_group
from porchlight.operators.runs import collapse_runs
from porchlight.operators.similarity import most_similar
from porchlight.operators.spelling import closest_entries
from porchlight.sources.scratch import stage
from tests import brute_force
from tests.support import frame, count_shuffled_rows, task_metrics, values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    )


@pytest.fixture
def partners(spark):
    return spark.range(2000).selectExpr("id div 2 AS key", "id AS partner")


def test_first_and_last_per_group_keep_one_intact_row(spark):
    records = [(2, "a", "x"), (1, "a", None), (4, None, None), (3, None, "y")]
    df = frame(spark, records, "id int, key string, text string")
    assert set(values(first_per_group(df, ["key"], ["id"]))) == {
        (1, "a", None),
        (3, None, "y"),
    }
    assert set(values(last_per_group(df, ["key"], ["id"]))) == {
        (2, "a", "x"),
        (4, None, None),
    }


def test_only_buckets_over_capacity_are_flagged(spark):
    df = spark.range(13).selectExpr("id", "id < 3 AS small")
    buckets_df = collect_buckets(df, "small", ["id"], capacity=3).selectExpr(
        "small", "size(members)", "crowded"
    )
    assert set(values(buckets_df)) == {(True, 3, False), (False, 4, True)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(skewed, partners, how):
    assert values(salted_join(skewed, partners, ["key"], how)) == values(
        skewed.join(partners, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed, partners, uncoalesced):
    joined_df = salted_join(skewed, partners, ["key"], "left")
    partition_sizes = values(joined_df.select(spark_partition_id().alias("task")))
    assert max(partition_sizes.values()) < 0.22 * partition_sizes.total()


def test_salted_join_rejects_full_outer_join(skewed, partners):
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, partners, ["key"], "full")


@pytest.mark.parametrize(("limit", "broadcasts"), [(2**20, True), (100, False)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    skewed, partners, monkeypatch, capsys, limit, broadcasts
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joined_df = broadcast_or_salted_join(skewed, partners, ["key"], "left")
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcasts
    assert values(joined_df) == values(skewed.join(partners, "key", "left"))


def test_row_numbers_follow_sort_order_across_partitions(skewed, uncoalesced):
    ordered = sorted(
        values(skewed), key=lambda row: (row[1] is not None, row[1], -row[0])
    )
    numbered_df = number_rows(skewed, "number", ["key", desc("id")], after=2**40)
    assert set(values(numbered_df)) == {
        (*row, number) for number, row in enumerate(ordered, 2**40 + 1)
    }


def test_unordered_row_numbers_have_no_gaps(skewed):
    numbered_df = number_rows(skewed.filter("id NOT BETWEEN 500 AND 1999"), "number")
    assert sorted(values(numbered_df, "number").elements()) == [
        (number,) for number in range(1, 1501)
    ]


def test_row_numbers_restart_in_each_group(spark, uncoalesced):
    df = spark.range(900).selectExpr("id", "IF(id < 600, 0, id div 100) AS key")
    numbered_df = number_rows_per_group(df, "number", ["key"], ["id"])
    assert set(values(numbered_df, "id", "number")) == {
        (id, (id if id < 600 else id % 100) + 1) for id in range(900)
    }


@pytest.mark.parametrize("change_rate", [0, 0.02, 0.5, 1])
def test_runs_are_merged_across_partitions(spark, uncoalesced, change_rate):
    rng, rows, value = Random(3), [], "a"
    for time in range(600):
        value = rng.choice(["a", "b", None]) if rng.random() < change_rate else value
        rows.append((rng.choice([5, rng.randrange(12)]), time, value))

    expected = set()
    for key, group in groupby(sorted(rows), lambda row: row[0]):
        runs = [
            (value, [row[1] for row in run])
            for value, run in groupby(group, lambda row: row[2])
        ]
        padded = [(None, [None]), *runs, (None, [None])]
        for run, (value, times) in enumerate(runs, 1):
            expected.add(
                (
                    key,
                    run,
                    value,
                    times[0],
                    times[-1],
                    len(times),
                    padded[run - 1][0],
                    padded[run + 1][1][0],
                )
            )

    runs = collapse_runs(
        frame(spark, rows, "key int, time int, state string"),
        ["key"],
        ["time"],
        "state",
    )
    flattened_df = runs.withColumns(
        {name: col(name)["time"] for name in ("first", "last", "following")}
    )
    assert values(flattened_df) == Counter(expected)


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = Random(5)
    edges = (
        [(node, node + 1) for node in range(200)]
        + [(1000, node) for node in range(1001, 1300)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    members = defaultdict(list)
    for node, component in values(
        connected_components(frame(spark, edges, "node int, other int"))
    ).elements():
        members[component].append(node)
    expected = [
        sorted(nodes) for nodes in brute_force.components(edges) if len(nodes) > 1
    ]
    assert sorted(map(sorted, members.values())) == sorted(expected)


def test_hop_counts_on_long_chain_with_cycles_and_shortcuts(spark):
    edges = [(node, node + 1) for node in range(24)] + [
        (9, 2),
        (3, 7),
        (3, 7),
        (12, 0),
        (50, 5),
        (30, 1),
        (30, 30),
    ]
    neighbours = {node: [dst for src, dst in edges if src == node] for node, _ in edges}
    sources_df = frame(spark, [(0,), (0,), (30,), (99,)], "node int")
    hops_df = shortest_hop_counts(
        sources_df, frame(spark, edges, "node int, other int")
    )
    assert values(hops_df) == Counter(brute_force.hops({0, 30, 99}, neighbours).items())


def test_hop_counts_on_long_chain_and_cycle_converge_in_few_iterations(
    spark, monkeypatch
):
    chain = [(node, node + step) for node in range(1, 1000) for step in (-1, 1)]
    cycle = [(2000 + node, 2000 + (node + 1) % 37) for node in range(37)]
    edges = [*chain, *cycle, (3000, 2005)]
    staged_dfs = []
    neighbours = {node: [dst for src, dst in edges if src == node] for node, _ in edges}
    monkeypatch.setattr(filing, "ROWS_PER_FOLDER", 1000)
    monkeypatch.setattr(
        graphs,
        "stage",
        lambda df, **options: staged_dfs.append(df) or stage(df, **options),
    )
    hops_df = shortest_hop_counts(
        frame(spark, [(1,), (3000,)], "node int"),
        frame(spark, edges, "node int, other int"),
    )
    assert values(hops_df) == Counter(brute_force.hops({1, 3000}, neighbours).items())
    assert len(staged_dfs) < 35


def test_set_cover_with_cyclic_overlap_identical_sets_and_shared_element(spark):
    rng = Random(8)
    pairs = {
        (set_id, (set_id + step) % 90) for set_id in range(90) for step in range(3)
    }
    pairs |= {(set_id, element) for set_id in range(100, 140) for element in (100, 101)}
    pairs |= {
        (set_id, element)
        for set_id in range(200, 300)
        for element in (200, *rng.sample(range(201, 260), 4))
    }
    cover_df = irredundant_cover(frame(spark, list(pairs), "set_id int, element int"))
    brute_force.assert_irredundant_cover(
        pairs, list(values(cover_df, "set_id", "element").elements())
    )


def test_nearest_site_in_dense_cluster_near_pole_and_across_antimeridian(spark):
    rng = Random(13)

    def jitter_point(latitude, longitude, spread):
        offsets = (Decimal(rng.randint(-spread, spread)).scaleb(-8) for _ in range(2))
        return latitude + next(offsets), (longitude + next(offsets) + 540) % 360 - 180

    def generate_points():
        points = [
            jitter_point(36, -137, spread)
            for spread in (300, 30_000, 900_000)
            for _ in range(80)
        ]
        points += [jitter_point(-10, 180, 300_000) for _ in range(30)]
        polar = [
            (90 - Decimal(rng.randint(1, 400)).scaleb(-5), Decimal(lon))
            for lon in range(-170, 180, 20)
        ]
        return points + polar

    probes = generate_points()
    sites = generate_points() * 2
    schema = "latitude decimal(38,8), longitude decimal(38,8)"
    sites_df = frame(
        spark,
        [(*site, site_id) for site_id, site in enumerate(sites)],
        f"{schema}, site_id long",
    )
    actual = values(
        nearest_site(
            frame(spark, probes + sites[:5], schema), sites_df, radius_m=250, capacity=6
        )
    )

    expected = set()
    for probe in probes + sites[:5]:
        distance, site_id = min(
            (brute_force.haversine_metres(probe, site), site_id)
            for site_id, site in enumerate(sites)
        )
        if distance <= 250:
            expected.add((*probe, site_id, round(distance, 4)))
    assert Counter(
        (*row[:3], round(row[3], 4)) for row in actual.elements()
    ) == Counter(expected)


def test_sites_at_pole_tie_regardless_of_longitude(spark):
    sites = [
        (site_id, Decimal(90), Decimal(40 * site_id - 170)) for site_id in range(9)
    ]
    sites_df = frame(
        spark, sites, "site_id long, latitude decimal(38,8), longitude decimal(38,8)"
    )
    assert values(
        nearest_site(sites_df, sites_df, radius_m=250), "site_id", "distance_m"
    ) == {(0, 0.0): 9}


def test_closest_entries_measures_edit_distance_in_code_points(spark):
    rng = Random(21)
    words, entries = (
        {"".join(rng.choices("ABÑ😀 ", k=rng.randint(1, max_len))) for _ in range(90)}
        for max_len in (10, 6)
    )
    dictionary_df = frame(spark, list(zip(entries)), "entry string")
    matches_df = closest_entries(
        frame(spark, list(zip(words)), "word string"), dictionary_df, max_distance=2
    )
    closest = {
        word: min((brute_force.edit_distance(word, entry), entry) for entry in entries)
        for word in words
    }
    expected = {
        (word, entry, distance)
        for word, (distance, entry) in closest.items()
        if distance <= 2
    }
    assert values(matches_df, "word", "entry", "distance") == Counter(expected)


@pytest.mark.parametrize(
    "pattern",
    [
        "12 LONG MEADOW ORCHARD BOULEVARD APT {number}",
        "{number} {name} RD REAR LOT ENTER BY THE GRAVEL TRACK PAST THE SECOND GATE AND KEEP LEFT OF THE WATER TANK",
    ],
    ids=["flats", "boilerplate"],
)
@pytest.mark.parametrize(("crowd", "capacity"), [(100, 2), (3000, 24)])
def test_most_similar_finds_best_match_among_near_duplicates(
    spark, pattern, crowd, capacity
):
    rng = Random(34)
    numbers = rng.sample(range(1, 99_999), crowd + 300)
    addresses = [
        pattern.format(number=number, name="".join(rng.choices("AEIOBDKLMNRS", k=7)))
        for number in numbers
    ]
    targets = [*addresses[:crowd], "ABABAB", "ABABABAB", "AB"]
    probes = [*addresses[crowd - 10 :], "BABABA", "AB", "NOTHING ALIKE"]
    matches_df = most_similar(
        frame(
            spark,
            [("city", text) for text in probes] + [("other", addresses[0])],
            "block string, text string",
        ),
        frame(
            spark,
            [("city", text, n) for n, text in enumerate(targets)],
            "block string, text string, target_id int",
        ),
        threshold=0.8,
        capacity=capacity,
    )
    links = list(
        values(matches_df, "block", "text", "target_id", "similarity").elements()
    )

    target_grams = [brute_force.trigrams(text) for text in targets]
    probe_grams = {text: brute_force.trigrams(text) for text in probes}
    scores = {
        text: [brute_force.jaccard(left, right) for right in target_grams]
        for text, left in probe_grams.items()
    }
    assert len({text for _, text, _, _ in links}) == len(links)
    for block, text, target_id, similarity in links:
        assert block == "city" and similarity == scores[text][target_id] >= 0.8
    best_match_count = sum(
        similarity == max(scores[text]) for _, text, _, similarity in links
    )
    assert best_match_count == sum(max(row) >= 0.8 for row in scores.values())


def generate_street_lines(count: int) -> list[str]:
    """Generate synthetic addresses with street names built from a few syllables, so almost no substring is rare."""
    rng = Random(7)
    streets = [
        "".join(rng.choices(["RA", "RI", "LO", "NE", "TA"], k=6))
        for _ in range(count // 10)
    ]
    return [
        f"{rng.randrange(1, 40)} {rng.choice(streets)} AVENUE APT {rng.randrange(9)}"
        for _ in range(count)
    ]


def best_similarities(spark, probes: list[str], targets: list[str]) -> Counter:
    matches_df = most_similar(
        frame(spark, [("city", text) for text in probes], "block string, text string"),
        frame(
            spark,
            [("city", text, n) for n, text in enumerate(targets)],
            "block string, text string, target_id int",
        ),
        threshold=0.8,
    )
    return values(matches_df, "text", "similarity")


def test_most_similar_shuffles_bounded_rows_per_text(spark, tmp_path):
    lines = generate_street_lines(4000)
    with task_metrics(spark, tmp_path / "log") as tasks:
        assert best_similarities(spark, lines[:2000], lines[2000:])
    assert 0 < count_shuffled_rows(tasks) < 12 * len(lines)


@pytest.mark.parametrize("cheap_pairs", [0, 2000])
def test_splitting_oversized_buckets_preserves_best_matches(
    spark, monkeypatch, cheap_pairs
):
    monkeypatch.setattr("porchlight.operators.similarity.CHEAP_PAIRS", cheap_pairs)
    lines = generate_street_lines(900) + [
        f"12 LONG MEADOW ORCHARD BOULEVARD APT {number * 37}" for number in range(300)
    ]
    probes = lines[::3]
    targets = lines[1::3] + lines[2::3]
    trigrams = {text: brute_force.trigrams(text) for text in lines}
    best = {
        text: max(
            brute_force.jaccard(trigrams[text], trigrams[target]) for target in targets
        )
        for text in probes
    }
    assert best_similarities(spark, probes, targets) == Counter(
        item for item in best.items() if item[1] >= 0.8
    )
