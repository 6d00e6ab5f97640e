"""Test the account and per-address jobs on hand-computed cases, including interruptions, reruns and concurrent runs."""

from datetime import datetime

import pytest

from porchlight import cli
from porchlight.functions.status import ADDRESS_ERROR, NO_UPDATE, RETRIEVAL_ERROR
from porchlight.kinds import STATUS
from porchlight.operators import joins
from porchlight.plans.accounts import queries as accounts
from porchlight.plans.accounts.job import (
    EVERY_FINDING,
    ONE_PER_PREMISE,
    run_accounts_job,
)
from porchlight.plans.addresses import queries as addresses
from porchlight.plans.addresses.deliveries import REJECTED_SCHEMA
from porchlight.plans.lookups.responders import LoggedResponder
from porchlight.plans.worklist import queries as worklist
from porchlight.plans.worklist.job import run_address_status
from porchlight.schemas import ACCOUNTS_SCHEMA, MASTER_ADDRESSES_SCHEMA
from porchlight.sources.dataset import Dataset
from tests.support import (
    START,
    account,
    address,
    call,
    notices_body,
    premise,
    premises_body,
    values,
    write_tables,
)

NOW = datetime(2024, 2, 1)
NOTICES = {
    "a": notices_body("a"),
    "b": notices_body("earlier", "b"),
    "empty": notices_body(),
    "partial": notices_body("a", None),
    "error": "{}",
}
# Each street has one address. Values are its candidate premises, expected status and expected match decisions.
STREETS = {
    "First": ([premise("a"), premise("b")], "a", ["checked", "previously_updated"]),
    "Zip": ([premise("a", zip_code="101"), premise("b")], "b", ["no_match", "checked"]),
    "Quiet": ([premise("empty"), premise("b")], "b", ["checked", "checked"]),
    "Recovered": ([premise("error"), premise("b")], "b", ["checked", "checked"]),
    "Broken": (
        [premise("partial"), premise("b")],
        ADDRESS_ERROR,
        ["checked", "previously_updated"],
    ),
    "Unasked": (
        [premise("unlogged"), premise("empty")],
        ADDRESS_ERROR,
        ["checked", "checked"],
    ),
    "Silent": ([premise("empty")], "", ["checked"]),
    "Padded": ([premise("a", city="ALDER ")], "", ["no_match"]),
    "Vacant": ([], "", []),
}


@pytest.fixture
def data(spark, tmp_path):
    search_results = {f"12 {name} ST": items for name, (items, _, _) in STREETS.items()}
    search_results["12 Far ST"] = [premise("b", "BIRCH")]
    folder = write_tables(
        tmp_path / "data",
        addresses=[
            *(address(n, name=name) for n, name in enumerate(STREETS)),
            address(50, name="Far", city="Birch"),
        ],
        premise_responses=[
            call(n, key, premises_body(*items))
            for n, (key, items) in enumerate(search_results.items())
        ],
        status_responses=[
            call(n, *response) for n, response in enumerate(NOTICES.items())
        ],
        account_cache=[
            account(1, "a", "BIRCH"),
            account(2, "a"),
            account(3, "b", "BIRCH"),
            account(5, "empty"),
        ],
    )
    return Dataset(spark, folder)


class InterruptingResponder(LoggedResponder):
    """Responder that interrupts a run at the status lookup."""

    def latest(self, kind, df):
        if kind is STATUS:
            raise InterruptedError
        return super().latest(kind, df)


def test_first_match_with_message_determines_status(spark, data):
    statuses = dict(
        values(
            worklist.address_status(spark, data.folder), "street_name", "status"
        ).keys()
    )
    assert statuses == {name: status for name, (_, status, _) in STREETS.items()} | {
        "Far": "b"
    }

    audit_rows = sorted(
        values(
            worklist.match_audit(spark, data.folder), "address_id", "pos", "decision"
        )
    )
    for i, (_, _, decisions) in enumerate(STREETS.values()):
        assert [
            decision for address_id, _, decision in audit_rows if address_id == i
        ] == decisions


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (
            EVERY_FINDING,
            {(1, "a", NOW), (2, "a", NOW), (3, None, NOW), (5, NO_UPDATE, NOW)},
        ),
        (
            ONE_PER_PREMISE,
            {(1, "a", NOW), (3, "old", START), (5, f"\t{NO_UPDATE}", NOW)},
        ),
    ],
)
def test_single_city_refresh(data, store, rules, expected):
    store.accounts.create(data.account_cache)
    refreshed_df = run_accounts_job(
        data, store, rebuild=False, city="alder ", run_time=NOW, rules=rules
    )
    assert set(values(refreshed_df, "object_id", "status", "changed_at")) == expected


def test_city_over_broadcast_limit_produces_same_accounts(data, store, monkeypatch):
    broadcast_df = run_accounts_job(
        data, store, rebuild=True, city="Alder", run_time=NOW
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    no_broadcast_df = run_accounts_job(
        data, store, rebuild=True, city="Alder", run_time=NOW
    )
    assert values(no_broadcast_df.drop("object_id")) == values(
        broadcast_df.drop("object_id")
    )


def test_master_table_can_be_overridden(spark, data, store):
    overridden_data = Dataset(
        spark, data.folder, master=data.addresses.filter("city = 'Birch'")
    )
    assert values(
        run_accounts_job(overridden_data, store, rebuild=True), "premise_id", "city"
    ) == {("b", "BIRCH"): 1}


@pytest.mark.parametrize("rebuild", [True, False])
def test_interrupted_account_run_changes_nothing_and_reruns_are_idempotent(
    data, store, rebuild
):
    original_rows = values(store.accounts.create(data.account_cache).read())
    with pytest.raises(InterruptedError):
        run_accounts_job(
            data,
            store,
            rebuild=rebuild,
            run_time=NOW,
            responder=InterruptingResponder(data),
        )
    assert values(store.accounts.read()) == original_rows

    first_df, second_df = (
        run_accounts_job(data, store, rebuild=rebuild, run_time=NOW).drop("object_id")
        for _ in range(2)
    )
    assert values(first_df) == values(second_df)
    assert values(store.run_summaries.read(), "records") == {(14 if rebuild else 4,): 1}


def test_refresh_requires_existing_table(data, store):
    with pytest.raises(FileNotFoundError, match="rebuild"):
        run_accounts_job(data, store, rebuild=False)
    with pytest.raises(FileNotFoundError, match="rebuild"):
        run_address_status(data, store, rebuild=False)


def test_dead_letter_is_retained_until_lookup_succeeds(spark, data, store, tmp_path):
    accounts_df = run_accounts_job(data, store, rebuild=True)
    assert ("unlogged", RETRIEVAL_ERROR) in values(accounts_df, "premise_id", "status")
    run_accounts_job(data, store, rebuild=False, city="Birch")
    assert values(store.dead_letters.read()) == {("status", "unlogged", 1, 0, None): 1}

    successful_calls = [
        call(response_id, key, "{}")
        for response_id, key in enumerate([*NOTICES, "unlogged"])
    ]
    updated_folder = write_tables(tmp_path / "later", status_responses=successful_calls)
    run_accounts_job(Dataset(spark, updated_folder), store, rebuild=False)
    assert store.dead_letters.read().isEmpty()


def test_account_append_is_idempotent(spark, data, store):
    first_ids, second_ids = (
        values(accounts.account_append(spark, data.folder, store.folder), "object_id")
        for _ in range(2)
    )
    assert (
        first_ids
        == second_ids
        == {(object_id,): 1 for object_id in [1, 2, 3, *range(5, 20)]}
    )


def test_init_for_rebuild_truncates_account_table(spark, data, store):
    tables = (
        accounts.account_table_init(spark, data.folder, store.folder, rebuild)
        for rebuild in (False, True, False)
    )
    assert [table.count() for table in tables] == [4, 0, 0]


def test_interrupted_address_run_resumes_from_stored_table(spark, data, store):
    with pytest.raises(InterruptedError):
        run_address_status(
            data,
            store,
            rebuild=True,
            run_time=NOW,
            responder=InterruptingResponder(data),
        )
    assert values(store.seeds.read(), "status") == {("",): 10}
    resumed_df = run_address_status(data, store, rebuild=False, run_time=NOW)
    assert values(resumed_df) == values(worklist.address_status(spark, data.folder))


def test_concurrent_runs_do_not_lose_status_updates(spark, data, store):
    addresses.seed_table_overwrite(spark, data.folder, store.folder)
    pending_city_groups = [["Birch"]]

    class ConcurrentRunResponder(LoggedResponder):
        def latest(self, kind, df):
            if kind is STATUS and pending_city_groups:
                run_address_status(
                    data,
                    store,
                    rebuild=False,
                    cities=pending_city_groups.pop(),
                    run_time=NOW,
                )
            return super().latest(kind, df)

    result_df = run_address_status(
        data,
        store,
        rebuild=False,
        cities=["Alder"],
        run_time=NOW,
        responder=ConcurrentRunResponder(data),
    )
    assert values(result_df) == values(worklist.address_status(spark, data.folder))


def test_address_file_merge_is_idempotent(spark, awkward_dir, store):
    assert ("inserted",) in values(
        addresses.address_file_merge(spark, awkward_dir, store.folder), "action"
    )
    merged_rows = values(store.addresses.read())
    assert ("inserted",) not in values(
        addresses.address_file_merge(spark, awkward_dir, store.folder), "action"
    )
    assert values(store.addresses.read()) == merged_rows
    reasons = values(
        store.table("rejected_lines", REJECTED_SCHEMA)
        .read()
        .filter("file_name IS NOT NULL"),
        "reject_reason",
    )
    assert set(reasons) == {("malformed",), ("too_long",), ("bad_coordinate",)}


def test_cli_commands(spark, data, store, tmp_path, capsys):
    cli.main(
        [
            "accounts",
            data.folder,
            store.folder,
            "--rebuild",
            "--city",
            "birch",
            "--one-per-premise",
        ]
    )
    cli.main(
        [
            "addresses",
            data.folder,
            store.folder,
            "--city",
            "Birch",
            "--run-time",
            "2024-02-01",
        ]
    )
    assert values(store.accounts.read(), "premise_id", "status") == {("b", "b"): 1}
    assert values(
        store.seeds.read().filter("status != ''"), "street_name", "changed_at"
    ) == {("Far", NOW): 1}

    cli.main(["query", "account_count", data.folder, "--save", str(tmp_path / "count")])
    assert spark.read.parquet(str(tmp_path / "count")).first().records == 4
    cli.main(["list"])
    assert "account_rebuild " in capsys.readouterr().out


def test_cli_blank_city_selects_all_cities(data, store):
    for command, table in (("accounts", store.accounts), ("addresses", store.seeds)):
        base_args = [command, data.folder, store.folder, "--run-time", "2024-02-01"]
        cli.main([*base_args, "--rebuild"])
        unfiltered_rows = values(table.read().drop("object_id"))
        for options in (["--rebuild", "--city", ""], ["--city", " "]):
            cli.main([*base_args, *options])
            assert values(table.read().drop("object_id")) == unfiltered_rows


def test_resume_writes_only_changed_rows(spark, data, store):
    run_address_status(data, store, rebuild=True, cities=["Alder"])
    run_address_status(data, store, rebuild=False)
    _, patch_folder = store.seeds.folders_in_use()
    assert values(spark.read.parquet(patch_folder), "street_name", "status") == {
        ("Far", "b"): 1
    }
