"""The account job. Rebuild the table well before an incident; refresh only its statuses during one."""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from porchlight.functions.clock import timestamp_literal
from porchlight.functions.status import NO_UPDATE
from porchlight.kinds import PREMISE, STATUS
from porchlight.operators.numbering import number_rows
from porchlight.plans.accounts import table
from porchlight.plans.accounts.reports import summarize
from porchlight.plans.addresses.cities import (
    filter_by_cities,
    filter_by_city_table,
    to_city_list,
)
from porchlight.plans.addresses.seeds import build_seeds
from porchlight.plans.lookups.dead_letters import LookupDemand, record_dead_letters
from porchlight.plans.lookups.responders import (
    LoggedResponder,
    Responder,
    get_prefetch_tasks,
)
from porchlight.plans.responses.statuses import replace_empty_status_text
from porchlight.session import alongside, run_concurrently
from porchlight.sources.dataset import Dataset
from porchlight.sources.store import Store


@dataclass(frozen=True)
class AccountRules:
    """Options for building and refreshing an account table.

    Attributes:
        null_aware_search: Allow nulls for missing street components in the master table.
        one_row_per_premise: Deduplicate rows by premise.
        clear_before_refresh: Clear the statuses of all cities before a refresh.
        refresh_seed_cities: When refreshing all cities, take the city list from the seed table instead of the accounts.
        no_update_text: Status text for a premise with no notices.
    """

    null_aware_search: bool = False
    one_row_per_premise: bool = False
    clear_before_refresh: bool = True
    refresh_seed_cities: bool = False
    no_update_text: str = NO_UPDATE


EVERY_FINDING = AccountRules()
ONE_PER_PREMISE = AccountRules(
    null_aware_search=True,
    one_row_per_premise=True,
    clear_before_refresh=False,
    refresh_seed_cities=True,
    no_update_text=f"\t{NO_UPDATE}",
)


def run_accounts_job(
    data: Dataset,
    store: Store,
    *,
    rebuild: bool,
    city: str | Sequence[str] = "",
    run_time: datetime | None = None,
    rules: AccountRules = EVERY_FINDING,
    responder: Responder | None = None,
) -> DataFrame:
    """Rebuild or refresh the store's account table, record dead letters and a summary, and return the table.

    Each table is replaced atomically, so an interrupted run is safe to retry.

    Args:
        rebuild: Rediscover all accounts from the master table instead of refreshing the stored ones.
        city: City or cities to process. If empty or all blank, every city is processed.
        run_time: Timestamp for the written rows. Defaults to the current time.
        responder: Source of lookup responses. Defaults to the logs in ``data``.
    """
    start_time = time.monotonic()
    city = to_city_list(city)
    run_time = run_time or datetime.now()
    responder = responder or LoggedResponder(data)
    if rebuild:
        _rebuild(data.addresses, store, responder, city, run_time, rules)
    elif store.accounts.exists():
        _refresh(store, responder, city, run_time, rules)
    else:
        raise FileNotFoundError(
            f"{store.folder} holds no account table to refresh; rebuild it first."
        )

    accounts = store.accounts.read()
    run_metadata = {
        "run_time": timestamp_literal(run_time),
        "mode": lit("rebuild" if rebuild else "refresh"),
    }
    store.run_summaries.upsert(
        summarize(accounts, time.monotonic() - start_time).withColumns(run_metadata)
    )
    return accounts


def _rebuild(
    addresses: DataFrame,
    store: Store,
    responder: Responder,
    city: Sequence[str],
    run_time: datetime,
    rules: AccountRules,
) -> None:
    run_concurrently(
        store.spark,
        lambda: store.seeds.overwrite(
            build_seeds(addresses, run_time, rules.null_aware_search)
        ),
        *get_prefetch_tasks(responder, city),
    )
    seeds = filter_by_cities(store.seeds.read(), city)
    answers = responder.latest(PREMISE, seeds)
    discover = table.discover_once if rules.one_row_per_premise else table.discover
    matches = number_rows(discover(seeds, answers), "object_id")
    statuses = replace_empty_status_text(
        responder.latest(STATUS, matches), rules.no_update_text
    )
    lookup_demands = [
        LookupDemand(PREMISE, seeds, answers, responder.calls(PREMISE)),
        LookupDemand(STATUS, matches, statuses, responder.calls(STATUS)),
    ]
    run_concurrently(
        store.spark,
        lambda: store.accounts.overwrite(
            table.build_account_rows(matches, statuses, run_time)
        ),
        lambda: record_dead_letters(
            store.dead_letters, lookup_demands, start_over=True
        ),
    )


def _refresh(
    store: Store,
    responder: Responder,
    city: Sequence[str],
    run_time: datetime,
    rules: AccountRules,
) -> None:
    def refresh_accounts(accounts: DataFrame) -> DataFrame:
        use_seed_cities = rules.refresh_seed_cities and not city
        selected_accounts = (
            filter_by_city_table(accounts, store.seeds.read())
            if use_seed_cities
            else filter_by_cities(accounts, city)
        )
        statuses = replace_empty_status_text(
            responder.latest(STATUS, selected_accounts), rules.no_update_text
        )
        lookup_demands = [
            LookupDemand(STATUS, selected_accounts, statuses, responder.calls(STATUS))
        ]
        submit(
            lambda: record_dead_letters(
                store.dead_letters, lookup_demands, start_over=False
            )
        )
        if rules.clear_before_refresh:
            accounts = table.clear_statuses(accounts, run_time)
        if rules.one_row_per_premise:
            accounts = table.drop_duplicates(accounts)
        return table.refresh_statuses(accounts, selected_accounts, statuses, run_time)

    if not city:
        responder.prepare(STATUS)
    with alongside(store.spark) as submit:
        store.accounts.update(refresh_accounts)
