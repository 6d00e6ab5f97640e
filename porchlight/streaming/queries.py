"""Entry points that backfill a streaming job from the stored input tables and return its final result.

Each table is replayed in ``deliveries`` batches, with logs ordered by ``logged_at``. The job stops after each batch
and restarts from its checkpoint in ``output``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from porchlight.functions.clock import to_micros
from porchlight.kinds import KINDS, PREMISE, STATUS, LookupKind
from porchlight.plans.defaults import RUN_TIME
from porchlight.plans.responses.premises import get_latest_answers
from porchlight.plans.responses.statuses import get_latest_statuses
from porchlight.session import session_for_row_count
from porchlight.sources.dataset import Dataset
from porchlight.sources.store import Store
from porchlight.streaming.accounts import (
    discover_accounts,
    maintain_premise_directory,
    refresh_accounts,
)
from porchlight.streaming.addresses import resolve_incoming_addresses
from porchlight.streaming.alerts import alert_on_changes
from porchlight.streaming.archive import archive_responses
from porchlight.streaming.board import maintain_outage_board
from porchlight.streaming.failures import monitor_failure_rate, monitor_retry_loops
from porchlight.streaming.replay import Replay, backfill

DEFAULT_REPLAY_BATCHES = 3


def _open_dataset_and_store(
    spark: SparkSession, data_dir: str, output: str | None, *tables: str
) -> tuple[Dataset, Store]:
    """Open the input dataset and the store in a session whose parallelism is sized for the given tables."""
    row_count = sum(Dataset(spark, data_dir).table(name).count() for name in tables)
    spark = session_for_row_count(spark, row_count)
    return Dataset(spark, data_dir), Store.open(spark, output)


def _replay_log(
    data: Dataset, kind: LookupKind, store: Store, deliveries: int
) -> Replay:
    return Replay(
        data.log(kind),
        to_micros("logged_at"),
        f"{store.folder}/replays/{kind.log_table}",
        deliveries,
    )


def stream_status_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Update the cached accounts as status responses arrive."""
    data, store = _open_dataset_and_store(
        spark, data_dir, output, STATUS.log_table, "account_cache"
    )
    store.accounts.create(data.account_cache)
    statuses = _replay_log(data, STATUS, store, deliveries)
    return backfill(refresh_accounts(statuses.stream, store), statuses)


def stream_address_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Resolve each worklist address as it arrives, exactly once across restarts."""
    data, store = _open_dataset_and_store(
        spark, data_dir, output, "address_worklist", PREMISE.log_table, STATUS.log_table
    )
    worklist = Replay(
        data.worklist,
        col("object_id"),
        f"{store.folder}/replays/address_worklist",
        deliveries,
    )
    answers = get_latest_answers(data.log(PREMISE))
    statuses = get_latest_statuses(data.raw_log(STATUS))
    return backfill(
        resolve_incoming_addresses(worklist.stream, answers, statuses, store, run_time),
        worklist,
    )


def stream_account_discovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Incrementally build a deduplicated premise table from search responses during a long discovery run."""
    data, store = _open_dataset_and_store(
        spark, data_dir, output, PREMISE.log_table, "addresses"
    )
    searches = _replay_log(data, PREMISE, store, deliveries)
    return backfill(discover_accounts(searches.stream, data.addresses, store), searches)


def stream_premise_directory(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Merge search and status responses into a live premise directory, regardless of arrival order."""
    data, store = _open_dataset_and_store(
        spark, data_dir, output, PREMISE.log_table, STATUS.log_table
    )
    searches, statuses = (_replay_log(data, kind, store, deliveries) for kind in KINDS)
    return backfill(
        maintain_premise_directory(searches.stream, statuses.stream, store),
        searches,
        statuses,
    )


def stream_status_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Alert whenever a premise's notice changes, correcting earlier alerts when late responses arrive."""
    data, store = _open_dataset_and_store(spark, data_dir, output, STATUS.log_table)
    statuses = _replay_log(data, STATUS, store, deliveries)
    return backfill(alert_on_changes(statuses.stream, store), statuses)


def stream_city_outage_board(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Maintain a live per-city count of premises without power, decrementing it as power is restored."""
    data, store = _open_dataset_and_store(
        spark, data_dir, output, STATUS.log_table, "account_cache"
    )
    statuses = _replay_log(data, STATUS, store, deliveries)
    return backfill(
        maintain_outage_board(statuses.stream, data.account_cache, store), statuses
    )


def stream_lookup_error_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Monitor the status lookup failure rate over a one-hour sliding window to detect congestion or blocking."""
    data, store = _open_dataset_and_store(spark, data_dir, output, STATUS.log_table)
    statuses = _replay_log(data, STATUS, store, deliveries)
    return backfill(monitor_failure_rate(statuses.stream, store), statuses)


def stream_failure_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Detect lookups that are stuck in a retry loop: bursts of failed calls for the same premise."""
    data, store = _open_dataset_and_store(spark, data_dir, output, STATUS.log_table)
    statuses = _replay_log(data, STATUS, store, deliveries)
    return backfill(monitor_retry_loops(statuses.stream, store), statuses)


def stream_response_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Archive every raw response exactly once in daily partitions, quarantining invalid bodies."""
    data, store = _open_dataset_and_store(
        spark, data_dir, output, PREMISE.log_table, STATUS.log_table
    )
    searches, statuses = (_replay_log(data, kind, store, deliveries) for kind in KINDS)
    return backfill(
        archive_responses(searches.stream, statuses.stream, store), searches, statuses
    )
