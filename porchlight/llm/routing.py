"""Route sorted 64-bit keys to their shards, and the shards' replies back to the senders, as packed messages.

A message holds a run of keys and optional value columns to sum per key. A reply holds arrays aligned with the original
message, so it omits the keys. With all-to-all routing, messages would get smaller as the data grows. Above a fixed
shard count they therefore pass through relays. Each relay merges the messages from a subset of senders for one *zone*
(a contiguous range of shards) and repartitions them into smaller zones.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from porchlight.llm.packing import delta_encode, pack, unpack

MESSAGE_SCHEMA = "zone long, sender long, payload binary"


@dataclass(frozen=True)
class ShardRouter:
    """Routes keys to shards by partitioning the key space into equal ranges.

    Attributes:
        fan_out: Maximum number of messages written by one sender or relay.
        copies: Number of tasks that each shard's senders are split across.
    """

    shards: int
    fan_out: int
    copies: int = 1

    @property
    def spans(self) -> list[int]:
        """Number of shards per zone at each hop. At the final hop, each zone is a single shard."""
        n_hops = max(1, math.ceil(math.log(self.shards, self.fan_out)))
        return [
            math.ceil(self.shards ** (1 / n_hops)) ** hop
            for hop in reversed(range(n_hops))
        ]

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each key."""
        return ((keys >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)).view(
            np.int64
        )

    def send(
        self,
        sender: int,
        keys: np.ndarray,
        columns: Sequence[np.ndarray] = (),
        hop: int = 0,
    ) -> pa.Table:
        """Partition sorted, distinct keys and their value columns into one message per zone."""
        zones = self.shard_of(keys) // self.spans[hop]
        starts = np.flatnonzero(np.diff(zones, prepend=-1))
        runs = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
        payloads = [
            pack(delta_encode(keys[run]), *(column[run] for column in columns))
            for run in runs
        ]
        return _table(zones[starts], [sender] * len(runs), payloads)

    def deliver(
        self,
        messages: DataFrame,
        materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> list[DataFrame]:
        """Return the messages received at each hop, ending at the shards. ``zone`` and ``copy`` identify the receiver.

        Relays reread their input to route replies back, so ``materialize`` should persist it if replies are expected.
        """
        hop_inputs = []
        for hop, zone_size in enumerate(self.spans):
            if hop_inputs:
                hop_inputs[-1] = materialize(hop_inputs[-1])
                messages = (
                    hop_inputs[-1]
                    .groupBy("zone", "copy")
                    .applyInArrow(self._relay(hop), MESSAGE_SCHEMA)
                )
            hop_inputs.append(
                messages.withColumn(
                    "copy", pmod(xxhash64("sender"), zone_size * self.copies)
                )
            )
        return hop_inputs

    def bring_back(
        self, replies: DataFrame, hop_inputs: Sequence[DataFrame]
    ) -> DataFrame:
        """Route the shards' replies back to the original senders, using the ``hop_inputs`` returned by ``deliver``."""
        for relay_input in reversed(hop_inputs[:-1]):
            keyed_replies = replies.selectExpr(
                f"zone div {self.spans[-2]} AS outer_zone", "sender", "zone", "payload"
            )
            cogrouped = relay_input.groupBy("zone", "copy").cogroup(
                keyed_replies.groupBy("outer_zone", "sender")
            )
            replies = cogrouped.applyInArrow(_relay_replies, MESSAGE_SCHEMA)
        return replies

    def _relay(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        def forward(received: pa.Table) -> pa.Table:
            inbox = Inbox(received)
            return self.send(received["copy"][0].as_py(), inbox.keys, inbox.sums, hop)

        return forward


class Inbox:
    """One receiver's messages, aggregated by key.

    Attributes:
        keys: Sorted distinct keys.
        sums: Per-key totals for each value column.
    """

    def __init__(self, received: pa.Table):
        self._received = received.sort_by("sender")
        key_deltas, *columns = zip(*unpack_payloads(self._received))
        all_keys = np.concatenate([np.cumsum(run) for run in key_deltas])
        self.keys, self._first, self._places = np.unique(
            all_keys, return_index=True, return_inverse=True
        )
        self.sums = [
            np.bincount(self._places, np.concatenate(column)) for column in columns
        ]
        self._bounds = np.cumsum([len(run) for run in key_deltas])[:-1]

    def reply(self, columns: Sequence[np.ndarray]) -> pa.Table:
        """Reply to each sender with the values for its keys. Boolean flags are set only for a key's first sender."""
        is_first = np.zeros(len(self._places), bool)
        is_first[self._first] = True
        expanded = (
            col[self._places] & is_first if col.dtype == bool else col[self._places]
            for col in columns
        )
        return build_replies(
            self._received,
            [
                pack(*arrays)
                for arrays in zip(*(np.split(col, self._bounds) for col in expanded))
            ],
        )


def build_replies(received: pa.Table, payloads: list[bytes]) -> pa.Table:
    """Build a table with one reply per received message."""
    return _table(received["zone"].to_numpy(), received["sender"].to_numpy(), payloads)


def unpack_payloads(messages: pa.Table) -> list[list[np.ndarray]]:
    """Deserialize each row's ``payload`` into a list of arrays."""
    return [unpack(payload.as_py()) for payload in messages["payload"]]


def concat_replies(replies: pa.Table, *order_by: str) -> list[np.ndarray]:
    """Concatenate the replies to one sender into arrays aligned with that sender's keys."""
    sorted_replies = replies.sort_by([(name, "ascending") for name in order_by])
    return [np.concatenate(column) for column in zip(*unpack_payloads(sorted_replies))]


def _relay_replies(received: pa.Table, answers: pa.Table) -> pa.Table:
    return Inbox(received).reply(concat_replies(answers, "zone"))


def _table(
    zones: Sequence[int], senders: Sequence[int], payloads: list[bytes]
) -> pa.Table:
    columns = [
        pa.array(zones, pa.int64()),
        pa.array(senders, pa.int64()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, names=["zone", "sender", "payload"])
