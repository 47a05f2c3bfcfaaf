"""Track each policy's latest record and label in keyed streaming state.

A policy event has a ``side`` (0 for a record, 1 for a label), a timestamp ``at`` and tie-breaker
``number`` for ordering, and a ``content`` payload. This module is pickled by value for the
executors, so it imports nothing from the package.
"""

import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Accessing a state entry costs a millisecond, so IDs that differ only in their last two characters
# share a state key. With sequential IDs, that is 100 policies per key regardless of the total.
_STATE_KEY_EXPR = "left(policy_id, length(policy_id) - 2)"
_CHANGE_SCHEMA = "record string, label string, sign bigint"

# Sentinel that sorts before any real event.
_INITIAL_STATE = [-(2**63), -(2**63), None]


def state_changes(events: DataFrame) -> DataFrame:
    """Emit a policy's ``record`` and ``label`` before and after each change.

    The old row has ``sign`` -1 and the new row 1. A batch only accesses state keys it has events for.
    """
    latest_events = events.mapInArrow(_keep_latest_in_batch, events.schema).withColumn(
        "entry", F.expr(_STATE_KEY_EXPR)
    )
    return latest_events.groupBy("entry").applyInPandasWithState(
        _update_state,
        _CHANGE_SCHEMA,
        "policies string",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _keep_latest_in_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest event per policy and side in each Arrow batch to limit skew from hot keys."""
    for batch in batches:
        sorted_batch = batch.sort_by([("at", "descending"), ("number", "descending")])
        policy_indices = (
            sorted_batch["policy_id"].dictionary_encode().indices.to_numpy()
        )
        dedup_keys = 2 * policy_indices + sorted_batch["side"].to_numpy()
        yield sorted_batch.take(np.unique(dedup_keys, return_index=True)[1])


def _update_state(
    _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    state_by_policy = json.loads(state.get[0]) if state.exists else {}
    changes = []
    for pdf in frames:
        for policy_id, side, *event, _ in pdf.to_numpy().tolist():
            policy_state = state_by_policy.setdefault(
                policy_id, [_INITIAL_STATE, _INITIAL_STATE]
            )
            if event > policy_state[side]:
                changes += _to_change_rows(policy_state, -1)
                policy_state[side] = event
                changes += _to_change_rows(policy_state, 1)
    state.update((json.dumps(state_by_policy),))
    if changes:
        yield pd.DataFrame(changes, columns=["record", "label", "sign"])


def _to_change_rows(policy_state: list, sign: int) -> list[tuple]:
    (*_, record), (*_, label) = policy_state
    return [] if record is None else [(record, label, sign)]
