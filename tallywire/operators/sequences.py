"""Skew-tolerant operations on ordered events that avoid processing a whole key in one task.

Events are range-partitioned by key and time, which splits a hot key into consecutive, evenly sized
blocks. Each block is scanned independently, then linked to the next using one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.frames import aggregate, extend, project
from tallywire.session import materialize

_BLOCK_KEY = ("_hash", "_block", "_key")


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Range-partition rows into blocks. Boundaries are sampled, so materialize dependent results before reusing them."""
    keyed_df = extend(
        df, _key=f"struct({', '.join(keys)})", _hash=f"xxhash64({', '.join(keys)})"
    ).drop(*keys)
    return extend(
        keyed_df.repartitionByRange("_hash", *order), _block="spark_partition_id()"
    )


def build_episodes(events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group each key's events into episodes, ordered by ``event_time`` and ``event_id``.

    A ``raising`` event opens an episode or adds an occurrence to the open one. Any other event closes the
    open episode, if there is one. The result has one row per episode: the keys, ``episode_no``,
    ``first_event_id``, ``open_time``, ``change_time``, ``closure_time`` and ``occurrence``.
    """
    block_window = f"PARTITION BY {', '.join(_BLOCK_KEY)} ORDER BY event_time, event_id"
    blocks_df = _assign_blocks(
        events_df.select(*keys, "event_time", "event_id", "raising"),
        keys,
        "event_time",
        "event_id",
    )
    flagged_df = extend(
        blocks_df, opens=f"raising AND NOT lag(raising, 1, FALSE) OVER ({block_window})"
    )
    numbered_df = extend(
        flagged_df,
        piece=f"count_if(opens) OVER ({block_window} ROWS UNBOUNDED PRECEDING)",
    )
    partial_episodes_df = materialize(
        aggregate(
            numbered_df,
            [*_BLOCK_KEY, "piece"],
            first_event_id="min(event_id) FILTER (WHERE opens)",
            open_time="min(event_time) FILTER (WHERE raising)",
            change_time="max(event_time) FILTER (WHERE raising)",
            closure_time="min(event_time) FILTER (WHERE NOT raising)",
            occurrence="count_if(raising)",
        )
    )
    linked_df = extend(
        partial_episodes_df.join(
            _compute_episode_offsets(partial_episodes_df), list(_BLOCK_KEY)
        ),
        episode_no="CAST(piece_offset + piece AS INT)",
    )
    episodes_df = aggregate(
        linked_df.where("episode_no > 0"),
        ["_key", "episode_no"],
        first_event_id="min_by(first_event_id, _block)",
        open_time="min(open_time)",
        change_time="max(change_time)",
        closure_time="min(closure_time)",
        occurrence="sum(occurrence)",
    )
    return episodes_df.select("_key.*", *episodes_df.columns[1:])


def _compute_episode_offsets(partial_episodes_df: DataFrame) -> DataFrame:
    """Compute the offset that converts each block's local ``piece`` numbers to episode numbers.

    Piece 0 contains the clear events before a block's first raise, so it belongs to the previous episode.
    So does piece 1 if there are no such clears and the previous block ended with an open episode.
    """
    summaries_df = aggregate(
        partial_episodes_df,
        _BLOCK_KEY,
        opened="max(piece)",
        starts_raising="min(piece) = 1",
        ends_open="max_by(closure_time IS NULL, piece)",
    )
    key_window = "PARTITION BY _hash, _key ORDER BY _block"
    linked_df = extend(
        summaries_df,
        continues=f"CAST(starts_raising AND lag(ends_open, 1, FALSE) OVER ({key_window}) AS INT)",
    )
    return project(
        linked_df,
        *_BLOCK_KEY,
        piece_offset=f"sum(opened - continues) OVER ({key_window}) - opened",
    )


def find_next_event(
    probes_df: DataFrame, events_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match each probe to the first event with the same key at or after its ``from_time`` (a forward as-of join).

    Key matching is null-safe. Events are ordered by ``event_time`` and ``event_id``, and timestamps must not
    be null. The result has the ``probe_id`` and the event's non-key columns. Probes and events are never
    joined pairwise, so the cost stays linear in the number of rows per key.
    """
    event_columns = [name for name in events_df.columns if name not in keys]
    timeline_df = project(
        probes_df, *keys, at="from_time", is_probe="TRUE", id="probe_id"
    ).unionByName(
        project(
            events_df,
            *keys,
            at="event_time",
            is_probe="FALSE",
            id="event_id",
            event=f"struct({', '.join(event_columns)})",
        ),
        allowMissingColumns=True,
    )
    descending_window = (
        f"PARTITION BY {', '.join(_BLOCK_KEY)} ORDER BY at DESC, is_probe, id DESC"
    )
    backfilled_df = extend(
        _assign_blocks(timeline_df, keys, F.desc("at"), "is_probe", F.desc("id")),
        event=f"last(event, TRUE) OVER ({descending_window} ROWS UNBOUNDED PRECEDING)",
        ends_block=f"lead(at) OVER ({descending_window}) IS NULL",
    )
    backfilled_df = materialize(backfilled_df.where("is_probe OR ends_block"))
    later_blocks_window = "PARTITION BY _hash, _key ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    later_events_df = project(
        backfilled_df.where("ends_block"),
        *_BLOCK_KEY,
        later=f"last(event, TRUE) OVER ({later_blocks_window})",
    )
    joined_df = backfilled_df.where("is_probe").join(
        later_events_df.where("later IS NOT NULL"), list(_BLOCK_KEY), "left"
    )
    matches_df = project(
        joined_df, probe_id="id", event="coalesce(event, later)"
    ).where("event IS NOT NULL")
    return matches_df.select("probe_id", "event.*")
