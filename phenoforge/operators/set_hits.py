"""Which concept sets each person has events in, and when.

An event often lies in very many sets, so events matched with sets are far more rows than events. They are therefore
never shuffled or hashed one by one: an event travels to its person's task with the numbers of its sets in one list, and
the task sums up some thousand events at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoforge.session import sized_lookup

# Events and matches of events with sets that are summed up at once, unless a single person has more.
MATCHES_AT_ONCE = 1_000_000


def with_set_numbers(events: DataFrame, sets: DataFrame) -> DataFrame:
    """The events on a concept of ``sets(domain, concept_id, set_number)``, each with the list ``set_numbers``."""
    numbers, _ = sized_lookup(sets.groupBy("domain", "concept_id").agg(F.collect_set(F.col("set_number").cast("int")).alias("set_numbers")))
    return events.join(numbers, ["domain", "concept_id"])


def hits_by_person(events: DataFrame, schema: str, finish: Callable[..., pa.RecordBatch], about: tuple[str, ...] = ()) -> DataFrame:
    """What ``finish`` makes of the persons' hits: one hit for each person and set with an event.

    ``events`` has ``person_id, event_date, set_numbers`` without nulls and the numbers ``about`` the person. ``finish``
    gets arrays with a value for each hit, ordered by person and set: the person, the set, the first and last day since 1970, how
    many days, and the values ``about`` the person as doubles (NaN for null). All hits of a person come in one call.
    """
    columns = events.select("person_id", F.unix_date("event_date"), "set_numbers", *(F.col(c).cast("double") for c in about))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in whole_persons(batches):
            yield finish(*hits(*piece))

    return columns.repartition("person_id").sortWithinPartitions("person_id").mapInArrow(summed, schema)


def whole_persons(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Events ordered by person, in pieces with all events of their persons: all sets in one array, then for each event
    its number of sets, person, day and the values about the person."""
    kept: list[list[np.ndarray]] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        person, day, lists, *about = batch.columns
        sizes = np.diff(lists.offsets.to_numpy())
        kept.append([lists.flatten().to_numpy(), sizes, person.to_numpy(), day.to_numpy(), *(c.to_numpy(zero_copy_only=False) for c in about)])
        size += len(sizes) + len(kept[-1][0])
        if size < MATCHES_AT_ONCE or kept[0][2][0] == kept[-1][2][-1]:
            continue
        numbers, *each = (np.concatenate(c) for c in zip(*kept, strict=True))
        last = np.searchsorted(each[1], each[1][-1])
        before = each[0][:last].sum()
        yield [numbers[:before], *(c[:last] for c in each)]
        kept = [[numbers[before:], *(c[last:] for c in each)]]
        size = len(each[0]) - last + len(numbers) - before
    if kept:
        yield [np.concatenate(c) for c in zip(*kept, strict=True)]


def hits(numbers: np.ndarray, sizes: np.ndarray, person: np.ndarray, day: np.ndarray, *about: np.ndarray) -> list[np.ndarray]:
    """The arrays that :func:`hits_by_person` hands on, for whole persons."""
    persons, first_event, rank = np.unique(person, return_index=True, return_inverse=True)
    days, when = np.unique(day, return_inverse=True)
    # One whole number stands for person, set and day, so that plain sorting orders by all three.
    width = int(numbers.max()) + 1
    matches = (np.repeat(rank, sizes) * width + numbers) * len(days) + np.repeat(when, sizes)
    matches.sort()
    matches = matches[np.append(True, matches[1:] != matches[:-1])]
    hit, when = np.divmod(matches, len(days))
    starts = np.flatnonzero(np.append(True, hit[1:] != hit[:-1]))
    ends = np.append(starts[1:], len(hit))
    owner, number = np.divmod(hit[starts], width)
    return [persons[owner], number, days[when[starts]], days[when[ends - 1]], ends - starts, *(c[first_event][owner] for c in about)]
