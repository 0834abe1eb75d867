"""Directory layout of a table's loads: ``shelf=K/load=NUMBER-NAME``.

Each ``shelf`` partition holds a few dozen loads, numbered in write order. A writer lists the whole
table once and then only the latest partition. Consecutive loads can be compacted into one merged
load that supersedes them, and readers skip the partitions it covers. This keeps reads and writes
from slowing down as micro-batches accumulate.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

from ticketgrid.sources.files import (
    exists,
    get_folder_size,
    is_write_complete,
    glob_paths,
)

SHELF_SIZE = 32
# Compaction interval in loads, and the minimum number of loads to merge when available.
MERGE_WIDTH = 8

# Reserved prefix: caller-supplied load names cannot start with it.
_MERGED = "~merged."


class Load(NamedTuple):
    """A single load directory of a table."""

    number: int
    name: str
    path: str

    @property
    def is_merged(self) -> bool:
        """Whether this load supersedes all loads from `first` through its own number."""
        return self.name.startswith(_MERGED)

    @property
    def first(self) -> int:
        """The number of the earliest load whose rows this load contains."""
        return int(self.name.split(".")[1]) if self.is_merged else self.number


def _parse_load_path(path: str) -> Load:
    path = path.removesuffix("/_SUCCESS")
    number, _, name = path.rpartition("/load=")[2].partition("-")
    return Load(int(number), name, path)


class LoadStore:
    """Lists and allocates the load directories of one table."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark, self._table = spark, table_path
        self._newest_seen = 0

    def _list(self, partition: int | str, pattern: str = "*") -> list[Load]:
        path_glob = f"{self._table}/shelf={partition}/load={'?' * 10}-{pattern}"
        loads = map(_parse_load_path, glob_paths(self._spark, path_glob))
        return sorted(
            loads,
            key=lambda load: (load.number, load.is_merged, -load.first, load.name),
        )

    def _newest_shelf(self) -> int:
        partition = self._newest_seen
        while exists(self._spark, f"{self._table}/shelf={partition + 1}"):
            partition += 1
        self._newest_seen = partition
        return partition

    def _place(self, number: int, name: str) -> Load:
        path = f"{self._table}/shelf={number // SHELF_SIZE}/load={number:010d}-{name}"
        return Load(number, name, path)

    @cached_property
    def _tries(self) -> dict[str, dict[int, Load]]:
        attempts = defaultdict(dict)
        for load in self._list("*"):
            attempts[load.name][load.number] = load
        return attempts

    def tries(self, name: str) -> list[Load]:
        """Return all write attempts for a load name, including incomplete ones."""
        recent = {load.number: load for load in self._list(self._newest_shelf(), name)}
        return list((self._tries.get(name, {}) | recent).values())

    def complete(self, pattern: str) -> list[Load]:
        """Return the completed loads that match an exact name or a ``*`` glob pattern."""
        if "*" in pattern:
            return self._list("*", f"{pattern}/_SUCCESS")
        return [
            load
            for load in self.tries(pattern)
            if is_write_complete(self._spark, load.path)
        ]

    def next_number(self) -> int:
        """Return the sequence number after that of the most recently started load."""
        partition = self._newest_shelf()
        return max(
            (load.number + 1 for load in self._list(partition)),
            default=partition * SHELF_SIZE,
        )

    def begin(self, name: str) -> Load | None:
        """Allocate a new load, or return ``None`` if one with this name is already complete."""
        if not re.fullmatch(r"[\w.-]+", name, re.ASCII):
            raise ValueError(
                f"a load is named with letters, digits and '._-', not {name!r}"
            )
        if self.complete(name):
            return None
        load = self._place(self.next_number(), name)
        self._tries[name][load.number] = load
        return load

    def begin_merged(self, loads: Sequence[Load]) -> Load:
        """Allocate the merged load that will supersede the given consecutive `live` loads."""
        return self._place(
            loads[-1].number, f"{_MERGED}{loads[0].first}.{uuid.uuid4().hex}"
        )

    def live(self, below: int | None = None) -> list[Load]:
        """Return the minimal ordered list of completed loads that covers the table.

        If given, `below` is an exclusive upper bound on the load number.
        """
        partition, live_loads = self._newest_shelf(), []
        below = (partition + 1) * SHELF_SIZE if below is None else below
        while (partition := min(partition, (below - 1) // SHELF_SIZE)) >= 0:
            for load in reversed(self._list(partition, "*/_SUCCESS")):
                if load.number < below:
                    live_loads.append(load)
                    below = load.first if load.is_merged else below
            partition -= 1
        return live_loads[::-1]

    def due_for_merging(self, new_load: Load) -> list[Load]:
        """Return the consecutive loads to compact after writing `new_load` (usually none).

        Beyond `MERGE_WIDTH` loads, an earlier load is included only once the selected loads total
        half its size. This keeps both write amplification and the number of live loads logarithmic
        in the table size.
        """
        if new_load.number % MERGE_WIDTH or not new_load.number:
            return []
        live_loads = self.live(below=new_load.number)
        # A concurrent writer may still complete a load, so a merged range must not span it.
        partitions = {load.number // SHELF_SIZE for load in [*live_loads, new_load]}
        started = (
            load
            for partition in partitions
            for load in self._list(partition)
            if not load.is_merged
        )
        incomplete_numbers = [
            load.number
            for load in started
            if load.number < new_load.number
            and load not in live_loads
            and not any(
                other.is_merged and other.first <= load.number <= other.number
                for other in live_loads
            )
            and not self.complete(load.name)
        ]
        candidates = [
            load
            for load in live_loads
            if load.first > max(incomplete_numbers, default=-1)
        ]
        selected, total_bytes = [], 0
        for load in reversed(candidates):
            load_bytes = get_folder_size(self._spark, load.path)
            if (
                len(selected) >= MERGE_WIDTH
                and load_bytes > 2 * total_bytes
                and load.number < selected[0].first
            ):
                break
            selected = [load, *selected]
            total_bytes = total_bytes + load_bytes
        return selected if len(selected) > 1 else []
