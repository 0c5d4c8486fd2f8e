"""Fault injection for crash recovery tests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from cartwheel.sources.keyed_tables import KeyedTable
from cartwheel.sources.tables import Table
from cartwheel.sources.warehouse import Warehouse

_CRASH_MESSAGE = "made-up crash"


@dataclass(frozen=True)
class CrashingWarehouse(Warehouse):
    """A warehouse that can inject a crash after each stage, commit, append or replace step."""

    armed: list[bool] = field(default_factory=list)
    passed: set[tuple] = field(default_factory=set)

    def table(self, layer: str, name: str) -> Table:
        table = super().table(layer, name)
        self._crash_after(table, "append", lambda df, batch: batch)
        self._crash_after(table, "replace", lambda df: len(self.armed))
        return table

    def keyed(self, *args) -> KeyedTable:
        table = super().keyed(*args)
        for method_name in ("_note", "_complete"):
            self._crash_after(table, method_name, lambda last_batch: last_batch.label)
        return table

    def _crash_after(
        self, table: Table | KeyedTable, method_name: str, key_fn: Callable
    ) -> None:
        original_method = getattr(table, method_name)

        def call_then_crash(*args, **kwargs):
            result = original_method(*args, **kwargs)
            crash_point = (table.path, method_name, key_fn(*args))
            if self.armed and crash_point not in self.passed:
                self.passed.add(crash_point)
                raise RuntimeError(_CRASH_MESSAGE)
            return result

        setattr(table, method_name, call_then_crash)

    def crash_after_every_write(self, run_job: Callable[[], object]) -> None:
        """Retry ``run_job`` until it succeeds, crashing it once after each distinct write step."""
        self.armed.append(True)
        while True:
            try:
                run_job()
                return
            except Exception as error:
                if _CRASH_MESSAGE not in str(error):
                    raise
