"""Run a full refresh from source files to summaries and record the outcome of each stage."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.plans.inventory import build_inventory
from cartwheel.plans.layers import refresh_bronze, refresh_gold, refresh_silver
from cartwheel.quality.rules import GateResult, check_gate
from cartwheel.sources.files import Files
from cartwheel.sources.raw import Source
from cartwheel.sources.warehouse import Warehouse
from cartwheel.workspace import run_concurrently

SUCCESS = "SUCCESS"
FAILED = "FAILED"
BLOCKED = "BLOCKED"

# Bronze tables that are subject to a hard quality rule.
GATED_TABLES = ("orders", "order_items", "payments", "reviews")

log = logging.getLogger(__name__)


class RefreshError(RuntimeError):
    """Raised when at least one stage of a refresh did not complete."""


@dataclass(frozen=True)
class StageOutcome:
    """The result of one stage. On success, ``records`` holds the row count written per table."""

    status: str
    seconds: float
    records: dict[str, int]
    error: str | None


@dataclass(frozen=True)
class RefreshOutcome:
    """Stage outcomes by layer, in execution order, and quality gate results by table."""

    started_at: str
    seconds: float
    stages: dict[str, StageOutcome]
    gate: dict[str, GateResult]

    @property
    def succeeded(self) -> bool:
        return all(stage.status == SUCCESS for stage in self.stages.values())

    def raise_if_failed(self) -> None:
        """Raise `RefreshError` with the error of every failed stage."""
        errors = [
            f"{name}: {stage.error}"
            for name, stage in self.stages.items()
            if stage.error
        ]
        if errors:
            raise RefreshError("; ".join(errors))


def _run_stage(name: str, stage_fn: Callable[[], dict[str, int]]) -> StageOutcome:
    start_time = time.monotonic()
    status, row_counts, error = SUCCESS, {}, None
    try:
        row_counts = stage_fn()
    except Exception as exc:
        status, error = FAILED, f"{type(exc).__name__}: {exc}"
        log.error("Stage %s failed with %s", name, error)
    seconds = time.monotonic() - start_time
    log.info("Stage %s ended with %s after %.1f s", name, status, seconds)
    return StageOutcome(status, seconds, row_counts, error)


def _check_raw_layer(
    warehouse: Warehouse, row_counts: dict[str, int]
) -> dict[str, GateResult]:
    def check_table(name: str) -> GateResult:
        return check_gate(warehouse.bronze(name).read(), row_counts.get(name))

    existing_tables = [name for name in GATED_TABLES if warehouse.bronze(name).exists()]
    return run_concurrently(warehouse.spark, check_table, existing_tables)


def refresh_all(
    warehouse: Warehouse,
    source: Source,
    *,
    gate: bool = False,
    repeated_customers: bool = False,
) -> RefreshOutcome:
    """Rebuild bronze, silver and gold in order, and write the outcome to ``<warehouse>/runs``.

    A failed stage does not stop downstream stages: they use the last complete version of their
    inputs, and the run is marked as failed. Table writes are atomic, so recovery only requires a
    rerun.

    With ``gate``, any bronze row that violates a hard quality rule blocks silver and gold, leaving
    them unchanged. Set ``repeated_customers`` for sources that may contain duplicate customers.
    """
    started_at = datetime.now(timezone.utc)
    start_time = time.monotonic()
    stages = {"bronze": _run_stage("bronze", lambda: refresh_bronze(warehouse, source))}
    gate_results = _check_raw_layer(warehouse, stages["bronze"].records) if gate else {}
    if gate_errors := [
        f"{name} breaks {result}"
        for name, result in gate_results.items()
        if result.violations
    ]:
        blocked = StageOutcome(BLOCKED, 0.0, {}, "; ".join(gate_errors))
        log.error("The quality gate blocks the refresh: %s", blocked.error)
        stages |= {"silver": blocked, "gold": blocked}
    else:
        stages["silver"] = _run_stage(
            "silver", lambda: refresh_silver(warehouse, repeated_customers)
        )
        stages["gold"] = _run_stage("gold", lambda: refresh_gold(warehouse))
    outcome = RefreshOutcome(
        started_at.isoformat(), time.monotonic() - start_time, stages, gate_results
    )
    log.info("Refresh took %.1f s in total", outcome.seconds)
    run_log_path = f"{warehouse.root}/runs/{started_at:%Y%m%dT%H%M%S%f}.json"
    Files(warehouse.spark, run_log_path).write_text(
        run_log_path, json.dumps(asdict(outcome), indent=2)
    )
    return outcome


def describe_run(warehouse: Warehouse, outcome: RefreshOutcome) -> DataFrame:
    """Return one row per stage with its outcome and its layer's current table and row counts."""
    stage_dfs = [
        build_inventory(warehouse, [layer]).agg(
            F.lit(layer).alias("stage"),
            F.lit(stage.status).alias("stage_status"),
            F.lit(outcome.succeeded).alias("run_succeeded"),
            F.count(F.lit(1)).cast("int").alias("tables_present"),
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.lit(stage.seconds).alias("seconds"),
            F.lit(stage.error).cast("string").alias("error"),
        )
        for layer, stage in outcome.stages.items()
    ]
    return reduce(DataFrame.unionByName, stage_dfs)
