"""Pipeline steps and the manifest that executes them and records their results."""

import json
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from graphlib import TopologicalSorter
from typing import Any

from pyspark.sql import SparkSession

from tradeshelf.session import run_concurrently


@dataclass(frozen=True)
class Step:
    """A named action on the run state. Its return value is recorded in the manifest.

    ``needs`` lists the upstream steps that must succeed first; ``before`` lists downstream steps that depend on it.
    """

    name: str
    action: Callable[[Any], object]
    needs: Sequence[str] = ()
    before: Sequence[str] = ()


class Manifest:
    """Tracks the status, timing, output and error of each planned step. A step that never starts stays ``skipped``."""

    def __init__(self, run_id: str, mode: str, steps: Sequence[Step]) -> None:
        self.run_id = run_id
        self.mode = mode
        self._actions = {step.name: step.action for step in steps}
        self._needs = {
            step.name: {*step.needs, *(s.name for s in steps if step.name in s.before)}
            for step in steps
        }
        referenced_steps = {
            name for step in steps for name in (*step.needs, *step.before)
        }
        if (
            len(self._actions) < len(steps)
            or not referenced_steps <= self._actions.keys()
        ):
            raise ValueError(
                f"steps need distinct names and may depend only on {', '.join(self._actions)}"
            )
        self.steps: dict[str, dict[str, Any]] = {
            name: {"status": "skipped"}
            | dict.fromkeys(("started_at", "ended_at", "seconds", "output", "error"))
            for name in TopologicalSorter(self._needs).static_order()
        }

    def execute(self, spark: SparkSession, state: object) -> None:
        """Run every step whose dependencies succeed, independent ones concurrently, then raise the first error."""
        errors = []
        while ready_steps := [name for name in self.steps if self._is_ready(name)]:
            errors += filter(
                None,
                run_concurrently(
                    spark, [partial(self._attempt, name, state) for name in ready_steps]
                ),
            )
        if errors:
            raise errors[0]

    def to_json(self) -> str:
        """Serialize the manifest to JSON. The run's status is ``success`` only if every step succeeded."""
        succeeded = all(entry["status"] == "success" for entry in self.steps.values())
        summary = {
            "run_id": self.run_id,
            "mode": self.mode,
            "status": "success" if succeeded else "failed",
        }
        return json.dumps(
            summary | {"steps": self.steps}, indent=2, ensure_ascii=False, default=str
        )

    def _is_ready(self, name: str) -> bool:
        dependencies_met = all(
            self.steps[dependency]["status"] == "success"
            for dependency in self._needs[name]
        )
        return dependencies_met and self.steps[name]["status"] == "skipped"

    def _attempt(self, name: str, state: object) -> Exception | None:
        entry, start = self.steps[name], time.monotonic()
        entry["started_at"] = datetime.now(UTC).isoformat()
        try:
            entry.update(output=self._actions[name](state), status="success")
        except Exception as error:
            entry.update(status="failed", error=f"{type(error).__name__}: {error}")
            return error
        finally:
            entry.update(
                ended_at=datetime.now(UTC).isoformat(),
                seconds=round(time.monotonic() - start, 3),
            )
        return None
