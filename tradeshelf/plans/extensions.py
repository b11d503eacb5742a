"""Built-in run extensions. Pass them as ``lookups`` and ``steps`` in the run options, or write your own.

A lookup is any function that transforms the listings DataFrame. Columns it adds are written to the CSV and the lake,
but the warehouse schema is unchanged. A step is any function of the run state, with a name and dependencies.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tradeshelf.cleaning.steps import map_lookup
from tradeshelf.operators.constraints import find_duplicate_keys, require_none
from tradeshelf.plans.manifest import Step
from tradeshelf.plans.run import RunState


def code_lookup(
    output_col: str, key_col: str, codes: Mapping[str, str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a lookup that adds ``output_col`` by exact match of ``key_col`` in ``codes``, or null if unmatched."""
    return lambda listings_df: listings_df.withColumn(
        output_col, map_lookup(key_col, codes)
    )


def quarantine_step(name: str, condition: str) -> Step:
    """Return a step between cleaning and loading that checks id uniqueness and quarantines rows matching a condition."""

    def quarantine_rows(state: RunState) -> dict:
        require_none([find_duplicate_keys(state.cleaned, "id")])
        quarantine_path = state.outputs.held_rows(state.options.run_id, name)
        state.cleaned.filter(condition).write.mode("overwrite").parquet(quarantine_path)
        state.keep(state.cleaned.filter(f"({condition}) IS NOT TRUE"), name)
        return {"held": quarantine_path}

    return Step(name, quarantine_rows, needs=["prepare"], before=["load"])
