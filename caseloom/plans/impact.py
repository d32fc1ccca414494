"""Preview the impact of rule changes before deploying them."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.operators.enrollments import DEFAULT_WATERMARK, select_due_cases
from caseloom.rules.engine import resolve_element_ids, derive
from caseloom.rules.pack import RulePack
from caseloom.runtime.keys import KeySet
from caseloom.runtime.parallel import run_concurrently
from caseloom.runtime.scratch import materialize
from caseloom.schema import ENROLLMENT, EVENT, VALUE_KEY
from caseloom.sources.tracker import Tracker


def compare_packs(
    tracker: Tracker,
    old: RulePack,
    new: RulePack,
    since: datetime | None = DEFAULT_WATERMARK,
) -> DataFrame:
    """Return every value whose text would differ between running ``old`` and ``new``, including downstream effects.

    ``effect`` is ``added``, ``removed`` or ``changed``, from the old pack to the new. The packs may differ in any
    rules. Due cases are fetched once and no full value table is built: only keys for which the packs produce
    different edits are compared, falling back to the stored row where one pack has no edit.
    """
    for pack in (old, new):
        pack.check(tracker.prepared())
    codes = sorted({*old.codes, *new.codes})
    cases = {
        program: select_due_cases(tracker, program, since, codes).tracker
        for program in {old.program, new.program}
    }

    def compute_edits(pack: RulePack, alias: str) -> DataFrame:
        edits = resolve_element_ids(
            tracker, derive(cases[pack.program], pack.rules).changes, pack.target_codes
        )
        return edits.selectExpr(
            ENROLLMENT,
            *VALUE_KEY,
            "code",
            f"struct(op = 'upsert' AS present, value) AS {alias}",
        )

    old_edits, new_edits = run_concurrently(
        tracker.spark,
        partial(compute_edits, old, "by_old"),
        partial(compute_edits, new, "by_new"),
    )
    mismatches = materialize(
        old_edits.join(new_edits, [ENROLLMENT, *VALUE_KEY, "code"], "full").filter(
            "NOT by_old <=> by_new"
        )
    )
    keys = KeySet.of_stored(mismatches.select(*VALUE_KEY))
    stored_values = (
        reduce(
            DataFrame.union,
            (program_cases.values_of(keys) for program_cases in cases.values()),
        )
        .groupBy(*VALUE_KEY)
        .agg(F.expr("struct(true AS present, max(value) AS value) AS stored"))
    )
    absent = "struct(false AS present, CAST(NULL AS STRING) AS value)"
    return (
        mismatches.join(stored_values, VALUE_KEY, "left")
        .selectExpr(
            "*",
            f"coalesce(by_old, stored, {absent}) AS old",
            f"coalesce(by_new, stored, {absent}) AS new",
        )
        .filter("NOT old <=> new")
        .selectExpr(
            ENROLLMENT,
            EVENT,
            "code",
            "CASE WHEN NOT old.present THEN 'added' WHEN NOT new.present THEN 'removed' ELSE 'changed' END AS effect",
            "old.value AS old_value",
            "new.value AS new_value",
        )
    )
