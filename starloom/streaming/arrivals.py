"""Deduplicated visitor loads while a snapshot's visitors still arrive, part by part.

A visitor may turn out to be a duplicate of one that came earlier, and a match of early parts may vanish when later
arrivals stand between its two sides. Every part therefore loads the snapshot again, from all visitors that have
arrived, on top of the dimension as it was before the snapshot. What grows with the snapshot is cheap: sorting, and
writing the dimension. Only pairs with a newly arrived side are scored.

The arrived visitors are stored last. If a part breaks off before that, its repetition starts from the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.conform import denormalize_visitor
from starloom.operators.matching import extend_matches
from starloom.plans.tourism import StarRun
from starloom.sources.schemas import DIM_VISITOR


def _arrived(snapshot: int) -> str:
    return f"arrived_visitors_{snapshot}"


def add_arrivals(run: StarRun, snapshot: int, rows: DataFrame, window: int = 8) -> bool:
    """Load a part of a snapshot's visitors; return whether it held any that had not arrived before.

    After the last part, the dimension, its matches, translations and skipped visitors equal those of one load of the
    whole snapshot, whatever the parts were. Until then surrogate keys may change, so load facts afterwards. Visitors
    who have arrived keep their first rows. A ValueError refuses new visitors of a snapshot older than the last one.
    """
    warehouse, stored = run.warehouse, _arrived(snapshot)
    before = warehouse.read(stored) if warehouse.exists(stored) else None
    fresh = rows.dropDuplicates(["visitor_id"])
    if before is not None:
        fresh = fresh.join(before.select("visitor_id"), "visitor_id", "left_anti")
    fresh = warehouse.replace("arriving_visitors", denormalize_visitor(fresh, run.sources.snapshot("address", snapshot)))
    if fresh.isEmpty():
        return False
    if any(warehouse.exists(_arrived(later)) for later in run.load_times if later > snapshot):
        raise ValueError(f"new visitors of snapshot {snapshot} arrived after a later snapshot")
    base = f"dim_visitor_before_{snapshot}"
    if not warehouse.exists(base):
        warehouse.replace(base, warehouse.read("dim_visitor", DIM_VISITOR))
    everyone = fresh.withColumn("_arriving", F.lit(True))
    matches = None
    if before is not None:
        everyone = everyone.unionByName(before.withColumn("_arriving", F.lit(False)))
        matches = warehouse.read("duplicates").where(F.col("snapshot") == snapshot).drop("snapshot")
        # a part that broke off may have left matches of visitors who count as arriving again
        for side in ("1", "2"):
            matches = matches.join(fresh.select(F.col("visitor_id").alias(f"visitor_id_{side}")), f"visitor_id_{side}", "left_anti")
    run.load_survivors(snapshot, everyone.drop("_arriving"), extend_matches(matches, everyone, "_arriving", window),
                       warehouse.read(base))
    warehouse.append(stored, fresh)
    return True
