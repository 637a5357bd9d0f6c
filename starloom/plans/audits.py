"""Data-quality reports over both snapshots: single rules, full audits, counts and repairs.

Address rules run over visitors joined to their address within the snapshot; activity rules over
activities joined to all five satellites (a missing satellite means the activity is not checked).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.flags import present, truthy
from starloom.operators import quality as Q
from starloom.operators.addresses import corrected, nearest_places
from starloom.plans.tourism import SNAPSHOTS, Sources
from starloom.session import scratch_folder
from starloom.sources.schemas import INDICATORS, PRESENCE_FIELDS
from starloom.sources.storage import Warehouse

VISITOR_KEEP = ["snapshot", "visitor_id"]
ACTIVITY_KEEP = ["snapshot", "activity_id"]


def _visitor_rule(spark: SparkSession, root: str, rule: Q.Rule) -> DataFrame:
    return Q.rule_violations(Sources(spark, root).visitors(), rule, VISITOR_KEEP)


def _activity_rule(spark: SparkSession, root: str, name: str) -> DataFrame:
    return Q.rule_violations(Sources(spark, root).activities(), Q.rule_by_name(name), ACTIVITY_KEEP)


def check_zipcode(spark: SparkSession, root: str) -> DataFrame:
    """Visitors whose zip code is missing or malformed (or whose house number starts with 0)."""
    return _visitor_rule(spark, root, Q.check_zipcode())


def check_housenumber(spark: SparkSession, root: str) -> DataFrame:
    """Visitors whose house number is not digits followed by optional letters."""
    return _visitor_rule(spark, root, Q.check_housenumber())


def check_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Visitors whose municipality does not start with an ASCII capital."""
    return _visitor_rule(spark, root, Q.check_municipality())


def check_street_name(spark: SparkSession, root: str) -> DataFrame:
    """Visitors whose street name ends in a digit."""
    return _visitor_rule(spark, root, Q.check_street_name())


def check_zip_city(spark: SparkSession, root: str) -> DataFrame:
    """Visitors in a known town whose zip code is not one of that town's zip codes."""
    src = Sources(spark, root)
    bad = Q.check_zip_city(src.visitors(), src.all("belgium_zip_code"))
    return bad.select(*VISITOR_KEEP, "observed")


def check_accessibility_url(spark: SparkSession, root: str) -> DataFrame:
    """Activities whose accessibility URL is not URL-shaped or contains white space."""
    return _activity_rule(spark, root, "accessibility_url")


def check_deaf_implies_hearing(spark: SparkSession, root: str) -> DataFrame:
    return _activity_rule(spark, root, "deaf_implies_hearing")


def check_blind_implies_visual(spark: SparkSession, root: str) -> DataFrame:
    return _activity_rule(spark, root, "blind_implies_visual")


def check_autism_implies_mental(spark: SparkSession, root: str) -> DataFrame:
    return _activity_rule(spark, root, "autism_implies_mental")


def check_food_implies_allergy(spark: SparkSession, root: str) -> DataFrame:
    return _activity_rule(spark, root, "food_implies_allergy")


def check_allergy_details(spark: SparkSession, root: str) -> DataFrame:
    return _activity_rule(spark, root, "allergy_details")


def check_deaf_details(spark: SparkSession, root: str) -> DataFrame:
    return _activity_rule(spark, root, "deaf_details")


def check_hearing_details(spark: SparkSession, root: str) -> DataFrame:
    return _activity_rule(spark, root, "hearing_details")


def check_autism_details(spark: SparkSession, root: str) -> DataFrame:
    return _activity_rule(spark, root, "autism_details")


def check_mental_details(spark: SparkSession, root: str) -> DataFrame:
    return _activity_rule(spark, root, "mental_details")


def check_blind_details(spark: SparkSession, root: str) -> DataFrame:
    return _activity_rule(spark, root, "blind_details")


def check_visual_details(spark: SparkSession, root: str) -> DataFrame:
    return _activity_rule(spark, root, "visual_details")


def audit(rows: DataFrame, rules: list[Q.Rule], keep: list[str], entity: str
          ) -> tuple[DataFrame, DataFrame]:
    """All violations of ``rules`` and their count per rule and snapshot, zeros included."""
    found = Q.violations(rows, rules, keep)
    spark = rows.sparkSession
    grid = spark.createDataFrame([(s, entity, r.name) for s in SNAPSHOTS for r in rules],
                                 "snapshot int, entity string, rule string")
    counts = Q.violation_counts(rows, rules, ["snapshot"])
    counts = grid.join(counts, ["snapshot", "rule"], "left").select(
        "snapshot", "entity", "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
    return found, counts


def audit_visitor_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return audit(Sources(spark, root).visitors(), Q.address_rules(), VISITOR_KEEP, "visitor")


def audit_activity_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return audit(Sources(spark, root).activities(), Q.activity_rules(), ACTIVITY_KEEP, "activity")


def _reported(spark: SparkSession, name: str, audited: tuple[DataFrame, DataFrame], warehouse: Warehouse | None) -> DataFrame:
    """Store an audit's findings and its counts per rule, zeros included; return the findings."""
    warehouse = warehouse or Warehouse(spark, scratch_folder(spark, "audit"))
    findings, counts = audited
    warehouse.replace(f"{name}_violation_counts", counts)
    return warehouse.replace(f"{name}_violations", findings)


def audit_visitors(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every address violation of both snapshots with its rule."""
    return _reported(spark, "visitor", audit_visitor_rows(spark, root), warehouse)


def audit_activities(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every activity violation of both snapshots with its rule."""
    return _reported(spark, "activity", audit_activity_rows(spark, root), warehouse)


def violation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Violations per snapshot and rule for all sixteen rules, zeros included."""
    return audit_visitor_rows(spark, root)[1].unionByName(audit_activity_rows(spark, root)[1])


def _booleans(rows: DataFrame) -> DataFrame:
    return rows.withColumns({c: truthy(c) for c in INDICATORS})


def indicator_flags(spark: SparkSession, root: str) -> DataFrame:
    """The nine indicators of every joined activity as booleans."""
    return _booleans(Sources(spark, root).activities()).select(*ACTIVITY_KEEP, *INDICATORS)


def repair_implications(spark: SparkSession, root: str) -> DataFrame:
    """Indicators after setting each implied one where its antecedent is set."""
    repaired = Q.repair_implications(_booleans(Sources(spark, root).activities()))
    return repaired.select(*ACTIVITY_KEEP, *INDICATORS)


def repair_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per activity, snapshot and implication rule that the repair corrects."""
    return Q.repair_log(_booleans(Sources(spark, root).activities()), ACTIVITY_KEEP)


def presence_flags(spark: SparkSession, root: str) -> DataFrame:
    """Presence flags of the four contact fields for every activity row."""
    rows = Sources(spark, root).all("activity")
    return rows.select(*ACTIVITY_KEEP, *[present(c).alias(f"has_{c}") for c in PRESENCE_FIELDS])


def denormalize_activity(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per activity and snapshot: satellites and address joined, values as stored."""
    rows = Sources(spark, root).activities(with_address=True)
    return rows.select(*ACTIVITY_KEEP, "activity_type", "zipcode", *INDICATORS)


def denormalize_visitor(spark: SparkSession, root: str) -> DataFrame:
    """One row per visitor and snapshot joined to its address, values as stored."""
    rows = Sources(spark, root).visitors()
    return rows.select(*VISITOR_KEEP, "firstname", "surname", "email_address", "birthdate", "zipcode",
                       "housenumber", "municipality", "street_name")


def repair_addresses(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Addresses of both snapshots whose zip code and town don't belong together, with their nearest correction.

    The whole address table, corrections applied, is written to the warehouse as ``address``. Where several entries of the
    postal lookup are equally near, the address stays as it is.
    """
    src = Sources(spark, root)
    warehouse = warehouse or Warehouse(spark, scratch_folder(spark, "warehouse"))
    addresses = src.all("address")
    repairs = warehouse.replace("address_repairs", nearest_places(
        addresses.select("snapshot", "address_id", "zipcode", "municipality"), src.all("belgium_zip_code")))
    warehouse.replace("address", corrected(addresses, repairs, ["snapshot", "address_id"]))
    return repairs
