"""Declarative data-quality rules, their audit, and the repair of implied indicators.

A rule is a predicate plus the text to report. A row violates a rule only when the predicate is true:
an unknown (NULL) test passes. An audit evaluates every rule in one projection over one scan and
unpivots the hits, instead of scanning once per rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.flags import blank, truthy


@dataclass(frozen=True)
class Rule:
    """A named check: ``flags`` is true on a violating row, ``observed`` is what the report shows."""

    name: str
    flags: Column
    observed: Column


def _c(name: str) -> Column:
    return F.col(name)


def _text(c: Column) -> Column:
    return c.cast("string")


def _null_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("NULL"))


# --- address rules -------------------------------------------------------------------------------

# A valid zip code is four digits, the first 1-9.
ZIPCODE_PATTERN = r"\A[1-9][0-9]{3}\z"
# A valid house number is digits followed by optional ASCII letters.
HOUSENUMBER_PATTERN = r"\A[0-9]+[a-zA-Z]*\z"
# A municipality starts with an ASCII capital.
MUNICIPALITY_PATTERN = r"\A[A-Z]"
# A street name must not end in a digit; \z is the very end, so a trailing newline is the last character.
STREET_END_PATTERN = r"[0-9]\z"


def check_zipcode(strict: bool = False) -> Rule:
    """Zip code missing or not four digits starting 1-9.

    By default the rule also flags a house number that starts with '0', as the source system's audit
    does; ``strict=True`` tests only the zip code.
    """
    zipcode = _c("zipcode")
    bad = zipcode.isNull() | ~_text(zipcode).rlike(ZIPCODE_PATTERN)
    if not strict:
        bad = bad | _c("housenumber").startswith("0")
    return Rule("zipcode", bad, _text(zipcode))


def check_housenumber(strict: bool = False) -> Rule:
    """House number not digits plus optional letters, empty, or starting with '0'.

    By default a NULL zip code also flags the row and a NULL house number passes; ``strict=True`` flags a
    NULL house number instead and ignores the zip code.
    """
    h = _c("housenumber")
    bad = ~h.rlike(HOUSENUMBER_PATTERN) | (h == F.lit("")) | h.startswith("0")
    bad = (bad | h.isNull()) if strict else (bad | _c("zipcode").isNull())
    return Rule("housenumber", bad, h)


def check_municipality(strict: bool = False) -> Rule:
    """Municipality not starting with an ASCII capital A-Z, or empty."""
    m = _c("municipality")
    bad = ~m.rlike(MUNICIPALITY_PATTERN) | (m == F.lit(""))
    bad = (bad | m.isNull()) if strict else (bad | _c("zipcode").isNull())
    return Rule("municipality", bad, m)


def check_street_name(strict: bool = False) -> Rule:
    """Street name ending in a digit, or empty."""
    s = _c("street_name")
    bad = s.rlike(STREET_END_PATTERN) | (s == F.lit(""))
    bad = (bad | s.isNull()) if strict else (bad | _c("zipcode").isNull())
    return Rule("street_name", bad, s)


def address_rules(strict: bool = False) -> list[Rule]:
    return [check_zipcode(strict), check_housenumber(strict), check_municipality(strict),
            check_street_name(strict)]


def check_zip_city(rows: DataFrame, zip_codes: DataFrame, on: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose town is in the lookup (case-insensitively, untrimmed) but not with their zip code.

    Adds ``observed`` (zip code, a space, municipality). Adaptive execution broadcasts the lookup
    once it has measured it.
    """
    towns = zip_codes.select(F.lower("city").alias("_town"), F.col("zipcode").alias("_zip")).distinct()
    keyed = rows.where(F.col("zipcode").isNotNull() & F.col("municipality").isNotNull()).withColumns(
        {"_town": F.lower("municipality"), "_zip": F.col("zipcode")})
    known = keyed.join(towns.select("_town"), "_town", "left_semi")
    bad = known.join(towns, ["_town", "_zip"], "left_anti")
    return bad.drop("_town", "_zip").withColumn(
        "observed", F.concat(_text(_c("zipcode")), F.lit(" "), _c("municipality")))


# --- activity rules ------------------------------------------------------------------------------

# URL-shaped text: 'www' and any character, or a scheme that 'www' does not follow; then a host label, any character
# and at least two characters that are not white space.
URL_START = r"(?:www.|https?://(?!www))"
HOST_LABEL = r"[A-Za-z0-9]+(?:-+[A-Za-z0-9]+)*"
URL_PATTERN = f"(?s){URL_START}{HOST_LABEL}" + r".\S{2,}"
WHITESPACE_PATTERN = r"\s"


def check_accessibility_url() -> Rule:
    """URL not URL-shaped or containing white space; an empty URL with an empty or NULL label passes."""
    url, label = _c("accessibility_info_url"), _c("accessibility_label")
    bad = url.isNotNull() & (~url.rlike(URL_PATTERN) | url.rlike(WHITESPACE_PATTERN))
    exempt = (url == F.lit("")) & (label.isNull() | (label == F.lit("")))
    return Rule("accessibility_url", bad & ~exempt, url)


# Implication rules: (rule name, indicator, implied indicator).
IMPLICATIONS = (
    ("deaf_implies_hearing", "deaf", "hearing_impaired"),
    ("blind_implies_visual", "blind", "visually_impaired"),
    ("autism_implies_mental", "autism", "mental_disability"),
    ("food_implies_allergy", "food_allergy", "allergy"),
)

# Details rules: (rule name, indicator, details column that must describe it).
DETAILS_RULES = (
    ("allergy_details", "allergy", "allergy_details"),
    ("deaf_details", "deaf", "deaf_details"),
    ("hearing_details", "hearing_impaired", "hearing_impaired_details"),
    ("autism_details", "autism", "autism_details"),
    ("mental_details", "mental_disability", "mental_disability_details"),
    ("blind_details", "blind", "blind_details"),
    ("visual_details", "visually_impaired", "visually_impaired_details"),
)


def implication_rule(name: str, flag: str, implied: str) -> Rule:
    """``flag`` set but ``implied`` not; indicators are integers, true when non-NULL and non-zero."""
    observed = F.concat(F.lit(f"{flag}="), _null_text(_c(flag)), F.lit(f", {implied}="),
                        _null_text(_c(implied)))
    return Rule(name, truthy(flag) & ~truthy(implied), observed)


def details_rule(name: str, flag: str, details: str) -> Rule:
    """``flag`` set with blank ``details`` (NULL or exactly '')."""
    return Rule(name, truthy(flag) & blank(details), _c(details))


def activity_rules() -> list[Rule]:
    return ([check_accessibility_url()] + [implication_rule(*r) for r in IMPLICATIONS]
            + [details_rule(*r) for r in DETAILS_RULES])


def rule_by_name(name: str) -> Rule:
    for rule in address_rules() + activity_rules():
        if rule.name == name:
            return rule
    raise KeyError(name)


# --- evaluation ----------------------------------------------------------------------------------

def violations(df: DataFrame, rules: list[Rule], keep: list[str]) -> DataFrame:
    """One row per row of ``df`` and rule it breaks: the ``keep`` columns, ``rule`` and ``observed``."""
    hits = F.array(*[F.when(F.coalesce(r.flags, F.lit(False)),
                            F.struct(F.lit(r.name).alias("rule"), r.observed.cast("string").alias("observed")))
                     for r in rules])
    return (df.select(*keep, F.explode(hits).alias("_hit"))
            .where(F.col("_hit").isNotNull())
            .select(*keep, "_hit.rule", "_hit.observed"))


def rule_violations(df: DataFrame, rule: Rule, keep: list[str]) -> DataFrame:
    """Rows breaking one rule, with ``observed``."""
    return df.where(F.coalesce(rule.flags, F.lit(False))).select(*keep, rule.observed.cast("string")
                                                                  .alias("observed"))


def violation_counts(df: DataFrame, rules: list[Rule], by: list[str]) -> DataFrame:
    """Count the violations of every rule per group in one aggregation; a rule with none counts 0."""
    counts = df.groupBy(*by).agg(*[F.count_if(F.coalesce(r.flags, F.lit(False))).alias(r.name)
                                   for r in rules])
    return counts.unpivot(by, [r.name for r in rules], "rule", "violations")


# --- repair --------------------------------------------------------------------------------------

def repair_implications(df: DataFrame, rules=IMPLICATIONS) -> DataFrame:
    """Set each implied boolean indicator where its antecedent is set; never clears a flag."""
    return df.withColumns({implied: F.col(implied) | F.col(flag) for _, flag, implied in rules})


def repair_log(df: DataFrame, keep: list[str], rules=IMPLICATIONS) -> DataFrame:
    """One row per row and implication rule that the repair corrects, from boolean indicators."""
    hits = F.array(*[F.when(F.col(flag) & ~F.col(implied), F.lit(name)) for name, flag, implied in rules])
    return (df.select(*keep, F.explode(hits).alias("rule")).where(F.col("rule").isNotNull()))
