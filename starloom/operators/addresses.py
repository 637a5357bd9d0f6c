"""Correction of addresses by the nearest entry of a postal lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE = ["zipcode", "municipality"]


def nearest_places(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows whose zip code and town are not together in ``lookup`` (``zipcode, city``), with the nearest entry.

    Adds ``distance``, the edit distance of town and zip code to the nearest entry, ``candidates``, how many entries are
    that near, and ``new_zipcode`` and ``new_municipality``, which are NULL unless there is exactly one. Towns are compared in
    lower case and without outer spaces. A missing town or zip code is not compared; with both missing there is no distance.

    Each different wrong combination, not each row, meets the whole lookup, which is a country's postal table and
    doesn't grow with the rows. It meets it as one list, so no pair of a combination and an entry is ever sorted or kept.
    """
    known = lookup.select("zipcode", F.col("city").alias("municipality"))
    wrong = rows.join(known, PLACE, "left_anti")
    town = lambda c: F.lower(F.trim(F.col(c)))
    compared = wrong.select(*PLACE).distinct().where(F.col("zipcode").isNotNull() | (F.coalesce(town("municipality"), F.lit("")) != ""))
    apart = lambda a, b: F.coalesce(F.levenshtein(a, b), F.lit(0))
    entries = lookup.agg(F.collect_list(F.struct(
        F.col("zipcode").alias("_zip"), F.col("city").alias("_city"), F.col("zipcode").cast("string").alias("digits"),
        town("city").alias("town"))).alias("entries"))
    both = compared.withColumns({"town": F.nullif(town("municipality"), F.lit("")), "digits": F.col("zipcode").cast("string")}).crossJoin(
        F.broadcast(entries))
    distances = both.withColumn("distances", F.transform("entries", lambda e: apart(F.col("town"), e.town) + apart(F.col("digits"), e.digits)))
    nearest = distances.withColumn("distance", F.array_min("distances")).where(F.col("distance").isNotNull()).select(*PLACE, F.struct(
        "distance", (F.size("distances") - F.size(F.array_remove("distances", F.col("distance")))).cast("long").alias("candidates"),
        F.get("entries", (F.array_position("distances", F.col("distance")) - 1).cast("int")).alias("entry")).alias("n"))
    nearest = nearest.select(*[F.col(c).alias(f"_{c}") for c in PLACE], "n")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE]
    only = lambda c: F.when(F.col("n.candidates") == 1, F.col(f"n.entry.{c}"))
    return wrong.join(nearest, same[0] & same[1], "left").select(
        *[wrong[c] for c in rows.columns], F.col("n.distance").alias("distance"), F.coalesce("n.candidates", F.lit(0)).alias("candidates"),
        only("_zip").alias("new_zipcode"), only("_city").alias("new_municipality"))


def corrected(rows: DataFrame, corrections: DataFrame, keys: list[str]) -> DataFrame:
    """All rows, with the corrected zip codes and towns in place where ``nearest_places`` found exactly one."""
    found = corrections.where(F.col("candidates") == 1).select(*keys, F.struct("new_zipcode", "new_municipality").alias("_new"))
    return rows.join(found, keys, "left").withColumns({
        c: F.when(F.col("_new").isNotNull(), F.col(f"_new.new_{c}")).otherwise(F.col(c)) for c in PLACE}).select(*rows.columns)
