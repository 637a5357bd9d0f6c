"""A type 2 dimension dated by booking events instead of load times: vehicles of a rental fleet.

Each booking is followed along its key chain (vehicle, model, brand, class). The vehicle's age at the
booking is counted in whole calendar months since it entered service. For every vehicle and age, the
earliest booking opens a candidate version at its booking date, tracking the age and the model's two
prices and carrying the other model, brand and class attributes.

A load skips candidates whose date lies inside a closed period of the same vehicle (both bounds count)
or that repeat a stored version's start. It stacks the rest on the stored versions, drops versions equal
to their predecessor in the tracked attributes, closes every period at the next start, and flags the
open version as the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.timeparts import total_months
from starloom.operators.conform import flatten_snowflake
from starloom.operators.relational import first_per_key
from starloom.operators.scd import close_validity, drop_unchanged_versions, exclude_covered, flag_current

KEY, START, END = "car_natural_key", "version_start", "version_end"
TRACKED = ["car_age_in_months", "model_price_per_day", "model_price_per_week"]
CARRIED = ["model_fuel_type", "model_name", "brand_name", "brand_producer", "brand_country",
           "class_cargo_volume", "class_license_type", "class_number_of_passengers", "class_name"]
COLUMNS = [KEY, START, END, "last_version", *TRACKED, *CARRIED]


def empty_dimension(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "car_natural_key bigint, version_start date, version_end date, last_version boolean, "
            "car_age_in_months int, model_price_per_day double, model_price_per_week double, "
            "model_fuel_type string, model_name string, brand_name string, brand_producer string, "
            "brand_country string, class_cargo_volume int, class_license_type string, "
            "class_number_of_passengers int, class_name string")


def booking_versions(bookings: DataFrame, cars: DataFrame, models: DataFrame, brands: DataFrame,
                     classes: DataFrame) -> DataFrame:
    """One candidate version per vehicle and age in months: its earliest booking and attributes.

    Vehicles get their model, brand and class first, because they are far fewer than bookings. Bookings are then shuffled
    once, by vehicle and without any attributes.
    """
    vehicles = flatten_snowflake(cars, [
        (models.withColumnRenamed("name", "model_name"), ["modelid"], {}),
        (brands, ["brandid"], {}),
        (classes.withColumnRenamed("name", "class_name"), ["classid"], {}),
    ])
    chain = flatten_snowflake(bookings, [(vehicles, ["carid"], {})])
    rows = chain.select(
        F.col("carid").alias(KEY),
        total_months("date_inservice", "date_booking").alias("car_age_in_months"),
        F.col("date_booking").alias(START),
        F.col("dagprijs").alias("model_price_per_day"), F.col("weekprijs").alias("model_price_per_week"),
        F.col("fuel_type").alias("model_fuel_type"), "model_name",
        F.col("brandname").alias("brand_name"), F.col("producer").alias("brand_producer"),
        F.col("country").alias("brand_country"), F.col("cargo_volume").alias("class_cargo_volume"),
        F.col("licensetype").alias("class_license_type"),
        F.col("passengers").alias("class_number_of_passengers"), "class_name")
    # the earliest booking of each vehicle and age; the remaining columns break ties deterministically
    return first_per_key(rows, [KEY, "car_age_in_months"], [F.col(START)])


def load_event_dated_dimension(dim: DataFrame, bookings: DataFrame, cars: DataFrame, models: DataFrame,
                               brands: DataFrame, classes: DataFrame) -> DataFrame:
    """The vehicle dimension after adding the versions that ``bookings`` imply to the stored ``dim``.

    Every join and window goes by vehicle alone, so the candidates stay where the join with the bookings put them.
    """
    candidates = booking_versions(bookings, cars, models, brands, classes)
    stored = dim.select(*COLUMNS)
    fresh = exclude_covered(candidates, stored, KEY, START, START, END)
    # a stored start is a closed period of one day
    fresh = exclude_covered(fresh, stored.select(KEY, START, F.col(START).alias(END)), KEY, START, START, END)
    stacked = stored.drop(END, "last_version").repartition(KEY).unionByName(fresh.select(*stored.drop(END, "last_version").columns))
    kept = drop_unchanged_versions(stacked, KEY, TRACKED, START)
    return flag_current(close_validity(kept, KEY, START, END), END).select(*COLUMNS)
