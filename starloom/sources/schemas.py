"""Declared schemas of the source tables and of the warehouse tables.

Every source table except the zip lookup carries a ``snapshot`` column that tells the two extractions
of the operational database apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
D, TS, DBL = T.DateType(), T.TimestampNTZType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SNAP = ("snapshot", I)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "visitor": _schema(("visitor_id", L), ("firstname", S), ("surname", S), ("email_address", S),
                       ("birthdate", D), ("address_id", L), SNAP),
    "address": _schema(("address_id", L), ("street_name", S), ("housenumber", S), ("zipcode", I),
                       ("municipality", S), SNAP),
    "activity": _schema(("activity_id", L), ("activity_name", S), ("website", S), ("phonenumber", S),
                        ("description", S), ("operational", B), ("accessibility_info_url", S),
                        ("email_address", S), ("tourist_region", S), ("activity_type", S),
                        ("accessibility_label", S), ("last_modified", TS), ("address_id", L), SNAP),
    "auditive_disability_information": _schema(("activity_id", L), ("hearing_impaired", I),
                                               ("hearing_impaired_details", S), ("deaf", I),
                                               ("deaf_details", S), SNAP),
    "visual_disability_information": _schema(("activity_id", L), ("blind", I), ("blind_details", S),
                                             ("visually_impaired", I), ("visually_impaired_details", S),
                                             SNAP),
    "mental_disability_information": _schema(("activity_id", L), ("mental_disability", I),
                                             ("mental_disability_details", S), ("autism", I),
                                             ("autism_details", S), SNAP),
    "allergy_information": _schema(("activity_id", L), ("food_allergy", I), ("allergy", I),
                                   ("allergy_details", S), SNAP),
    "accessibility_information": _schema(("activity_id", L), ("motoric_accessibility", I), SNAP),
    "activity_opening_hours": _schema(("activity_id", L), ("start_time", TS), ("duration_seconds", L),
                                      SNAP),
    "reservation": _schema(("visitor_id", L), ("activity_id", L), ("booking_period_start", TS),
                           ("booking_time", TS), ("attendees", I), SNAP),
    "belgium_zip_code": _schema(("zipcode", I), ("city", S)),
}

# Natural key of each snapshot table; unique within one snapshot.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "visitor": ("visitor_id",),
    "address": ("address_id",),
    "activity": ("activity_id",),
    "auditive_disability_information": ("activity_id",),
    "visual_disability_information": ("activity_id",),
    "mental_disability_information": ("activity_id",),
    "allergy_information": ("activity_id",),
    "accessibility_information": ("activity_id",),
}

# The five satellites of an activity, joined on activity_id.
SATELLITES = (
    "auditive_disability_information",
    "visual_disability_information",
    "mental_disability_information",
    "allergy_information",
    "accessibility_information",
)

# The nine accessibility indicators, in satellite order.
INDICATORS = (
    "hearing_impaired", "deaf", "blind", "visually_impaired", "mental_disability", "autism",
    "food_allergy", "allergy", "motoric_accessibility",
)

# Contact fields that become has_* presence flags.
PRESENCE_FIELDS = ("website", "phonenumber", "accessibility_info_url", "email_address")

DIM_TIME = _schema(("epoch", L), ("year", I), ("month", I), ("day", I), ("hour", I), ("minute", I),
                   ("second", I))

DIM_VISITOR = _schema(("visitor_sk", L), ("visitor_id", L), ("validity_start", TS), ("validity_end", TS),
                      ("firstname", S), ("surname", S), ("email_address", S), ("birthdate_time_id", L),
                      ("address_zipcode", I), ("address_housenumber", S), ("address_municipality", S),
                      ("address_street_name", S))

ACTIVITY_TRACKED = (
    ("activity_name", S), ("description", S), ("is_operational", B), ("tourist_region", S),
    ("activity_type", S), ("accessibility_label", S), ("last_modified", TS),
    ("has_website", B), ("has_phonenumber", B), ("has_accessibility_info_url", B),
    ("has_email_address", B),
    *[(c, B) for c in INDICATORS],
    ("hearing_impaired_details", S), ("deaf_details", S), ("blind_details", S),
    ("visually_impaired_details", S), ("mental_disability_details", S), ("autism_details", S),
    ("allergy_details", S),
    ("address_zipcode", I), ("address_housenumber", S), ("address_municipality", S),
    ("address_street_name", S),
)

DIM_ACTIVITY = _schema(("activity_sk", L), ("activity_id", L), ("validity_start", TS),
                       ("validity_end", TS), *ACTIVITY_TRACKED)

# Intervals also keep their two instants and the snapshot whose load created them.
DIM_OPENING_HOURS = _schema(("activity_opening_hours_id", L), ("start_time_id", L), ("end_time_id", L),
                            ("duration_in_minutes", DBL), ("start_time", TS), ("end_time", TS),
                            ("snapshot", I))

BRIDGE_ACTIVITY_HOURS = _schema(("activity_sk", L), ("activity_opening_hours_id", L))

FACT_RESERVATION = _schema(("activity_sk", L), ("visitor_sk", L), ("booking_start_time_id", L),
                           ("booking_time_id", L), ("attendees", I), ("zipcode_from", I),
                           ("zipcode_to", I), ("activity_type", S))

# The six star tables that a warehouse reset empties.
STAR_TABLES: dict[str, T.StructType] = {
    "dim_time": DIM_TIME,
    "dim_visitor": DIM_VISITOR,
    "dim_activity": DIM_ACTIVITY,
    "dim_opening_hours": DIM_OPENING_HOURS,
    "bridge_activity_hours": BRIDGE_ACTIVITY_HOURS,
    "fact_reservation": FACT_RESERVATION,
}
