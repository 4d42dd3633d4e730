"""Declared schemas of the club tables.

Every table is read against one of these ``StructType`` s, never inferred, so a
job sees the same column names and types whatever wrote the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("membership_expiry", T.TimestampNTZType()),
    T.StructField("auto_payment", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

MEMBERSHIP_TYPES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("duration", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

MEMBERSHIPS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("expiry_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("price", T.DecimalType(10, 2)),
])

PAYMENT_METHODS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("card_last4", T.StringType()),
    T.StructField("exp", T.DateType()),
    T.StructField("card_holder_name", T.StringType()),
    T.StructField("saved", T.BooleanType()),
])

PAYMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("payment_method_id", T.LongType()),
    T.StructField("membership_duration", T.IntegerType()),
    T.StructField("membership_expiry", T.DateType()),
])

CLASSES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("trainer_id", T.LongType()),
    T.StructField("schedule_time", T.TimestampNTZType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

CLASS_BOOKINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("class_id", T.LongType()),
    T.StructField("booking_date", T.TimestampNTZType()),
])

ATTENDANCE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("member_id", T.LongType()),
    T.StructField("check_in_time", T.TimestampNTZType()),
    T.StructField("check_out_time", T.TimestampNTZType()),
])

EQUIPMENT_REPORTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("equipment_name", T.StringType()),
    T.StructField("issue_description", T.StringType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("client", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

# The nine tables of the club schema, in load order, plus the command log.
CLUB_TABLES = {
    "users": USERS,
    "membership_types": MEMBERSHIP_TYPES,
    "memberships": MEMBERSHIPS,
    "payment_methods": PAYMENT_METHODS,
    "payments": PAYMENTS,
    "classes": CLASSES,
    "class_bookings": CLASS_BOOKINGS,
    "attendance": ATTENDANCE,
    "equipment_reports": EQUIPMENT_REPORTS,
}

SCHEMAS = {**CLUB_TABLES, "request_log": REQUEST_LOG}

# Column names used by older writers of the same tables, mapped to the current ones.
DRIFTED_COLUMNS = {
    "classes": {"name": "class_name", "instructor_id": "trainer_id", "schedule": "schedule_time"},
    "memberships": {"user_id": "member_id", "end_date": "expiry_date"},
}

# Allowed values of the enumerated columns.
ROLES = ("admin", "trainer", "member", "non_member")
MEMBERSHIP_STATUSES = ("active", "expired", "pending", "cancelled")
PAYMENT_STATUSES = ("Completed", "Pending", "Failed")
