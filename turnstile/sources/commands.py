"""The command log: one row per API command a client sent, as the server stamped it.

A command may be redelivered; copies repeat the whole row, so the first step of every
job is one row per ``request_id``. Bodies are JSON text that may be cut short, missing
fields or mistyped; they are parsed once into a ``VARIANT`` and read with typed getters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Route templates (method and path) of the club API.
LOGIN = "POST /api/auth/login"
REGISTER = "POST /api/auth/register"
PURCHASE = "POST /api/memberships/purchase"
CUSTOM_MEMBERSHIP = "POST /api/memberships"
MEMBERSHIP_STATUS = "PUT /api/admin/memberships/<id>"
DELETE_MEMBERSHIP = "DELETE /api/memberships/<id>"
ERASE_ACCOUNT = "POST /api/memberships/cancel"
PAYMENT = "POST /api/payments"
CARD = "POST /api/payment-methods"
DASHBOARD_CARD = "POST /api/dashboard/payment-methods"
DELETE_CARD = "DELETE /api/payment-methods/<id>"
ROLE_ROUTES = ("PUT /api/admin/users/<id>/role", "PUT /api/admin/employees/<id>/role", "PUT /api/users/<id>/role")
DELETE_CUSTOMER = "DELETE /api/admin/users/<id>"
DELETE_EMPLOYEE = "DELETE /api/admin/employees/<id>"
TRAINER_CLASS = "POST /api/classes"
ADMIN_CLASS = "POST /api/admin/classes"
PATCH_CLASS = "PUT /api/classes/<id>"
DELETE_CLASS = "DELETE /api/classes/<id>"
BOOK = "POST /api/classes/<id>/book"
CANCEL_ROUTES = ("DELETE /api/classes/<id>/cancel", "POST /api/classes/<id>/cancel")
CHECK_IN = "POST /api/attendance/check-in"
CHECK_OUT = "POST /api/attendance/check-out"
REPORT = "POST /api/report"

# Body keys each route requires, in the order a missing-fields message lists them.
REQUIRED_KEYS = {
    REGISTER: ("email", "password"),
    LOGIN: ("email", "password"),
    PURCHASE: ("membership_type",),
    CUSTOM_MEMBERSHIP: ("user_id", "type", "duration", "price"),
    MEMBERSHIP_STATUS: ("status",),
    PAYMENT: ("amount",),
    CARD: ("card_number", "exp", "cvv", "card_holder_name"),
    DASHBOARD_CARD: ("card_number", "exp", "cvv", "card_holder_name"),
    **{r: ("role",) for r in ROLE_ROUTES},
    TRAINER_CLASS: ("class_name", "schedule_time", "capacity"),
    ADMIN_CLASS: ("class_name", "schedule_time", "capacity"),
    REPORT: ("equipment_name", "issue_description"),
}

# Families of routes whose typed commands are stored together.
ROUTE_FAMILIES = {
    "signup": (REGISTER,),
    "login": (LOGIN,),
    "membership": (PURCHASE, CUSTOM_MEMBERSHIP, MEMBERSHIP_STATUS, DELETE_MEMBERSHIP, ERASE_ACCOUNT),
    "payment": (PAYMENT, CARD, DASHBOARD_CARD, DELETE_CARD),
    "role": ROLE_ROUTES + (DELETE_CUSTOMER, DELETE_EMPLOYEE),
    "class": (TRAINER_CLASS, ADMIN_CLASS, PATCH_CLASS, DELETE_CLASS),
    "booking": (BOOK,) + CANCEL_ROUTES,
    "attendance": (CHECK_IN, CHECK_OUT),
    "equipment": (REPORT,),
}

BODY = "_body"
KEYS = "_keys"
IS_OBJECT = "_is_object"


def distinct_commands(request_log: DataFrame, routes: Iterable[str] | None = None) -> DataFrame:
    """One row per ``request_id`` (redelivered copies are identical), optionally for some routes.

    The route filter is pushed to the scan; the de-duplication aggregates map-side before
    its shuffle on ``request_id``.
    """
    df = request_log
    if routes is not None:
        df = df.where(F.col("route").isin(list(routes)))
    return df.dropDuplicates(["request_id"])


def with_body(df: DataFrame, null_is_empty: bool = True) -> DataFrame:
    """Parse ``body`` once: ``_body`` (variant), ``_keys`` (top-level keys) and ``_is_object``.

    A body is an object only when it is one complete JSON object. The parser ignores what
    follows a complete value, so the body is parsed inside a list and inside an object: text
    after it breaks at least one of them or adds to the list. A NULL body is an empty object
    when ``null_is_empty``, else not an object.
    """
    body = F.col("body")
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    nested = F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}")))
    parsed = F.try_variant_get(listed, "$[0]", "variant")
    keys = F.json_object_keys(body)
    complete = F.coalesce(nested.isNotNull() & keys.isNotNull() & F.schema_of_variant(parsed).startswith("OBJECT")
                          & F.try_variant_get(listed, "$[1]", "variant").isNull(), F.lit(False))
    is_object = F.when(body.isNull(), F.lit(null_is_empty)).otherwise(complete)
    return (df.withColumn(BODY, F.when(complete, parsed))
              .withColumn(KEYS, F.when(complete, keys).when(body.isNull(), F.array().cast("array<string>")))
              .withColumn(IS_OBJECT, is_object))


def _path(name: str) -> str:
    return f"$['{name}']"


def field(name: str) -> Column:
    """The raw variant value of body key ``name`` (NULL when absent or JSON null)."""
    return F.try_variant_get(F.col(BODY), _path(name), "variant")


def field_type(name: str) -> Column:
    """JSON type of body key ``name``: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, VOID (null), OBJECT.., ARRAY..; NULL when absent."""
    return F.schema_of_variant(field(name))


def has_key(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col(KEYS), F.lit(name)), F.lit(False))


def is_string(name: str) -> Column:
    return F.coalesce(field_type(name) == "STRING", F.lit(False))


def is_number(name: str) -> Column:
    t = field_type(name)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
                      F.lit(False))


def is_integer(name: str) -> Column:
    t = field_type(name)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False))


def str_field(name: str) -> Column:
    """Body key ``name`` when it is a JSON string, else NULL."""
    return F.when(is_string(name), F.try_variant_get(F.col(BODY), _path(name), "string"))


def text_field(name: str) -> Column:
    """Body key ``name`` as text: strings as they are, numbers and booleans in JSON form."""
    v = field(name)
    return F.when(is_string(name), F.try_variant_get(F.col(BODY), _path(name), "string")) \
            .when(v.isNotNull() & ~F.coalesce(field_type(name) == "VOID", F.lit(False)), F.to_json(v))


def bool_field(name: str) -> Column:
    return F.when(field_type(name) == "BOOLEAN", F.try_variant_get(F.col(BODY), _path(name), "boolean"))


def filled(name: str) -> Column:
    """Key present with a value that is not null and not the empty string."""
    t = field_type(name)
    return (has_key(name) & t.isNotNull() & (t != "VOID")
            & ~(F.coalesce(t == "STRING", F.lit(False)) & (str_field(name) == "")))


def integer_field(name: str) -> Column:
    """An integer given as a JSON integer or as a string of an integer; NULL otherwise."""
    s = F.trim(str_field(name))
    as_text = F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("long"))
    return F.when(is_integer(name), F.try_variant_get(F.col(BODY), _path(name), "long")).otherwise(as_text)


def decimal_field(name: str, scale: int = 2) -> Column:
    """A number (JSON number or numeric string) as a decimal, rounded half up to ``scale``; NULL otherwise."""
    s = F.trim(str_field(name))
    num = F.when(is_number(name), F.try_variant_get(F.col(BODY), _path(name), "decimal(38,10)"))
    txt = F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), s.try_cast("decimal(38,10)"))
    return F.round(F.coalesce(num, txt), scale)


def path_id(col: str = "path") -> Column:
    """The first all-digit segment of the path (the id in ``/api/classes/<id>/book``), as a bigint."""
    digits = F.regexp_extract(F.col(col), r"^[^?]*?/([0-9]+)(?:/|\?|$)", 1)
    return F.when(digits != "", digits.try_cast("long"))


def with_caller(cmds: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``caller_known`` and ``caller_role`` (the stored role of ``user_id``)."""
    u = users.select(F.col("id").alias("_caller_id"), F.col("role").alias("caller_role"),
                     F.lit(True).alias("caller_known"))
    j = cmds.join(u, cmds["user_id"] == u["_caller_id"], "left").drop("_caller_id")
    return j.withColumn("caller_known", F.coalesce(F.col("caller_known"), F.lit(False)))
