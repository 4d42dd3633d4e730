"""Ready-to-run reports: each takes a session and the folder of club tables, and
returns the report as a lazy DataFrame with the default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.operators import billing, classes, equipment, memberships, overview, profiles, quality, retention, visits
from turnstile.sources.tables import Club


def daily_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Per check-in day in ``[start, end]``: distinct visitors, visits and mean closed-visit minutes."""
    return visits.daily_attendance(Club(spark, folder).attendance)


def approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Per check-in day: estimated distinct visitors and exact visits."""
    return visits.approx_daily_visitors(Club(spark, folder).attendance)


def visit_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per check-in day: closed visits and approximate median and 90th percentile of whole minutes."""
    return visits.visit_duration_quantiles(Club(spark, folder).attendance)


def attendance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every visit from exactly ``days`` days before ``as_of`` on (to the second), with a length label."""
    return visits.attendance_history(Club(spark, folder).attendance)


def member_visit_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per member over the last ``days`` days: visits, mean and longest visit, most frequent weekday."""
    return visits.member_visit_stats(Club(spark, folder).attendance)


def attendance_status(spark: SparkSession, folder: str) -> DataFrame:
    """For every user: is the latest visit open (with start and elapsed seconds), else the last visit."""
    c = Club(spark, folder)
    return visits.attendance_status(c.users, c.attendance)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per day in ``[start, end]``: number and total of payments of every status (failed and pending too)."""
    return billing.daily_revenue(Club(spark, folder).payments)


def revenue_by_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Payments in ``[start, end]`` by plan length paid for (NULL is its own group)."""
    return billing.revenue_by_duration(Club(spark, folder).payments)


def payment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's payments newest first (full timestamp) with the card label and holder."""
    c = Club(spark, folder)
    return billing.payment_history(c.payments, c.payment_methods)


def recent_and_pending_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: the newest payment of any status and the newest Pending one (NULLs if none)."""
    c = Club(spark, folder)
    return billing.recent_and_pending_payment(c.payments, c.payment_methods)


def saved_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's saved cards (saved true; NULL excluded), highest id first, labelled by last four digits."""
    return billing.saved_payment_methods(Club(spark, folder).payment_methods)


def duplicate_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of two or more payments equal in payer, amount, status, card and moment (NULL equals NULL)."""
    return billing.duplicate_charges(Club(spark, folder).payments)


def monthly_finance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month with activity: payments of every status, completed and other totals, new members."""
    c = Club(spark, folder)
    return billing.monthly_finance_report(c.payments, c.users)


def monthly_membership_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row for the month of ``as_of``: new and current members, completed revenue, placeholder lines, total."""
    c = Club(spark, folder)
    return billing.monthly_membership_stats(c.users, c.payments)


def plan_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Plans cheapest first with monthly and yearly equivalents (``price / duration`` months, half up)."""
    return billing.plan_catalog(Club(spark, folder).membership_types)


def membership_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every membership of any status with its holder's name, email and role (holders must exist)."""
    c = Club(spark, folder)
    return memberships.membership_directory(c.memberships, c.users)


def active_memberships(spark: SparkSession, folder: str) -> DataFrame:
    """Memberships marked exactly 'active', whatever their dates, with the holder's auto-payment flag."""
    c = Club(spark, folder)
    return memberships.active_memberships(c.memberships, c.users)


def latest_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's membership with the latest start date (ties to the higher id), optionally among active ones."""
    return memberships.latest_membership(Club(spark, folder).memberships)


def class_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Every class (or those from ``as_of`` on) with trainer name, bookings, open spots and fullness."""
    c = Club(spark, folder)
    return classes.class_occupancy(c.classes, c.users, c.class_bookings)


def _upcoming(spark: SparkSession, folder: str) -> DataFrame:
    c = Club(spark, folder)
    return classes.upcoming_occupancy(c.classes, c.users, c.class_bookings)


def trainer_class_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Each trainer's classes from ``as_of`` on with bookings taken and seats left (NULL capacity gives NULL)."""
    c = Club(spark, folder)
    return classes.trainer_class_availability(c.classes, c.class_bookings)


def class_page(spark: SparkSession, folder: str) -> DataFrame:
    """The first page of upcoming classes by (schedule_time, id), with the page count on every row."""
    c = Club(spark, folder)
    return classes.class_page(c.classes, c.users, c.class_bookings)


def class_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trainer names (NULL is a value) and class names, numbered in order of first appearance."""
    return classes.class_facets(_upcoming(spark, folder))


def class_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """A Sunday-first month grid: every day of the month with its upcoming classes in time order."""
    return classes.class_calendar(Club(spark, folder).classes)


def filter_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Upcoming classes matching a trainer name and a class name exactly; an empty value matches all."""
    return classes.filter_classes(_upcoming(spark, folder))


def class_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Who booked each class, earliest booking first (NULL dates last), one row per booking."""
    c = Club(spark, folder)
    return classes.class_roster(c.class_bookings, c.users)


def roster_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Per booked (class, member): earliest booking and the member's all-time visit count (0 if none)."""
    c = Club(spark, folder)
    return classes.roster_attendance(c.class_bookings, c.users, c.attendance, c.classes)


def trainer_schedule_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per trainer and day in ``[start, end]``: the day's class ids in time order, their count and bookings."""
    c = Club(spark, folder)
    return classes.trainer_schedule_by_date(c.classes, c.class_bookings)


def trainer_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of one trainer's classes starting fewer than ``minutes`` whole minutes apart."""
    return classes.trainer_conflicts(Club(spark, folder).classes)


def next_booked_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's next ``k`` booked classes strictly after ``as_of`` that have a known trainer."""
    c = Club(spark, folder)
    return classes.next_booked_classes(c.class_bookings, c.classes, c.users)


def unbooked_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For every member, the ``k`` lowest-id classes they have not booked."""
    c = Club(spark, folder)
    return classes.unbooked_classes(c.users, c.classes, c.class_bookings)


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """User profiles; with ``fill`` a NULL or empty contact field reads 'No <field> provided'."""
    return profiles.user_profiles(Club(spark, folder).users)


def customer_list(spark: SparkSession, folder: str) -> DataFrame:
    """Members and non-members with display labels: expiry date or 'N/A', auto-payment 'Yes'/'No'."""
    return profiles.customer_list(Club(spark, folder).users)


def employee_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Staff (any non-NULL role but member and non_member) with whole months since sign-up."""
    return profiles.employee_tenure(Club(spark, folder).users)


def system_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row: members and trainers by role, distinct visitors of the day, classes of the next 24 hours, recent payments."""
    c = Club(spark, folder)
    return overview.system_overview(c.users, c.attendance, c.classes, c.payments)


def member_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: the latest active membership (or NULLs) and the next five booked classes (or an empty list)."""
    c = Club(spark, folder)
    return overview.member_dashboard(c.users, c.memberships, c.class_bookings, c.classes)


def member_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: city, presence, latest membership, most recent payment and visits in the last 30 days."""
    c = Club(spark, folder)
    return overview.member_summary(c.users, c.attendance, c.memberships, c.payments)


def access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each command as allowed, unknown_user or forbidden from the caller's stored role and the route guard."""
    c = Club(spark, folder)
    return quality.access_audit(c.request_log, c.users)


def validate_signups(spark: SparkSession, folder: str) -> DataFrame:
    """Every sign-up command's first failing e-mail or password check, or ok. Blanks are not trimmed."""
    return quality.validate_signups(Club(spark, folder).request_log)


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every (table, id, rule) breached: primary keys, unique e-mail, foreign keys, not-null, enums, lengths."""
    c = Club(spark, folder)
    names = ("users", "memberships", "payment_methods", "payments", "classes", "class_bookings", "attendance")
    return quality.constraint_audit({n: getattr(c, n) for n in names})


def request_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome per command: ok, malformed or missing_fields (with the absent keys in listed order)."""
    return quality.request_log_ingest(Club(spark, folder).request_log)


def equipment_report_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Fault reports with the reporter's name, numbered newest first (NULL times last, ties to higher id)."""
    c = Club(spark, folder)
    return equipment.equipment_report_feed(c.equipment_reports, c.users)


def visit_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per weekday (0 Sunday to 6 Saturday) and hour of check-in over the whole history."""
    return visits.visit_heatmap(Club(spark, folder).attendance)


def trainer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per trainer and week (Monday start): classes taught, seats offered and seats booked."""
    c = Club(spark, folder)
    return classes.trainer_load(c.classes, c.class_bookings)


def membership_lapses(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: members whose paid access ended for good, beside the members it began with."""
    return memberships.membership_lapses(Club(spark, folder).memberships)


def access_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """People whose stored access disagrees with their running membership terms."""
    c = Club(spark, folder)
    return memberships.access_reconciliation(c.users, c.memberships)


def peak_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: the most members inside at one moment, and when that was first reached."""
    return visits.peak_presence(Club(spark, folder).attendance)


def booked_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """For every class held, which booked members were in the club during it."""
    c = Club(spark, folder)
    return visits.booked_attendance(c.classes, c.class_bookings, c.attendance)


def visit_dropout_risk(spark: SparkSession, folder: str) -> DataFrame:
    """For every recently active member, the probability of staying away for the next 30 days."""
    c = Club(spark, folder)
    return retention.visit_dropout_risk(c.attendance, c.class_bookings)
