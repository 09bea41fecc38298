"""Column names and fixed values shared by every job."""

from __future__ import annotations

from datetime import date

# The five columns of an event dataset, in table order.
EVENT_COLUMNS = ("organization_id", "professional_id", "professional_cohort", "ts", "event_type")

# A sampling unit is one (organization, subject, cohort) combination.
UNIT_KEYS = ("organization_id", "professional_id", "professional_cohort")

# A stratum is one (organization, cohort) combination.
STRATUM_KEYS = ("organization_id", "professional_cohort")

SUBJECT = "professional_id"
ORGANIZATION = "organization_id"
COHORT = "professional_cohort"

# Kinds of identifiers that receive pseudonyms.
KIND_ORGANIZATION = "organization"
KIND_PROFESSIONAL = "professional"

# A wave without a start date starts here.
DEFAULT_PERIOD_START = date(2022, 1, 1)

# Percentile levels of the history-length comparison reports.
REPORT_PERCENTILES = (10, 20, 30, 40, 50, 60, 70, 80, 90)

# Columns of the event table; naming them lets a table without any valid row be read.
EVENT_SCHEMA = (
    "organization_id string, professional_id string, professional_cohort string, ts timestamp_ntz, "
    "event_type string, received_at timestamp_ntz, source_file string, event_date date"
)
