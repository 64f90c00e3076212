"""Declared schemas of the three landing tables.

Column names are those the claim, workflow and payment systems export.
``IngestedAt`` is the landing time written by the loader; the analytic
pipeline ignores it, while ingest checks, merges and streams use it.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLAIMS = "raw_claims"
STATUS_LOG = "raw_claim_logs"
PAYOUTS = "raw_claim_payouts"

CLAIMS_SCHEMA = T.StructType([
    T.StructField("ClaimId", T.StringType()),
    T.StructField("ClaimReference", T.StringType()),
    T.StructField("QuoteId", T.StringType()),
    T.StructField("InsuranceVertical", T.StringType()),
    T.StructField("ClaimStatus", T.StringType()),
    T.StructField("ClaimTypeCategory", T.StringType()),
    T.StructField("ReportedDate", T.DateType()),
    T.StructField("LossDate", T.DateType()),
    T.StructField("PolicyStartDate", T.DateType()),
    T.StructField("PolicyEndDate", T.DateType()),
])

STATUS_LOG_SCHEMA = T.StructType([
    T.StructField("ClaimId", T.StringType()),
    T.StructField("ClaimReference", T.StringType()),
    T.StructField("TransitionDate", T.TimestampType()),
    T.StructField("TransitionType", T.StringType()),
    T.StructField("CurrentStatusCategory", T.StringType()),
    T.StructField("CurrentStatusLabel", T.StringType()),
    T.StructField("IngestedAt", T.TimestampType()),
])

PAYOUTS_SCHEMA = T.StructType([
    T.StructField("ClaimReference", T.StringType()),
    T.StructField("QuoteId", T.StringType()),
    T.StructField("TransactionDate", T.TimestampType()),
    T.StructField("PaymentReference", T.StringType()),
    T.StructField("PayoutStatus", T.StringType()),
    T.StructField("PayoutAmount", T.DoubleType()),
    T.StructField("IngestedAt", T.TimestampType()),
])

SCHEMAS = {CLAIMS: CLAIMS_SCHEMA, STATUS_LOG: STATUS_LOG_SCHEMA, PAYOUTS: PAYOUTS_SCHEMA}

# Columns the landing loader adds; optional for the analytic pipeline.
LANDING_COLUMNS = ("IngestedAt",)
