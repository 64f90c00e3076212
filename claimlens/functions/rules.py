"""Status and payout rules as reusable Column predicates.

The workflow and payment systems write free text, so milestones are
recognised by substring rules on lower- or upper-cased text. The rules are
deliberately literal: they also match texts such as ``Unpaid invoice`` or
``Not approved`` and ``NOT_COMPLETED``, which is how the published KPIs are
defined. A NULL text never matches. Callers wanting stricter rules can pass
their own predicates to the operators that take them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terminal workflow categories, lower-case, compared untrimmed.
TERMINAL_CATEGORIES = ("closed", "declined", "settled", "withdrawn", "invalid", "duplicate complaint")

# Texts the milestone rules look for: label substring for approval, category substring for
# settlement, category substring or label substring for payment, exact category for action
# required, label substrings for document friction, upper-case status substrings for payouts.
APPROVED_IN_LABEL = "approve"
SETTLED_IN_CATEGORY = "settled"
PAID_IN_CATEGORY = "payment complete"
PAID_IN_LABEL = "paid"
ACTION_REQUIRED_CATEGORY = "action required"
DOCUMENT_FRICTION_IN_LABEL = ("document", "missing")
COMPLETED_IN_PAYOUT_STATUS = "COMPLETED"
FAILED_IN_PAYOUT_STATUS = "FAIL"

# Active workflow categories as the workflow system names them.
ACTIVE_CATEGORIES = ("Submitted", "Under Assessment", "Action Required", "Processing",
                     "Payment Processing", "Payment Complete")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _true(pred: Column) -> Column:
    """A predicate whose NULL result counts as no match."""
    return F.coalesce(pred, F.lit(False))


def is_approved(label="status_label") -> Column:
    """The status label mentions an approval."""
    return _true(F.lower(_c(label)).contains(APPROVED_IN_LABEL))


def is_settled(category="status_category") -> Column:
    """The status category mentions settlement."""
    return _true(F.lower(_c(category)).contains(SETTLED_IN_CATEGORY))


def is_paid(category="status_category", label="status_label") -> Column:
    """The category says payment complete or the label mentions payment."""
    return _true(F.lower(_c(category)).contains(PAID_IN_CATEGORY)
                 | F.lower(_c(label)).contains(PAID_IN_LABEL))


def is_action_required(category="status_category") -> Column:
    """The category is exactly 'action required', ignoring case only."""
    return _true(F.lower(_c(category)) == F.lit(ACTION_REQUIRED_CATEGORY))


def is_document_friction(label="status_label") -> Column:
    """The label mentions a document or something missing."""
    lowered = F.lower(_c(label))
    first, *rest = DOCUMENT_FRICTION_IN_LABEL
    pred = lowered.contains(first)
    for word in rest:
        pred = pred | lowered.contains(word)
    return _true(pred)


def is_completed_payout(status="payout_status") -> Column:
    """The payout status mentions completion (upper-cased substring rule)."""
    return _true(F.upper(_c(status)).contains(COMPLETED_IN_PAYOUT_STATUS))


def is_failed_payout(status="payout_status") -> Column:
    """The payout status mentions a failure."""
    return _true(F.upper(_c(status)).contains(FAILED_IN_PAYOUT_STATUS))


def is_terminal(category="status_category") -> Column:
    """The lower-cased, untrimmed category is one of the terminal ones."""
    return _true(F.lower(_c(category)).isin(*TERMINAL_CATEGORIES))


def flag(pred: Column) -> Column:
    """A predicate as an int 0/1 flag."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0))
