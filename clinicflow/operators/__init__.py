"""Reusable DataFrame operators with no knowledge of the hospital domain."""

from clinicflow.operators.grid import densify, month_grid
from clinicflow.operators.identity import assign_identity
from clinicflow.operators.islands import gap_islands
from clinicflow.operators.money import reconcile, revalue
from clinicflow.operators.periods import period_to_date, previous_period
from clinicflow.operators.ranking import top_n
from clinicflow.operators.rates import conditional_rate, load_per_resource
from clinicflow.operators.shares import attach_totals, share_of_total
from clinicflow.operators.versions import latest_versions

__all__ = [
    "assign_identity", "attach_totals", "conditional_rate", "densify", "gap_islands",
    "latest_versions", "load_per_resource", "month_grid", "period_to_date",
    "previous_period", "reconcile", "revalue", "share_of_total", "top_n",
]
