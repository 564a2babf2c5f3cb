"""Operational analytics for a network of public clinics, built on Spark.

The package reads the raw booking, prescription and reimbursement tables,
checks and cleans them, and computes reports on no-shows, demand, waiting
times, workload, cancellations, medication spend and cost recovery.
"""

from clinicflow.warehouse import Warehouse, query

__all__ = ["Warehouse", "query"]
