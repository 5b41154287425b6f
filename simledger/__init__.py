"""simledger: prepaid mobile-operator data on Spark.

Validated ingest, data-quality audits, usage rating against credit and plan
allowances, SIM and offer lifecycle jobs, and reports, written as DataFrame jobs.
"""

__version__ = "0.1.0"
