"""A sales warehouse on Spark that builds a validated star schema and reports from CRM and ERP feeds."""

__version__ = "0.1.0"
