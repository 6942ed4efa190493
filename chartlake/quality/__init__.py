"""Data quality audits of the records a load accepted, modified, dropped or missed."""
