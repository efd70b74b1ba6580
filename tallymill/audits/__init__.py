"""Audits of input data quality and of the data that the sales rules drop or distort."""
