"""Data quality validation, cleaning and audits for raw events and the marts built from them."""
