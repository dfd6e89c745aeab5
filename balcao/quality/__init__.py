"""Data quality: row-level rules, table-level audits and diagnostic reports."""
