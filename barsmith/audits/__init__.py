"""Data quality audits for the quotes, the security master and the serving table."""
