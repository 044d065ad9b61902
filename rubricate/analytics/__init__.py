"""Data quality checks and statistics that help instructors assess the reliability of reports."""
