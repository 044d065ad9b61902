"""The detail, overview and given-score reports, and the runs that export them as CSV."""
