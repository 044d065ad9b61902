"""DataFrame building blocks shared by the reports, checks, analytics and streams."""
