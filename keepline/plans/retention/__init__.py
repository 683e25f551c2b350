"""Jobs that analyze churn and spend across the customer base and over time."""
