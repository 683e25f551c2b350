"""Jobs that prepare, train, apply and explain the churn models."""
