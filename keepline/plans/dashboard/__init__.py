"""Jobs that publish the customer mart and dashboard metrics."""
