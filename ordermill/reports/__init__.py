"""Business reports on revenue, customers and the change feeds."""
