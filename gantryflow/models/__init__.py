"""Traffic models: clustering, forecasting, incident detection and plate recovery."""
