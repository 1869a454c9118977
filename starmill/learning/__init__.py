"""ML on warehouse data: segmentation, scoring, recommendations, forecasting, label imputation and anomaly detection."""
