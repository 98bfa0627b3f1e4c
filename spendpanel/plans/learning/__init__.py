"""Machine learning models: forecasting, churn risk, segmentation and purchase size effects."""
