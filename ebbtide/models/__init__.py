"""Models trained on rolling aggregates: fraud scoring, anomaly detection, next-amount prediction and peer grouping."""
