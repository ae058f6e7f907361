"""Models trained on rental history: recommendations, lifetime value, churn and segmentation."""
