"""Models trained on the feeds. Predictive models are evaluated on the latest day as a holdout."""
