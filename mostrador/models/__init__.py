"""Machine learning models. Predictive models take a cutoff date and train only on data before it."""
