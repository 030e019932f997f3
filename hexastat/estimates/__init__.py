"""Small statistical models that impute missing values or correct errors in the source data."""
