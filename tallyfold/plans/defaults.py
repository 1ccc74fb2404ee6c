"""Default months for the shop and propensity jobs."""

# Train on the last complete month of the log and predict the following month.
TRAIN_MONTH = "2011-11"
TEST_MONTH = "2011-12"
