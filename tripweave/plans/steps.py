"""Names of a run's steps as the ledger records them."""

STEP_ORDER = ("profile", "extract-upload", "load-raw", "transform", "dq")
# Closes a run that finished.
RUN_ALL_STEP = "run-all"
