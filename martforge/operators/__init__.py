"""DataFrame-to-DataFrame operators of the daily job and its reports."""
