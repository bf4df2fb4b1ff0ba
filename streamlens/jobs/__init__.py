"""Ready-to-run jobs: each takes a session and a data folder and returns the
job's result as a DataFrame. Streaming jobs run a checkpointed stream over
the tables until the input is used up, then return what their sink holds.
"""
