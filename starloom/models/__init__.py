"""Statistical models over fact tables.

Spark aggregates the rows, and the driver fits each model from aggregates whose size depends only
on the model. Iterative algorithms checkpoint their state to shared storage to tolerate executor
loss.
"""
