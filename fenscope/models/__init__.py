"""Statistical models of the plant community.

Spark aggregates the visits into sufficient statistics of bounded size, the few model parameters
are solved from those, and predictions are evaluated as Spark expressions. Fitting therefore
takes one or two passes over the data, and the result is independent of partitioning.
"""
