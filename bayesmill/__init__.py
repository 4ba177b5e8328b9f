"""bayesmill: spam filtering experiments on Spark.

Turns a table of mail files into labelled documents, term counts and hashed or
exact-vocabulary features, trains multinomial Naive Bayes, and evaluates it with
leave-one-fold-out cross-validation and a held-out fold.  Every step is a
DataFrame transformation, so Spark plans, partitions and distributes the work.
"""

from bayesmill.config import DEFAULT_SIZES, ExperimentConfig

__all__ = ["DEFAULT_SIZES", "ExperimentConfig"]
