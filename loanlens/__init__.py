"""loanlens: credit-risk analytics on Spark.

Cleans loan applications and their credit histories, rolls the histories up to
one feature row per application, scores applicants with a boosted-tree bundle
(batch or streaming), explains the scores, evaluates them and trains new models,
all as Spark DataFrame jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
