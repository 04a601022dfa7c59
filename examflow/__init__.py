"""examflow: Spark-native analytics for an online multiple-choice test platform.

Raw landing files (tests, questions, choices, students, assignments), the
application's visit and answer logs and the page-visit message stream are
loaded, validated and turned into dashboard reports and audits, all as
DataFrame / Structured Streaming jobs.
"""

__version__ = "0.1.0"
