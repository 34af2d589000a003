"""Entry points: functions that take a SparkSession and an input directory and return a DataFrame.

Additional keyword arguments are forwarded to the underlying operator; see its docstring for
details. A plan that persists output takes a ``target`` directory and resumes from its existing
state. If omitted, the plan uses a new scratch directory that lasts for the application's lifetime.
"""
